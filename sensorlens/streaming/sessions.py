"""Periods in which each station reported without a break, kept current while readings arrive.

However late a reading is, it counts, and it may join two sessions.  That rules out a watermark, so the
sessions are a small table instead of stream state.  Each micro-batch stores its new observations
without repeats, condenses them to sessions, and joins these with the sessions of the batch before.
The result is a new version, named by the batch; a repeated batch writes its own version again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.params import Params
from sensorlens.streaming.ingest import IngestBatch
from sensorlens.streaming.rollups import read_feed

SESSION = (
    "station_id string, session_start timestamp_ntz, session_end timestamp_ntz, observations long, sensor_ids array<string>"
)
VERSION = "version"


def join_sessions(parts: DataFrame, keys: Sequence[str], hours: float) -> DataFrame:
    """Joins the sessions of equal ``keys`` that lie at most ``hours`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(secs=F.lit(hours * 3600))
    opens = F.when(F.col("session_start") <= reached + gap, 0).otherwise(1)
    numbered = parts.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("observations").alias("observations"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sensor_ids")))).alias("sensor_ids"),
    ).drop("_session")


def reporting_sessions(observations: DataFrame, hours: float = Params.gap_hours) -> DataFrame:
    """Sessions of distinct observations, each station's days first, so that no window holds a whole station."""
    times = observations.groupBy("station_id", F.to_date("observed_at").alias("_day"), "observed_at").agg(
        F.count(F.lit(1)).alias("observations"), F.collect_set("sensor_id").alias("sensor_ids")
    )
    points = times.withColumnRenamed("observed_at", "session_start").withColumn("session_end", F.col("session_start"))
    return join_sessions(join_sessions(points, ["station_id", "_day"], hours).drop("_day"), ["station_id"], hours)


class SessionBatch:
    """The ``foreachBatch`` function: joins a batch's new observations with the sessions so far."""

    def __init__(self, work: str, hours: float) -> None:
        self.ingest = IngestBatch(f"{work}/table")
        self.sessions_path = f"{work}/sessions"
        self.hours = hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        weeks = self.ingest(batch, batch_id)
        current = spark.createDataFrame([], SESSION)
        if batch_id > 0:
            current = spark.read.schema(SESSION).parquet(f"{self.sessions_path}/{VERSION}={batch_id - 1}")
        if weeks:
            new = reporting_sessions(self.ingest.stored(spark, weeks, batch_id), self.hours)
            current = join_sessions(current.unionByName(new), ["station_id"], self.hours)
        current.write.mode("overwrite").parquet(f"{self.sessions_path}/{VERSION}={batch_id}")


def start_session_stream(
    spark: SparkSession, source: str, work: str, hours: float = Params.gap_hours,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start keeping the sessions of ``source``; observations, sessions and checkpoint live under ``work``."""
    writer = (
        read_feed(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(SessionBatch(work, hours))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_sessions(spark: SparkSession, work: str) -> DataFrame:
    """The latest version of the sessions."""
    stored = spark.read.schema(f"{SESSION}, {VERSION} long").parquet(f"{work}/sessions")
    latest = stored.agg(F.max(VERSION)).first()[0]
    return stored.where(F.col(VERSION) == latest).select(
        "station_id", "session_start", "session_end", "observations", F.size("sensor_ids").cast("long").alias("sensors")
    )
