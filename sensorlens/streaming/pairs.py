"""Pairs of a station's two air-temperature sensors, kept current while readings arrive.

Both sensors are file streams of their own.  Redeliveries may come at any time, so each micro-batch
first adds its new observations to a store without repeats, as the ingest does.  Then it pairs the weeks that
it touched again, and replaces them in the table of pairs.  So nothing waits in the stream's state:
a reading stands alone until its partner arrives, and a repeated batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.streaming.ingest import CHUNK, IngestBatch
from sensorlens.streaming.rollups import read_feed

#: Days after which a reading counts as late and is no longer paired; the refresh horizon of daily rollups.
HORIZON_DAYS = 7
PAIR = (
    "station_id string, observed_at timestamp_ntz, first_reading_id long, first_value double, "
    "second_reading_id long, second_value double, difference double, late boolean"
)


def pair_sensors(observations: DataFrame, first: str, second: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Readings of both sensors at equal times side by side, late and unmatched ones alone, with their ``chunk_start``.

    Several readings at one time give every combination.
    """
    own = ["reading_id", "station_id", "sensor_id", "observed_at", "value", CHUNK]
    seen = observations.groupBy(*own).agg(F.min("first_loaded_at").alias("arrived"))
    late = F.col("arrived") > F.col("observed_at") + F.make_dt_interval(days=F.lit(horizon_days))

    def side(sensor: str, name: str) -> DataFrame:
        rows = seen.where(F.col("sensor_id") == sensor).withColumn("late", late)
        # A late reading has no key, so it meets no partner.
        key = F.when(~F.col("late"), F.col("station_id")).alias("pair_key")
        return rows.select(key, "station_id", "observed_at", "reading_id", "value", "late", CHUNK).alias(name)

    def either(column: str) -> Column:
        return F.coalesce(f"a.{column}", f"b.{column}").alias(column)

    same = (F.col("a.pair_key") == F.col("b.pair_key")) & (F.col("a.observed_at") == F.col("b.observed_at"))
    return side(first, "a").join(side(second, "b"), same, "full").select(
        either("station_id"), either("observed_at"),
        F.col("a.reading_id").alias("first_reading_id"), F.col("a.value").alias("first_value"),
        F.col("b.reading_id").alias("second_reading_id"), F.col("b.value").alias("second_value"),
        (F.col("b.value") - F.col("a.value")).alias("difference"), either("late"), either(CHUNK),
    )


class PairBatch:
    """The ``foreachBatch`` function: stores new observations and pairs the weeks they fall in."""

    def __init__(self, work: str, first: str, second: str) -> None:
        self.ingest = IngestBatch(f"{work}/table")
        self.pairs_path = f"{work}/pairs"
        self.sensors = first, second

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        weeks = self.ingest(batch, batch_id)
        if weeks:
            (
                pair_sensors(self.ingest.stored(batch.sparkSession, weeks), *self.sensors)
                .repartitionByRange(CHUNK, "station_id", "observed_at")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(CHUNK)
                .parquet(self.pairs_path)
            )


def start_pair_stream(
    spark: SparkSession, source: str, work: str, first: str = "0137", second: str = "0142",
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start pairing the readings of ``source``; observations, pairs and checkpoint live under ``work``."""
    of = lambda sensor: read_feed(spark, source, max_files_per_trigger).where(F.col("sensor_id") == sensor)
    writer = (
        of(first).unionByName(of(second))
        .writeStream.foreachBatch(PairBatch(work, first, second))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_pairs(spark: SparkSession, work: str) -> DataFrame:
    """The pairs and single readings so far."""
    return spark.read.schema(f"{PAIR}, {CHUNK} timestamp_ntz").parquet(f"{work}/pairs").drop(CHUNK)
