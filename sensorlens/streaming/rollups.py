"""Rollups kept current from a stream of reading deliveries.

Each micro-batch (``foreachBatch``) does three idempotent steps:

1. keep deliveries that arrived within the refresh horizon of their bucket
   (``loaded_at <= bucket start + horizon``); later ones never count;
2. append the batch's new observations to a fact store partitioned by
   bucket, skipping observations already stored by earlier batches (a
   redelivery never counts twice).  The batch writes its own ``batch_id``
   partition with dynamic overwrite, so a replayed batch replaces its own
   output instead of duplicating it;
3. recompute the touched buckets from the fact store and overwrite those
   bucket partitions of the rollup table.

Recomputing whole buckets keeps exact statistics (medians, distinct
counts, first/last values) that incremental state could not merge.  The
stream's checkpoint records which files each batch read, so a restart
neither loses nor re-reads input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.model import OBSERVATION_COLUMNS, READINGS
from sensorlens.operators import rollups
from sensorlens.functions.timecols import month_start
from sensorlens.session import path_exists

BATCH = "batch_id"


@dataclass(frozen=True)
class RollupSpec:
    """How to bucket observations, when they stop counting, and how to aggregate a bucket."""

    bucket_col: str
    bucket: Callable[[Column], Column]
    horizon_end: Callable[[Column], Column]
    aggregate: Callable[[DataFrame], DataFrame]


def _day(ts: Column) -> Column:
    return F.to_date(ts)


def _day_horizon(bucket: Column) -> Column:
    # End of the refresh horizon: the day's start plus seven days.
    return F.to_timestamp_ntz(F.date_add(bucket, 7).cast("string"))


def _month_horizon(bucket: Column) -> Column:
    return F.to_timestamp_ntz(F.add_months(bucket, 3).cast("string"))


DAILY = RollupSpec("day", _day, _day_horizon, lambda obs: rollups.series_rollup(obs, "day"))
MONTHLY = RollupSpec("month", lambda ts: month_start(ts), _month_horizon, rollups.monthly_rollup)


def municipality_spec(stations: DataFrame, municipalities: DataFrame) -> RollupSpec:
    """Daily municipality rollup; readings of unknown stations never count."""
    return RollupSpec(
        "day", _day, _day_horizon, lambda obs: rollups.municipality_daily_rollup(obs, stations, municipalities)
    )


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading feed as a file stream with the declared schema."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class RollupUpdater:
    """The ``foreachBatch`` function of a streaming rollup."""

    def __init__(self, spec: RollupSpec, facts_path: str, rollup_path: str) -> None:
        self.spec = spec
        self.facts_path = facts_path
        self.rollup_path = rollup_path

    def _facts(self, spark: SparkSession, buckets: list) -> DataFrame | None:
        """Stored facts of the given buckets only (partition pruning), or None before the first write."""
        fields = [f for f in READINGS.fields if f.name in OBSERVATION_COLUMNS]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
        if not path_exists(spark, self.facts_path):
            return None
        stored = spark.read.schema(f"{schema}, {self.spec.bucket_col} date, {BATCH} bigint").parquet(
            self.facts_path
        )
        return stored.where(F.col(self.spec.bucket_col).isin(buckets))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spec = self.spec
        counted = (
            batch.withColumn(spec.bucket_col, spec.bucket(F.col("observed_at")))
            .where(F.col("loaded_at") <= spec.horizon_end(F.col(spec.bucket_col)))
            .select(*OBSERVATION_COLUMNS, spec.bucket_col)
            .distinct()
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            # The buckets one micro-batch touches: a short list (days or months of one delivery window).
            buckets = [r[0] for r in counted.select(spec.bucket_col).distinct().collect()]
            if not buckets:
                return
            stored = self._facts(spark, buckets)
            new_facts = counted
            if stored is not None:
                earlier = stored.where(F.col(BATCH) != F.lit(batch_id)).drop(BATCH)
                same = [counted[c].eqNullSafe(earlier[c]) for c in OBSERVATION_COLUMNS + [spec.bucket_col]]
                new_facts = counted.join(earlier, same, "left_anti")
            (
                new_facts.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                .repartitionByRange(spec.bucket_col, "station_id", "sensor_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(spec.bucket_col, BATCH)
                .parquet(self.facts_path)
            )
            facts = self._facts(spark, buckets)
            fresh = spec.aggregate(facts.drop(BATCH, spec.bucket_col))
            (
                fresh.repartition(spec.bucket_col)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(spec.bucket_col)
                .parquet(self.rollup_path)
            )
        finally:
            counted.unpersist()


def start_rollup_stream(
    spark: SparkSession,
    source: str,
    spec: RollupSpec,
    work: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; facts, rollup and checkpoint live under ``work``.

    Returns the StreamingQuery.  With ``available_now`` the query processes
    everything present and stops; otherwise it runs until stopped.
    """
    updater = RollupUpdater(spec, f"{work}/facts", f"{work}/rollup")
    writer = (
        read_feed(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(updater)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_rollup(spark: SparkSession, work: str, columns: list[str]) -> DataFrame:
    """The rollup table maintained under ``work``."""
    return spark.read.parquet(f"{work}/rollup").select(*columns)
