"""Continuous ingest of the reading feed into a deduplicated, weekly-partitioned table.

Each micro-batch reduces its deliveries to one row per observation with the
earliest ``loaded_at``, drops observations the table already holds, and
appends the rest under ``chunk_start=<week>/batch_id=<n>``.  A replayed
batch overwrites its own ``batch_id`` partition, so restarts never
duplicate rows; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.timecols import week_chunk_start
from sensorlens.model import OBSERVATION_COLUMNS, READINGS
from sensorlens.streaming.rollups import BATCH, read_feed
from sensorlens.session import path_exists

CHUNK = "chunk_start"
TABLE_SCHEMA = T.StructType(
    [f for f in READINGS.fields if f.name in OBSERVATION_COLUMNS]
    + [T.StructField("first_loaded_at", T.TimestampNTZType()), T.StructField(CHUNK, T.TimestampNTZType())]
)
_STORED = T.StructType(TABLE_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream."""

    def __init__(self, table_path: str) -> None:
        self.table_path = table_path

    def stored(self, spark: SparkSession, chunks: list, batch_id: int | None = None) -> DataFrame:
        """Stored observations of the given weeks, or only those that one batch added."""
        stored = spark.read.schema(_STORED).parquet(self.table_path).where(F.col(CHUNK).isin(chunks))
        return stored if batch_id is None else stored.where(F.col(BATCH) == F.lit(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> list:
        """Stores the new observations and returns the weeks that the batch touches."""
        spark = batch.sparkSession
        firsts = (
            batch.groupBy(*OBSERVATION_COLUMNS)
            .agg(F.min("loaded_at").alias("first_loaded_at"))
            .withColumn(CHUNK, week_chunk_start(F.col("observed_at")))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            # Weeks touched by one micro-batch: a short list.
            chunks = [r[0] for r in firsts.select(CHUNK).distinct().collect()]
            if not chunks:
                return []
            new_rows = firsts
            if path_exists(spark, self.table_path):
                earlier = self.stored(spark, chunks).where(F.col(BATCH) != F.lit(batch_id))
                same = [firsts[c].eqNullSafe(earlier[c]) for c in OBSERVATION_COLUMNS]
                new_rows = firsts.join(earlier, same, "left_anti")
            (
                new_rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
                .repartitionByRange(CHUNK, "station_id", "sensor_id", "observed_at")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(CHUNK, BATCH)
                .parquet(self.table_path)
            )
            return chunks
        finally:
            firsts.unpersist()


def start_ingest_stream(spark: SparkSession, source: str, work: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start ingesting ``source`` into ``work``/table, checkpointing in ``work``/checkpoint."""
    writer = (
        read_feed(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(IngestBatch(f"{work}/table"))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    """The ingested table, one row per distinct observation."""
    return spark.read.schema(_STORED).parquet(f"{work}/table").select(*[f.name for f in TABLE_SCHEMA.fields])
