"""Merging batches of the reading feed into an observation table keyed by reading id.

The merge keeps, per reading id, the content of its latest delivery and the
first and last delivery times.  It is associative and idempotent: any split
of the feed into ordered batches gives the same table, and applying a batch
twice changes nothing.  Each run writes a new version of the table and
records the batches it applied in a ledger, so a rerun over batches already
applied is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.session import path_exists

CONTENT = ["station_id", "sensor_id", "observed_at", "value", "unit"]
TABLE = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("last_loaded_at", T.TimestampNTZType()),
    ]
)
LEDGER = T.StructType(
    [
        T.StructField("batch_day", T.DateType()),
        T.StructField("digest", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)


def latest_per_reading(deliveries: DataFrame) -> DataFrame:
    """One row per reading id: content of the latest delivery, first and last delivery time."""
    return deliveries.groupBy("reading_id").agg(
        F.max_by(F.struct(*CONTENT), F.col("loaded_at")).alias("_c"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select("reading_id", *[F.col(f"_c.{c}").alias(c) for c in CONTENT], "first_loaded_at", "last_loaded_at")


def merge(table: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The table after merging ``deliveries`` (reading rows with ``loaded_at``)."""
    new = latest_per_reading(deliveries)
    old = table.select(*[F.col(c).alias(f"o_{c}") for c in TABLE.fieldNames()])
    joined = new.join(old, new["reading_id"] == old["o_reading_id"], "full")
    newer = F.col("o_reading_id").isNull() | (
        F.col("reading_id").isNotNull() & (F.col("last_loaded_at") >= F.col("o_last_loaded_at"))
    )
    cols = [F.coalesce("reading_id", "o_reading_id").alias("reading_id")]
    cols += [F.when(newer, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c) for c in CONTENT]
    cols += [
        F.least("first_loaded_at", "o_first_loaded_at").alias("first_loaded_at"),
        F.greatest("last_loaded_at", "o_last_loaded_at").alias("last_loaded_at"),
    ]
    return joined.select(*cols)


def _batches(feed: DataFrame) -> DataFrame:
    """Each calendar day of ``loaded_at`` with a digest of its deliveries, whatever their order."""
    rows = F.xxhash64("reading_id", *CONTENT, "loaded_at").cast("decimal(38,0)")
    return feed.groupBy(F.to_date("loaded_at").alias("batch_day")).agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(rows).cast("string")).alias("digest")
    )


def apply_pending(spark: SparkSession, feed: DataFrame, root: str) -> str:
    """Merge every daily batch of ``feed`` that the ledger under ``root`` doesn't have in this form.

    Batches are the calendar days of ``loaded_at``.  A day whose deliveries have
    changed since it was applied is merged again, so late ones are never lost.
    Returns the path of the current table version.  A version or ledger that
    exists but can't be read raises.
    """
    applied, current, done = spark.createDataFrame([], LEDGER), None, 0
    if path_exists(spark, f"{root}/ledger"):
        applied = spark.read.schema(LEDGER).parquet(f"{root}/ledger")
        current = applied.agg(F.max("version")).first()[0]
        done = int(current or 0)
    # The pending days: at most one row per calendar day of the feed, a short list.
    pending = _batches(feed).join(applied, ["batch_day", "digest"], "left_anti").collect()
    if not pending and current:
        return f"{root}/versions/{current}"
    if current:
        table = spark.read.schema(TABLE).parquet(f"{root}/versions/{current}")
    else:
        table = spark.createDataFrame([], TABLE)
    version = f"{done + 1:06d}"
    days = feed.where(F.to_date("loaded_at").isin([r["batch_day"] for r in pending]))
    merge(table, days).write.mode("overwrite").parquet(f"{root}/versions/{version}")
    entries = [(r["batch_day"], r["digest"], version) for r in pending]
    spark.createDataFrame(entries, LEDGER).write.mode("append").parquet(f"{root}/ledger")
    return f"{root}/versions/{version}"
