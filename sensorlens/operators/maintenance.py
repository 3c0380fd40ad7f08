"""Time-partitioned observation tables: load, compaction, retention, trimming and inventory.

The table is Parquet partitioned by ``chunk_start``, the start of the
7-day interval (counted from 1970-01-01, so chunks start on Thursdays)
holding ``observed_at``.  Every maintenance step writes a new path and
never rewrites files in place; the old table stays readable until the
caller drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.timecols import ntz, week_chunk_start
from sensorlens.model import OBSERVATION_COLUMNS, READINGS

CHUNK = "chunk_start"
CHUNK_DAYS = 7

_OBS_FIELDS = [f for f in READINGS.fields if f.name in OBSERVATION_COLUMNS]
PARTITIONED = T.StructType(_OBS_FIELDS + [T.StructField(CHUNK, T.TimestampNTZType())])
COMPACTED = T.StructType(PARTITIONED.fields[:-1] + [T.StructField("compacted", T.BooleanType()), PARTITIONED.fields[-1]])


def trim_from(obs: DataFrame, cutoff: str) -> DataFrame:
    """Observations strictly before ``cutoff``."""
    return obs.where(F.col("observed_at") < ntz(cutoff))


def removed_from(obs: DataFrame, cutoff: str) -> DataFrame:
    """How many observations :func:`trim_from` removes, in one row."""
    return obs.where(F.col("observed_at") >= ntz(cutoff)).agg(F.count("*").alias("rows_removed"))


def with_chunk(obs: DataFrame, days: int = CHUNK_DAYS) -> DataFrame:
    return obs.select(*OBSERVATION_COLUMNS).withColumn(CHUNK, week_chunk_start(F.col("observed_at"), days))


def write_time_partitioned(obs: DataFrame, path: str, days: int = CHUNK_DAYS) -> None:
    """Write observations partitioned by their ``days``-wide chunk.

    Rows are range-partitioned by chunk and then series and time before
    writing: each chunk gets few files, and a chunk holding a large share of
    the rows is still split over several tasks.
    """
    (
        with_chunk(obs, days)
        .repartitionByRange(CHUNK, "station_id", "sensor_id", "observed_at")
        .sortWithinPartitions(CHUNK, "station_id", "sensor_id", "observed_at")
        .write.mode("errorifexists")
        .partitionBy(CHUNK)
        .parquet(path)
    )


def read_time_partitioned(
    spark: SparkSession,
    path: str,
    start: str | None = None,
    end: str | None = None,
    schema: T.StructType = PARTITIONED,
    days: int = CHUNK_DAYS,
) -> DataFrame:
    """Read a chunked table, limited to ``start <= observed_at < end`` when given.

    The bounds are also turned into bounds on ``chunk_start``, so only
    chunks that overlap the period are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    width = F.expr(f"INTERVAL {days} DAYS")
    if start is not None:
        df = df.where(F.col(CHUNK) > ntz(start) - width).where(F.col("observed_at") >= ntz(start))
    if end is not None:
        df = df.where(F.col(CHUNK) < ntz(end)).where(F.col("observed_at") < ntz(end))
    return df


def _chunk_end(days: int = CHUNK_DAYS) -> F.Column:
    return F.col(CHUNK) + F.expr(f"INTERVAL {days} DAYS")


def compact(
    spark: SparkSession,
    path: str,
    out: str,
    now: str,
    older_than_days: int = 7,
    days: int = CHUNK_DAYS,
) -> None:
    """Rewrite chunks that ended at least ``older_than_days`` before ``now`` into ``out``.

    Old chunks are clustered by series with the newest time first and
    written zstd-compressed; newer chunks are copied as they are, without a shuffle.  A
    ``compacted`` column records which chunks were rewritten.  Rows are
    never changed.  The rows are range-partitioned on the same order they
    are sorted in, so a chunk gets few files yet a large chunk is still
    written by several tasks.
    """
    table = spark.read.schema(PARTITIONED).parquet(path)
    horizon = ntz(now) - F.expr(f"INTERVAL {older_than_days} DAYS")
    is_old = F.coalesce(_chunk_end(days) <= horizon, F.lit(False))
    columns = [f.name for f in COMPACTED.fields]
    (
        table.where(is_old)
        .repartitionByRange(CHUNK, "station_id", "sensor_id", F.col("observed_at").desc())
        .sortWithinPartitions(CHUNK, "station_id", "sensor_id", F.col("observed_at").desc())
        .withColumn("compacted", F.lit(True))
        .select(*columns)
        .write.mode("errorifexists")
        .option("compression", "zstd")
        .partitionBy(CHUNK)
        .parquet(out)
    )
    newer = table.where(~is_old).withColumn("compacted", F.lit(False)).select(*columns)
    newer.write.mode("append").partitionBy(CHUNK).parquet(out)


def apply_retention(
    spark: SparkSession, path: str, out: str, cutoff: str, days: int = CHUNK_DAYS, schema: T.StructType = PARTITIONED
) -> None:
    """Copy to ``out`` every chunk that does not end at or before ``cutoff``.

    A chunk holding the cutoff is kept whole.  Only the partition column is
    filtered, so dropped chunks are never read.
    """
    table = spark.read.schema(schema).parquet(path)
    kept = table.where(_chunk_end(days) > ntz(cutoff))
    kept.write.mode("errorifexists").partitionBy(CHUNK).parquet(out)


def partition_inventory(spark: SparkSession, path: str, days: int = CHUNK_DAYS) -> DataFrame:
    """Per chunk, newest first: range, rows, observed extremes, compacted flag and data files."""
    table = spark.read.schema(COMPACTED).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file")
    )
    return (
        table.groupBy(CHUNK)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("observed_at").alias("min_observed_at"),
            F.max("observed_at").alias("max_observed_at"),
            F.coalesce(F.max("compacted"), F.lit(False)).alias("compacted"),
            F.countDistinct("_file").alias("files"),
        )
        .select(
            F.col(CHUNK).alias("range_start"),
            _chunk_end(days).alias("range_end"),
            "rows",
            "min_observed_at",
            "max_observed_at",
            "compacted",
            "files",
        )
        .orderBy(F.col("range_start").desc())
    )


def latest_readings(obs: DataFrame, by: str = "station_id", n: int = 5) -> DataFrame:
    """The ``n`` latest observations per station (or sensor), newest first.

    Ranking runs in two steps: first within (group, day), keeping ``n``
    candidates per day, then within the group over those candidates, so a
    busy station is never ranked in one task over all its rows.
    """
    order = [
        F.col("observed_at").desc(),
        F.col("sensor_id").asc(),
        F.col("value").asc_nulls_last(),
        F.col("reading_id").asc(),
        F.col("unit").asc_nulls_last(),
    ]
    if by == "sensor_id":
        order[1] = F.col("station_id").asc()
    day = F.to_date("observed_at")
    per_day = Window.partitionBy(by, day).orderBy(*order)
    candidates = obs.withColumn("_r", F.row_number().over(per_day)).where(F.col("_r") <= n)
    per_group = Window.partitionBy(by).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(per_group)).where(F.col("rank") <= n)
    other = "sensor_id" if by == "station_id" else "station_id"
    return ranked.select(
        by, F.col("rank").cast("int").alias("rank"), "reading_id", other, "observed_at", "value", "unit"
    )
