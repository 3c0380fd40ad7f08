"""Spreading small, unsplittable inputs over the available cores.

A table stored as one file with one row group scans as a single task, so
every per-row step before the first shuffle would run on one core.  When a
scan yields fewer partitions than the session's default parallelism, the
rows are redistributed round-robin first.  Large inputs already scan as
many tasks and are returned unchanged, so no shuffle is added at scale.

Steps that hold the rows they group get partitions of bounded size instead,
see :func:`spread_by_keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one partition of :func:`spread_by_keys`.  Grouping a partition of readings takes about 250 MB.
TASK_ROWS = 400_000
#: Most partitions, unless the session's shuffles have more.  Beyond them partitions grow.
MAX_PARTITIONS = 10_000


def spread(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def bounded_partitions(df: DataFrame) -> int:
    """Partitions that have about :data:`TASK_ROWS` rows each at any size of ``df``.

    The rows are counted, which reads only the footers of a Parquet table.
    """
    spark = df.sparkSession
    most = max(MAX_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = max(spark.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return min(wanted, most)


def spread_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` share a partition; there are :func:`bounded_partitions`.

    Left to itself, Spark joins partitions up to a size in compressed bytes, and a task that groups
    such a partition can need twenty times as much memory.
    """
    return df.repartition(bounded_partitions(df), *keys)
