"""Writers: snapshots, partitioned tables and portable exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Times in exports keep their microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: Most rows of one CSV file.
CSV_ROWS = 200_000


def materialize(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Store ``df`` as Parquet in the new folder ``path`` and read it back.

    ``path`` must not exist yet; nothing already stored is replaced.

    Reading back cuts the lineage: later steps start from the stored files.

    ``cluster_by`` range-partitions the rows on those columns first.  With
    ``partition_by`` the range key is the partition columns followed by
    ``cluster_by``, so each task writes a few neighbouring partitions while a
    large partition is still split over several tasks.  Without it the rows
    are also sorted within each file, so the Parquet min/max statistics let a
    filter on the leading column skip whole files and row groups.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    elif cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, ';' as separator and '.' as decimal point.

    A file with line breaks in its fields is read by one task, so none gets more than :data:`CSV_ROWS` rows.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("maxRecordsPerFile", CSV_ROWS)
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per line (splittable, unlike one JSON array)."""
    df.write.mode("errorifexists").option("encoding", "UTF-8").option("timestampNTZFormat", TIME_FORMAT).json(path)
