"""Session settings and the shared output folder.

Jobs that store tables write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh sub-folder per run, so concurrent or
repeated runs never overwrite each other and nothing machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on.  Adaptive execution re-plans joins from runtime
#: sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


#: Target bytes of one shuffle partition.  Adaptive execution coalesces
#: small partitions toward it and splits skewed join partitions around it.
PARTITION_BYTES = 512 * 1024 * 1024


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total stored bytes under ``paths``, from file-system metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getContentSummary(path).getLength()
    return total


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``.  A store that can't be reached raises."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def shuffle_partitions_for(spark: SparkSession, size: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions so that ``size`` input bytes give about ``partition_bytes`` each.

    Never fewer than the cluster's default parallelism, so every core has work.
    """
    return max(spark.sparkContext.defaultParallelism, -(-size // partition_bytes))


def configure(
    spark: SparkSession, input_size: int | None = None, partition_bytes: int = PARTITION_BYTES
) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session.

    With ``input_size`` (bytes, e.g. from :func:`input_bytes` over the feed)
    the shuffle is sized for it: ``spark.sql.shuffle.partitions`` gives about
    ``partition_bytes`` per partition before any reduction, and adaptive
    execution coalesces the partitions of the smaller, aggregated stages
    toward that size.  Without it the session's own sizing is kept.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_size is not None:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(spark, input_size, partition_bytes)))
        # Coalesce toward partition_bytes rather than toward one partition per core.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/sensorlens/{job}/{uuid.uuid4().hex}"
