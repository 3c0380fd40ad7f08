"""Stored tables that a job replaces on each run.

A table is a folder under the shared one, with one sub-folder per version.  A new version
is current as soon as it is complete; readers of an older one aren't disturbed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlens.session import shared_dir
from sensorlens.sources.writers import materialize


def _root(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/sensorlens/tables/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """An unused folder for the next version of table ``name``; later versions sort after earlier ones."""
    return f"{_root(spark, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the current contents of table ``name`` and read them back."""
    return materialize(df, new_version(df.sparkSession, name), partition_by)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete version of table ``name``; raises if there is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_root(spark, name)}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    versions = sorted(status.getPath().getParent().toString() for status in found or [])
    if not versions:
        raise LookupError(f"table {name} has not been stored yet")
    return spark.read.parquet(versions[-1])
