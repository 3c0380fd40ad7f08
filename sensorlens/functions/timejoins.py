"""Joins on time: the latest earlier row, and overlapping intervals.

Both cut time into buckets of equal width and add the bucket to the join keys.  So no task
holds more than one key's bucket, however many rows a key has, and no row is compared with
rows that lie far from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.timecols import MICROS_PER_SECOND, ntz

_DAY_MINUTES = 24 * 60


def time_bucket(ts: Column, minutes: float) -> Column:
    """Number of the ``minutes``-wide bucket that holds ``ts``, counted from 1970-01-01 00:00."""
    width = int(minutes * 60 * MICROS_PER_SECOND)
    return F.floor(F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts) / F.lit(width))


def latest_before(
    rows: DataFrame, earlier: DataFrame, keys: Sequence[str], time_col: str, carry: Sequence[str], tolerance_minutes: float,
    prefix: str = "latest_",
) -> DataFrame:
    """Adds the ``carry`` columns of the latest row of ``earlier`` with equal keys, at or before each row's time.

    The time may lie ``tolerance_minutes`` back, that bound included.  The new columns are named with
    ``prefix``; without such a row they are null, and so they are for rows with a null key or time.
    ``earlier`` has one row per keys and time.  Both inputs are sorted together, so no pairs are listed.
    """
    width = max(_DAY_MINUTES, tolerance_minutes)
    time, bucket = F.col(time_col), F.col("_bucket")
    values = F.struct(time.alias(time_col), *[F.col(c) for c in carry if c != time_col])
    # A row that can still serve the next bucket is copied there.
    until = time_bucket(time + F.make_dt_interval(mins=F.lit(int(tolerance_minutes))), width)
    offered = earlier.select(
        *keys, time_col, values.alias("_earlier"), F.explode(F.array_distinct(F.array(time_bucket(time, width), until))).alias("_bucket")
    )
    own = F.struct(*[F.col(c) for c in rows.columns])
    asked = rows.select(*keys, time_col, own.alias("_row"), time_bucket(time, width).alias("_bucket"))
    both = offered.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).unionByName(
        asked.withColumn("_earlier", F.lit(None).cast(offered.schema["_earlier"].dataType))
    )
    in_order = Window.partitionBy(*keys, bucket).orderBy(time_col, F.col("_row").isNotNull())
    found = F.last("_earlier", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    near = F.timestamp_diff("MICROSECOND", F.col(f"_found.{time_col}"), time) <= int(tolerance_minutes * 60 * MICROS_PER_SECOND)
    paired = both.withColumn("_found", found).where(F.col("_row").isNotNull())
    return paired.select("_row.*", *[F.when(near, F.col(f"_found.{c}")).alias(prefix + c) for c in carry])


def overlapping(
    left: DataFrame, right: DataFrame, keys: Sequence[str], start: str, end: str, bucket_minutes: float = 7 * _DAY_MINUTES
) -> DataFrame:
    """All pairs of intervals with equal keys that share more than a point in time, each pair once.

    Intervals run from ``start`` to ``end``.  Returns the keys, both intervals as structs ``left`` and
    ``right``, and ``overlap_start`` and ``overlap_end``.  An interval has a row in each bucket that it
    touches; a pair that meets in several buckets counts in that where the overlap starts.
    """

    def placed(df: DataFrame, name: str) -> DataFrame:
        touched = F.sequence(time_bucket(F.col(start), bucket_minutes), time_bucket(F.col(end), bucket_minutes))
        own = F.struct(*[F.col(c) for c in df.columns if c not in keys])
        return df.where(F.col(start) < F.col(end)).select(*keys, own.alias(name), F.explode(touched).alias("_bucket"))

    first = F.greatest(F.col(f"left.{start}"), F.col(f"right.{start}"))
    last = F.least(F.col(f"left.{end}"), F.col(f"right.{end}"))
    return (
        placed(left, "left").join(placed(right, "right"), [*keys, "_bucket"])
        .where((first < last) & (F.col("_bucket") == time_bucket(first, bucket_minutes)))
        .select(*keys, "left", "right", first.alias("overlap_start"), last.alias("overlap_end"))
    )
