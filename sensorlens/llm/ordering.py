"""Running totals over groups of any size, without a window over a whole group.

The order is cut into buckets of a bounded number of rows.  Each bucket is one
window of its own, and starts from the sum of the buckets before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast

#: Rows that one bucket holds on average.
BUCKET_ROWS = 2_000


def buckets_for(rows: int, bucket_rows: int = BUCKET_ROWS) -> int:
    return max(1, -(-rows // bucket_rows))


def random_bucket(order: Column, buckets: int) -> Column:
    """The bucket of a random 64-bit ``order``, rising with it."""
    return F.floor((order.cast("double") / 2.0**64 + 0.5) * buckets).cast("long")


def running_total(
    df: DataFrame,
    within: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: Column,
    name: str,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same group that come before.

    Groups are given by ``within``; rows come by ``bucket``, then by ``order``.
    With ``value`` 1 this numbers the rows of a group from 0 without gaps.
    ``totals`` has the ``total`` of each group and bucket, if the caller has summed them already.
    """
    keys = [*within, bucket]
    if totals is None:
        totals = df.groupBy(*keys).agg(F.sum(value).alias("total"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before_bucket"))
    starts = maybe_broadcast(starts.checkpoint())
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    match = [df[k].eqNullSafe(starts[k]) for k in keys]
    joined = df.join(starts, match).select(*[df[c] for c in df.columns], "before_bucket")
    total = F.col("before_bucket") + F.coalesce(F.sum(value).over(own), F.lit(0))
    return joined.withColumn(name, total).drop("before_bucket")
