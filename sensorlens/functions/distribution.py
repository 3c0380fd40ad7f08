"""Exact distribution statistics for groups of any size.

Exact percentiles need every distinct value of a group.  Instead of
shipping the raw rows of a group to one task, values are first counted per
(group, value) -- a map-side combined aggregate whose shuffle spreads even
a hot group over many tasks by value -- and the percentile is then taken
over those (value, count) pairs with ``percentile(value, p, frequency)``.
A group then costs one row per distinct value, which for readings of a
fixed resolution is small and bounded whatever the number of rows.

The sample deviation comes from the same pairs, as the weighted squares of
their distances from the mean, so the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT = "_dist_count"


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, _dist_count): rows per group and value, nulls included."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(COUNT))


def distribution_from_counts(
    counted: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    mode: bool = False,
    keep_empty: bool = False,
    deviation: bool = False,
) -> DataFrame:
    """Statistics per group from the output of :func:`value_counts`.

    Columns: keys, ``rows`` (all rows, null values included), ``n`` (non-null
    values), min_value, max_value, mean_value, the percentiles ``probs``
    (continuous, linear interpolation) named ``names``, and with ``mode``
    mode_value (the most frequent value, smallest on ties), with ``deviation``
    stddev (the sample deviation, null for one value).  Groups without
    any non-null value are dropped unless ``keep_empty``.
    """
    keys = list(keys)
    v = F.col(value)
    c = F.col(COUNT)
    valued = F.when(v.isNotNull(), c)
    aggs = [
        F.sum(c).alias("rows"),
        F.coalesce(F.sum(valued), F.lit(0)).alias("n"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        (F.sum(v * c) / F.sum(valued)).alias("mean_value"),
    ]
    if probs:
        aggs.append(F.percentile(v, list(probs), c).alias("_dist_p"))
    if mode:
        # Most frequent value; ties go to the smallest (the largest -value).
        aggs.append(F.max_by(v, F.struct(valued, -v)).alias("mode_value"))
    if deviation:
        aggs.append(F.collect_list(F.when(v.isNotNull(), F.struct(v.alias("v"), c.alias("c")))).alias("_dist_pairs"))
    out = counted.groupBy(*keys).agg(*aggs)
    if not keep_empty:
        out = out.where(F.col("n") > 0)
    cols = [F.col(k) for k in keys] + [F.col(x) for x in ("rows", "n", "min_value", "max_value", "mean_value")]
    for i, name in enumerate(names[: len(probs)]):
        cols.append(F.col("_dist_p")[i].alias(name))
    if mode:
        cols.append(F.col("mode_value"))
    if deviation:
        off = lambda pair: pair["v"] - F.col("mean_value")
        squares = F.aggregate("_dist_pairs", F.lit(0.0), lambda s, pair: s + pair["c"] * off(pair) * off(pair))
        cols.append(F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("stddev"))
    return out.select(*cols)


def distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q1", "median", "q3"),
    moments: bool = True,
    mode: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Per group of ``keys`` over the raw rows of ``df``.

    As :func:`distribution_from_counts`, with the deviation unless ``moments`` is false.
    """
    keys = list(keys)
    return distribution_from_counts(value_counts(df, keys, value), keys, value, probs, names, mode, keep_empty, moments)
