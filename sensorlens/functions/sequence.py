"""Consecutive-row pairing within a time-ordered group, without hot tasks.

A plain ``lag`` over ``Window.partitionBy(series).orderBy(time)`` sends a
whole series to one task; a station that holds a third of the feed would
then run in one task.  Here the window is partitioned by (group, calendar
day) instead, so no task holds more than one group-day.  The first row of
each day takes its predecessor from the last row of the group's previous
day with data, found on a small per-day aggregate (one row per group and
day) and joined back on the same (group, day) keys the window already
partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_seq_day"
_RN = "_seq_rn"
_LAST = "_seq_last"
_PREV_LAST = "_seq_prev_last"


class SortKey:
    """An ascending sort on one column with explicit null placement."""

    def __init__(self, name: str, nulls_last: bool) -> None:
        self.name = name
        self.nulls_last = nulls_last

    def window_column(self) -> Column:
        c = F.col(self.name)
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def struct_fields(self, i: int) -> list[Column]:
        c = F.col(self.name)
        flag = c.isNull() if self.nulls_last else c.isNotNull()
        return [flag.alias(f"n{i}"), c.alias(f"k{i}")]


def asc_nulls_last(name: str) -> SortKey:
    return SortKey(name, nulls_last=True)


def asc_nulls_first(name: str) -> SortKey:
    return SortKey(name, nulls_last=False)


def _keys(order: Sequence[str | SortKey]) -> list[SortKey]:
    return [asc_nulls_first(o) if isinstance(o, str) else o for o in order]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str | SortKey],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered within ``keys`` by ``order``, whose first key must be
    ``time_col`` ascending.  ``order`` should be total, or ties are broken
    arbitrarily.  The first row of a group gets nulls.  Rows with a null
    key or time are left out.
    """
    sort_keys = _keys(order)
    if sort_keys[0].name != time_col:
        raise ValueError("the first sort key must be the time column")
    keys = list(keys)
    day_keys = keys + [_DAY]
    # Rows with a null key or time have no place in a sequence.  Filtering them
    # once, before the two branches below, gives both branches the same plan,
    # so the input is computed once and its shuffle reused by the second branch.
    present = F.col(time_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    dated = df.where(present).withColumn(_DAY, F.to_date(F.col(time_col)))

    in_day = Window.partitionBy(*day_keys).orderBy(*[k.window_column() for k in sort_keys])
    paired = dated.withColumn(_RN, F.row_number().over(in_day))
    for c in carry:
        paired = paired.withColumn(prefix + c, F.lag(F.col(c)).over(in_day))

    # Last row of each (group, day).  Time leads the order, so when only the
    # time is carried the last row's time is the day's maximum, which a hash
    # aggregate finds; other columns need max_by over a struct that sorts
    # like the window.
    if set(carry) == {time_col}:
        last = F.struct(F.max(F.col(time_col)).alias(time_col))
    else:
        sort_struct = F.struct(*[f for i, k in enumerate(sort_keys) for f in k.struct_fields(i)])
        last = F.max_by(F.struct(*[F.col(c) for c in carry]), sort_struct)
    last_of_day = dated.groupBy(*day_keys).agg(last.alias(_LAST))
    by_day = Window.partitionBy(*keys).orderBy(F.col(_DAY))
    prev_day_last = last_of_day.select(
        *day_keys, F.lag(F.col(_LAST)).over(by_day).alias(_PREV_LAST)
    )

    joined = paired.join(prev_day_last, on=day_keys, how="left")
    first = F.col(_RN) == F.lit(1)
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(first, F.col(_PREV_LAST).getField(c)).otherwise(F.col(prefix + c)),
        )
    return joined.drop(_DAY, _RN, _PREV_LAST)


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[str | SortKey],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Every (previous, current) pair of adjacent rows; first rows are dropped.

    ``carry`` must include ``time_col``.
    """
    if time_col not in carry:
        raise ValueError("carry must include the time column")
    out = with_previous(df, keys, time_col, order, carry, prefix)
    return out.where(F.col(prefix + time_col).isNotNull())
