"""Joins against dimension-sized tables.

A dimension is broadcast only after its row count has been checked against
a bound; above the bound the join is left to the planner, where adaptive
execution picks a broadcast from runtime sizes or falls back to a
sort-merge join with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension (in rows) that is broadcast on sight.  A row of these
#: tables is well under 1 KiB, so the bound keeps a broadcast under ~100 MiB.
BROADCAST_MAX_ROWS = 100_000


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check stops counting after ``max_rows + 1`` rows, so it is cheap
    even when the table is large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_computed(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """:func:`maybe_broadcast` for a side that is computed, e.g. aggregated from a fact table.

    The side is checkpointed first (to the session's shared checkpoint
    folder), so the size check and the join both read the stored rows; a
    plain check would compute the aggregate twice, once for the count and
    once for the join.
    """
    return maybe_broadcast(df.checkpoint(eager=True), max_rows)


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact DataFrame to a dimension, broadcasting it when proven small."""
    return facts.join(maybe_broadcast(dim, max_rows), on=on, how=how)
