"""Decimal rounding of double results.

Means of one-decimal readings often land exactly on a rounding tie, where
binary floating-point noise would decide the direction.  Casting to a
decimal with nine places first removes that noise, so the tie is resolved
by the rule asked for, not by the last bit of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,9)"


def round_half_up(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(col.cast(_EXACT), places).cast("double")


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves to the even neighbour."""
    return F.bround(col.cast(_EXACT), places).cast("double")
