"""Time expressions on wall-clock (``timestamp_ntz``) columns.

All results stay independent of the session time zone: differences are
taken with ``timestamp_diff`` on zoneless values, and truncations are cast
back to ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000.0


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with fractions."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_SECOND)


def minutes_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def truncate_ntz(unit: str, ts: Column) -> Column:
    """``date_trunc`` that keeps the zoneless type.

    Parts are rebuilt with ``make_timestamp_ntz`` so no session zone is
    involved.  Supports 'hour', 'day' and 'month'.
    """
    unit = unit.lower()
    zero = F.lit(0)
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)
    if unit == "day":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), zero, zero, zero)
    if unit == "month":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)
    raise ValueError(f"unsupported unit {unit!r}")


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return F.dayofweek(ts) - F.lit(1)


def week_chunk_start(ts: Column, days: int = 7) -> Column:
    """Start of the ``days``-wide interval holding ``ts``, counted from 1970-01-01 00:00.

    With 7 days the chunks start on Thursdays, like fixed-width time buckets
    anchored at the epoch.
    """
    width = days * 86_400 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    start_micros = F.floor(micros / F.lit(width)) * F.lit(width)
    return F.timestamp_add("MICROSECOND", start_micros, epoch)


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'YYYY-MM-DD HH:MM:SS'."""
    return F.lit(text).cast("timestamp_ntz")
