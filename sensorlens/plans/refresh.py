"""Scheduled refresh of stored rollups over a recent window.

A refresh at time ``now`` recomputes every whole bucket ``B`` with
``now - start_offset <= B`` and ``B + width <= now - end_offset`` from the
observations available at ``now``, and leaves every other bucket as it was.
Only the refreshed bucket partitions are overwritten (dynamic partition
overwrite); a refreshed bucket that no longer has data is overwritten with
an empty partition, so it disappears from the table.  Refreshing twice at
the same ``now`` changes nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.timecols import ntz
from sensorlens.model import observations


def available_observations(readings: DataFrame, at: str) -> DataFrame:
    """Observations with at least one delivery loaded at or before ``at``."""
    return observations(readings.where(F.col("loaded_at") <= ntz(at)))


def _parse(ts: str) -> dt.datetime:
    return dt.datetime.fromisoformat(ts)


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def day_buckets(now: str, start_offset: dt.timedelta, end_offset: dt.timedelta) -> list[dt.date]:
    """Whole days D with now - start_offset <= D and D + 1 day <= now - end_offset."""
    t = _parse(now)
    lo, hi = t - start_offset, t - end_offset
    d = lo.date() if lo == dt.datetime.combine(lo.date(), dt.time()) else lo.date() + dt.timedelta(days=1)
    out = []
    while dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1) <= hi:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def _minus_months(t: dt.datetime, months: int) -> dt.datetime:
    """``t`` moved back by whole months, the day clipped to the month's length."""
    y, m = divmod(t.month - 1 - months, 12)
    year, month = t.year + y, m + 1
    return t.replace(year=year, month=month, day=min(t.day, calendar.monthrange(year, month)[1]))


def month_buckets(now: str, start_months: int, end_offset: dt.timedelta) -> list[dt.date]:
    """Whole months M with now - start_months <= M and M + 1 month <= now - end_offset."""
    t = _parse(now)
    lo, hi = _minus_months(t, start_months), t - end_offset
    m = lo.date().replace(day=1)
    if dt.datetime.combine(m, dt.time()) < lo:
        m = _add_months(m, 1)
    out = []
    while dt.datetime.combine(_add_months(m, 1), dt.time()) <= hi:
        out.append(m)
        m = _add_months(m, 1)
    return out


def write_rollup(rollup: DataFrame, path: str, bucket_col: str) -> None:
    """Store a rollup partitioned by its bucket column, replacing earlier contents."""
    rollup.repartition(bucket_col).write.mode("overwrite").partitionBy(bucket_col).parquet(path)


def refresh(
    spark: SparkSession,
    path: str,
    bucket_col: str,
    buckets: list[dt.date],
    obs: DataFrame,
    rollup: Callable[[DataFrame], DataFrame],
    bucket_of: Callable[[F.Column], F.Column],
) -> None:
    """Recompute ``buckets`` of the rollup stored at ``path`` from ``obs``.

    ``bucket_of`` maps observed_at to the bucket value; ``rollup`` builds the
    rollup rows (including ``bucket_col``) from observations.
    """
    if not buckets:
        return
    wanted = [F.lit(b) for b in buckets]
    # The plain bounds reach the scan, which the bucket expression doesn't.
    last = max(buckets)
    end = _add_months(last, 1) if bucket_col == "month" else last + dt.timedelta(days=1)
    at = F.col("observed_at")
    in_window = obs.where(
        (at >= ntz(f"{min(buckets)} 00:00:00")) & (at < ntz(f"{end} 00:00:00")) & bucket_of(at).isin(*wanted)
    )
    fresh = rollup(in_window).checkpoint()
    (
        fresh.repartition(bucket_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket_col)
        .parquet(path)
    )
    # Buckets of the window that now have no rows: overwrite them with an empty partition.
    # The list is at most the window's buckets, so collecting it is cheap.
    filled = {r[0] for r in fresh.select(bucket_col).distinct().collect()}
    empty = spark.createDataFrame([], fresh.drop(bucket_col).schema)
    for b in buckets:
        if b not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/{bucket_col}={b.isoformat()}")
