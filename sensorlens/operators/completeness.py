"""Completeness and cadence: missing days, hourly coverage, gaps and sampling intervals.

Everything that pairs consecutive readings goes through
:func:`sensorlens.functions.sequence.consecutive_pairs`, which never puts a
whole series into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution
from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.rounding import round_half_even, round_half_up
from sensorlens.functions.sequence import consecutive_pairs
from sensorlens.functions.timecols import hours_between, minutes_between, ntz
from sensorlens.model import SERIES


def _date(d: str | dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


def _calendar(spark, first: str, last: str) -> DataFrame:
    """Every date from ``first`` to ``last`` inclusive; empty when last < first."""
    one = spark.range(1, numPartitions=1)
    return (
        one.select(F.explode(F.sequence(_date(first), _date(last))).alias("day"))
        .where(_date(first) <= _date(last))
    )


def missing_days(readings: DataFrame, first: str = "2025-01-01", last: str = "2025-10-31") -> DataFrame:
    """Dates in [first, last] on which no reading at all was observed."""
    seen = (
        readings.select(F.to_date("observed_at").alias("day"))
        .where(F.col("day").between(_date(first), _date(last)))
        .distinct()
    )
    return _calendar(readings.sparkSession, first, last).join(seen, "day", "left_anti").orderBy("day")


def missing_days_by_station(
    readings: DataFrame, first: str = "2025-01-01", last: str = "2025-10-31"
) -> DataFrame:
    """For each station in the feed, the dates in [first, last] without any of its readings.

    Work is proportional to the output: for each station the days with data
    are sorted, and only the holes between consecutive ones (plus before the
    first and after the last) are expanded into dates.  No station x calendar
    product is built.
    """
    lo, hi = _date(first), _date(last)
    stations = readings.select("station_id").distinct()
    seen = (
        readings.select("station_id", F.to_date("observed_at").alias("day"))
        .where(F.col("day").between(lo, hi))
        .distinct()
    )
    # Sentinels one day outside the range bracket each station's days.
    sentinels = stations.select("station_id", F.date_sub(lo, 1).alias("day")).unionByName(
        stations.select("station_id", F.date_add(hi, 1).alias("day"))
    )
    days = seen.unionByName(sentinels)
    w = Window.partitionBy("station_id").orderBy("day")
    holes = days.withColumn("_next", F.lead("day").over(w)).where(
        F.col("_next").isNotNull() & (F.datediff("_next", "day") > 1)
    )
    out = holes.select(
        "station_id",
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("day"),
    )
    return out.where(lo <= hi).orderBy("station_id", "day")


def monthly_day_coverage(readings: DataFrame) -> DataFrame:
    """Per (year, month) with readings: days with data, days in the month, missing and percentage."""
    d = F.to_date("observed_at")
    per_month = readings.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.countDistinct(d).alias("days_with_data")
    )
    expected = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return per_month.select(
        "year",
        "month",
        "days_with_data",
        expected.alias("expected_days"),
        (expected - F.col("days_with_data")).alias("missing_days"),
        (F.lit(100.0) * F.col("days_with_data") / expected).alias("coverage_pct"),
    ).orderBy("year", "month")


def hourly_coverage(obs: DataFrame, year: int = 2025) -> DataFrame:
    """All 24 hours of one year: observations, stations and share of the year's observations."""
    spark = obs.sparkSession
    in_year = obs.where(
        (F.col("observed_at") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("observed_at") < ntz(f"{year + 1}-01-01 00:00:00"))
    )
    per_hour = in_year.groupBy(F.hour("observed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("station_id").alias("stations")
    )
    hours = spark.range(24, numPartitions=1).select(F.col("id").cast("int").alias("hour"))
    filled = hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"),
        F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
    )
    total = F.sum("observations").over(Window.partitionBy())
    share = F.when(total > 0, round_half_up(F.lit(100.0) * F.col("observations") / total, 2))
    return filled.withColumn("share_pct", share).orderBy("share_pct", "hour")


def hourly_share(obs: DataFrame) -> DataFrame:
    """Observations per hour of day that has any, with the unrounded share of all."""
    per_hour = obs.groupBy(F.hour("observed_at").alias("hour")).agg(F.count(F.lit(1)).alias("observations"))
    total = F.sum("observations").over(Window.partitionBy())
    return per_hour.withColumn("share_pct", F.lit(100.0) * F.col("observations") / total).orderBy("hour")


def _bounded(obs: DataFrame, start: str | None, end: str | None) -> DataFrame:
    if start is not None:
        obs = obs.where(F.col("observed_at") >= ntz(start))
    if end is not None:
        obs = obs.where(F.col("observed_at") < ntz(end))
    return obs


def series_steps(obs: DataFrame, keys=tuple(SERIES)) -> DataFrame:
    """Each pair of consecutive observations of a group of ``keys`` in time order.

    Columns: keys, prev_observed_at, observed_at, minutes (with fractions).
    """
    pairs = consecutive_pairs(
        obs.select(*keys, "observed_at", "value", "reading_id", "unit"),
        list(keys),
        "observed_at",
        ["observed_at", "value", "reading_id", "unit"],
        ["observed_at"],
    )
    return pairs.select(
        *keys,
        "prev_observed_at",
        "observed_at",
        minutes_between(F.col("prev_observed_at"), F.col("observed_at")).alias("minutes"),
    )


def find_gaps(obs: DataFrame, hours: float = 3.0, start: str | None = None, end: str | None = None) -> DataFrame:
    """Consecutive readings of a series strictly more than ``hours`` apart."""
    return gaps_from_steps(series_steps(_bounded(obs, start, end)), hours)


def gaps_from_steps(steps: DataFrame, hours: float = 3.0) -> DataFrame:
    """:func:`find_gaps` over the output of :func:`series_steps`, for reusing stored steps."""
    return steps.where(F.col("minutes") > F.lit(hours * 60.0)).select(
        "station_id",
        "sensor_id",
        F.col("prev_observed_at").alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
        hours_between(F.col("prev_observed_at"), F.col("observed_at")).alias("gap_hours"),
    )


def gap_summary(gaps: DataFrame, stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per known station with gaps: count and shortest, longest, mean and total hours."""
    names = stations.select("station_id", "station_name", "municipality_id").join(
        municipalities.select("municipality_id", "municipality_name"), "municipality_id", "left"
    )
    per_station = gaps.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap_hours").alias("min_hours"),
        F.max("gap_hours").alias("max_hours"),
        F.avg("gap_hours").alias("mean_hours"),
        F.sum("gap_hours").alias("total_hours"),
    )
    return (
        per_station.join(maybe_broadcast(names), "station_id", "inner")
        .select("station_id", "station_name", "municipality_name", "gaps", "min_hours", "max_hours", "mean_hours", "total_hours")
        .orderBy(F.col("gaps").desc(), "station_id")
    )


def intervals(obs: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """Minutes between consecutive observations of each series, kept when in (0, max_minutes]."""
    return intervals_from_steps(series_steps(obs), max_minutes)


def intervals_from_steps(steps: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """:func:`intervals` over the output of :func:`series_steps`, for reusing stored steps."""
    return steps.where((F.col("minutes") > 0) & (F.col("minutes") <= F.lit(max_minutes)))


def interval_stats(obs: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """Per series: count, extremes, mean, median and sample deviation of its intervals."""
    return interval_stats_from_steps(series_steps(obs), max_minutes)


def interval_stats_from_steps(steps: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """:func:`interval_stats` over the output of :func:`series_steps`, for reusing stored steps."""
    d = distribution(intervals_from_steps(steps, max_minutes), SERIES, "minutes", probs=(0.5,), names=("median",))
    return d.select(
        "station_id",
        "sensor_id",
        "n",
        F.col("min_value").alias("min_minutes"),
        F.col("max_value").alias("max_minutes"),
        F.col("mean_value").alias("mean_minutes"),
        F.col("median").alias("median_minutes"),
        F.col("stddev").alias("stddev_minutes"),
    )


def interval_distribution(obs: DataFrame, max_minutes: float = 180.0) -> DataFrame:
    """All series' intervals pooled: count, mean, median, mode, deviation and quartiles."""
    d = distribution(
        intervals(obs, max_minutes).select("minutes"), [], "minutes", mode=True, keep_empty=True
    )
    return d.select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("mean_value").alias("mean_minutes"),
        F.col("median").alias("median_minutes"),
        F.col("mode_value").alias("mode_minutes"),
        F.col("stddev").alias("stddev_minutes"),
        F.col("q1").alias("q1_minutes"),
        F.col("q3").alias("q3_minutes"),
    )


def interval_histogram(obs: DataFrame, max_minutes: float = 180.0, bins: int = 50) -> DataFrame:
    from sensorlens.operators.profile import histogram

    return histogram(intervals(obs, max_minutes), "minutes", bins)


def approx_interval_quantiles(obs: DataFrame, max_minutes: float = 180.0, accuracy: int = 10_000) -> DataFrame:
    """Approximate pooled interval quartiles (relative rank error 1/accuracy); n is exact."""
    q = F.percentile_approx("minutes", [0.25, 0.5, 0.75], accuracy)
    return intervals(obs, max_minutes).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n",
        F.col("_q")[0].alias("q1_minutes"),
        F.col("_q")[1].alias("median_minutes"),
        F.col("_q")[2].alias("q3_minutes"),
    )


def station_spacing(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, sensors mixed: readings and min, mean, max and population deviation
    of minutes between consecutive readings (zero intervals kept), 3 places half-even."""
    steps = series_steps(obs, keys=("station_id",))
    spacing = steps.groupBy("station_id").agg(
        F.min("minutes").alias("_min"),
        F.avg("minutes").alias("_mean"),
        F.max("minutes").alias("_max"),
        F.stddev_pop("minutes").alias("_sd"),
    )
    counts = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"))
    return (
        counts.join(spacing, "station_id", "left")
        .join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "readings",
            round_half_even(F.col("_min"), 3).alias("min_minutes"),
            round_half_even(F.col("_mean"), 3).alias("mean_minutes"),
            round_half_even(F.col("_max"), 3).alias("max_minutes"),
            round_half_even(F.col("_sd"), 3).alias("stddev_pop_minutes"),
        )
        .orderBy("station_name", "station_id")
    )
