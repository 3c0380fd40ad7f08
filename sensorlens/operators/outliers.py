"""Outlier detection: interquartile fences, fixed ranges and z-scores.

All comparisons are strict and use unrounded fences; rounding is applied
only to the figures shown.  Fences are computed per group by
:func:`sensorlens.functions.distribution.distribution` and joined back to
the readings on the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution
from sensorlens.functions.joins import broadcast_computed, maybe_broadcast
from sensorlens.functions.rounding import round_half_up
from sensorlens.functions.timecols import ntz
from sensorlens.params import Params

_OBS = ["reading_id", "station_id", "sensor_id", "observed_at", "value"]


def _period(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep ``start <= observed_at < end``; either bound may be None."""
    if start is not None:
        df = df.where(F.col("observed_at") >= ntz(start))
    if end is not None:
        df = df.where(F.col("observed_at") < ntz(end))
    return df


def _year_bounds(year: int) -> tuple[str, str]:
    return f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"


def attach_names(df: DataFrame, stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add station_name and sensor_name by exact id; null when the id is unknown."""
    df = df.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
    return df.join(maybe_broadcast(sensors.select("sensor_id", "sensor_name")), "sensor_id", "left")


def monthly_iqr_outliers(
    obs: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    year: int | None = None,
    k: float = 1.5,
) -> DataFrame:
    """Readings outside the IQR fences of their station and calendar month.

    Sensors are pooled; different years never share fences.  Readings of
    stations missing from ``stations`` and null values are left out.
    """
    facts = obs.where(F.col("value").isNotNull()).select(*_OBS)
    if year is not None:
        facts = _period(facts, *_year_bounds(year))
    facts = facts.join(
        maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "inner"
    )
    facts = facts.withColumn("_year", F.year("observed_at")).withColumn("_month", F.month("observed_at"))
    keys = ["station_id", "_year", "_month"]
    stats = distribution(facts, keys, "value", probs=(0.25, 0.75), names=("q1", "q3"))
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.lit(k) * iqr
    upper = F.col("q3") + F.lit(k) * iqr
    flagged = (
        facts.join(broadcast_computed(stats), keys, "inner")
        .withColumn("_lower", lower)
        .withColumn("_upper", upper)
        .where((F.col("value") < F.col("_lower")) | (F.col("value") > F.col("_upper")))
        .withColumn("label", F.when(F.col("value") < F.col("_lower"), "low").otherwise("high"))
    )
    flagged = flagged.join(maybe_broadcast(sensors.select("sensor_id", "sensor_name")), "sensor_id", "left")
    return flagged.select(
        "reading_id",
        "station_id",
        "station_name",
        "sensor_id",
        "sensor_name",
        "observed_at",
        "value",
        "label",
        "q1",
        "q3",
        round_half_up(F.col("_lower"), 3).alias("lower_fence"),
        round_half_up(F.col("_upper"), 3).alias("upper_fence"),
        round_half_up(F.col("mean_value"), 3).alias("mean_value"),
        "stddev",
    )


def outlier_value_frequency(outliers: DataFrame) -> DataFrame:
    """How often each (label, value) occurs among outliers, most frequent first."""
    return (
        outliers.groupBy("label", "value")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), "label", "value")
    )


def range_label(value, params: Params = Params()):
    """First-match label of a value against the absolute and normal ranges."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v < F.lit(params.absolute_low), "below_absolute")
        .when(v > F.lit(params.absolute_high), "above_absolute")
        .when(v < F.lit(params.normal_low), "below_normal")
        .when(v > F.lit(params.normal_high), "above_normal")
    )


def range_outliers(
    obs: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    params: Params = Params(),
    start: str | None = None,
    end: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Readings outside the absolute or normal range, labelled by the first range broken."""
    facts = _period(obs.where(F.col("value").isNotNull()).select(*_OBS), start, end)
    flagged = facts.withColumn("label", range_label("value", params)).where(F.col("label").isNotNull())
    out = attach_names(flagged, stations, sensors).select(
        "reading_id",
        "station_id",
        "station_name",
        "sensor_id",
        "sensor_name",
        "observed_at",
        "value",
        "label",
    )
    if ordered:
        out = out.orderBy(F.col("value").desc(), "station_id", "observed_at")
    return out


def series_iqr_outliers(
    obs: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    k: float = 1.5,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Readings outside the IQR fences of their series over the whole (or given) period."""
    facts = _period(obs.where(F.col("value").isNotNull()).select(*_OBS), start, end)
    keys = ["station_id", "sensor_id"]
    stats = distribution(facts, keys, "value", probs=(0.25, 0.75), names=("q1", "q3"), moments=False)
    iqr = F.col("q3") - F.col("q1")
    flagged = (
        facts.join(broadcast_computed(stats), keys, "inner")
        .withColumn("_iqr", iqr)
        .withColumn("_lower", F.col("q1") - F.lit(k) * F.col("_iqr"))
        .withColumn("_upper", F.col("q3") + F.lit(k) * F.col("_iqr"))
        .where((F.col("value") < F.col("_lower")) | (F.col("value") > F.col("_upper")))
        .withColumn("label", F.when(F.col("value") < F.col("_lower"), "low").otherwise("high"))
    )
    return attach_names(flagged, stations, sensors).select(
        "reading_id",
        "station_id",
        "station_name",
        "sensor_id",
        "sensor_name",
        "observed_at",
        "value",
        "label",
        round_half_up(F.col("q1"), 2).alias("q1"),
        round_half_up(F.col("q3"), 2).alias("q3"),
        round_half_up(F.col("_iqr"), 2).alias("iqr"),
        round_half_up(F.col("_lower"), 2).alias("lower_fence"),
        round_half_up(F.col("_upper"), 2).alias("upper_fence"),
    )


def zscore_outliers(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample deviations from their series mean.

    Series whose deviation is null (one value) or zero yield nothing.
    """
    facts = obs.where(F.col("value").isNotNull()).select(*_OBS)
    keys = ["station_id", "sensor_id"]
    stats = facts.groupBy(*keys).agg(
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("stddev")
    ).where(F.col("stddev").isNotNull() & (F.col("stddev") > 0))
    z = (F.col("value") - F.col("mean_value")) / F.col("stddev")
    return (
        facts.join(broadcast_computed(stats), keys, "inner")
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(threshold))
        .withColumn("label", F.when(F.col("z") < 0, "low").otherwise("high"))
        .select(*_OBS, "mean_value", "stddev", "z", "label")
    )


def outlier_breakdown(obs: DataFrame, range_rows: DataFrame, iqr_rows: DataFrame) -> DataFrame:
    """Outlier counts per (method, label), with their share of all valued observations."""
    counted = range_rows.select(F.lit("range").alias("method"), "label").unionByName(
        iqr_rows.select(F.lit("series_iqr").alias("method"), "label")
    )
    per_label = counted.groupBy("method", "label").agg(F.count(F.lit(1)).alias("outliers"))
    total = obs.where(F.col("value").isNotNull()).agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_label.crossJoin(total)
        .select(
            "method",
            "label",
            "outliers",
            F.try_divide(F.col("outliers") * F.lit(100.0), F.col("_total")).alias("share_pct"),
        )
        .orderBy("method", F.col("outliers").desc(), "label")
    )


def outliers_by_method(
    range_rows: DataFrame, iqr_rows: DataFrame, stations: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` stations with most flagged readings over the range and series-IQR methods.

    A reading counts once per method.
    """
    obs_key = ["reading_id", "station_id", "sensor_id", "observed_at", "value"]

    def per_station(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*obs_key).distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias(name))

    counts = per_station(range_rows, "range_count").join(
        per_station(iqr_rows, "iqr_count"), "station_id", "full"
    )
    counts = counts.select(
        "station_id",
        F.coalesce("range_count", F.lit(0)).alias("range_count"),
        F.coalesce("iqr_count", F.lit(0)).alias("iqr_count"),
    ).withColumn("total", F.col("range_count") + F.col("iqr_count"))
    top = counts.orderBy(F.col("total").desc(), "station_id").limit(n)
    top = top.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), "station_id"))
    return top.select(
        rank.cast("int").alias("rank"),
        "station_id",
        "station_name",
        "range_count",
        "iqr_count",
        "total",
    ).orderBy("rank")
