"""Cyclic patterns and monthly trends per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.rounding import round_half_up
from sensorlens.functions.timecols import ntz, weekday_sunday0
from sensorlens.model import Model


def _located(obs: DataFrame, m: Model) -> DataFrame:
    """Observations of known stations with their municipality, zone and department."""
    places = (
        m.stations.select("station_id", "municipality_id")
        .join(m.municipalities.select("municipality_id", "zone_id", "department_id"), "municipality_id")
        .join(m.zones, "zone_id")
        .join(m.departments, "department_id")
    )
    return obs.join(maybe_broadcast(places), "station_id", "inner")


def weekday_hour_profile(obs: DataFrame, m: Model) -> DataFrame:
    """Mean value per (zone, weekday, hour) against the zone's level, with moving means.

    zone_mean and zone_stddev are taken over the zone's cell means
    (unweighted).  Moving means average a cell with its existing
    neighbours along weekdays (same hour) or along hours (same weekday),
    without wrapping.
    """
    cells = (
        _located(obs, m)
        .groupBy(
            "zone_id",
            "zone_name",
            weekday_sunday0(F.col("observed_at")).alias("weekday"),
            F.hour("observed_at").alias("hour"),
        )
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n"))
    )
    zone = Window.partitionBy("zone_id")
    by_day = Window.partitionBy("zone_id", "hour").orderBy("weekday").rowsBetween(-1, 1)
    by_hour = Window.partitionBy("zone_id", "weekday").orderBy("hour").rowsBetween(-1, 1)
    zone_mean = F.avg("mean_value").over(zone)
    zone_sd = F.stddev_samp("mean_value").over(zone)
    out = (
        cells.withColumn("zone_mean", zone_mean)
        .withColumn("_zone_sd", zone_sd)
        .withColumn("diff", F.col("mean_value") - F.col("zone_mean"))
        .withColumn("z", F.when(F.col("_zone_sd") != 0, F.col("diff") / F.col("_zone_sd")))
        .withColumn("day_moving_mean", F.avg("mean_value").over(by_day))
        .withColumn("hour_moving_mean", F.avg("mean_value").over(by_hour))
    )
    return out.select(
        "zone_id",
        "zone_name",
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        "mean_value",
        "n",
        "zone_mean",
        "diff",
        "z",
        "day_moving_mean",
        "hour_moving_mean",
    ).orderBy("zone_name", "weekday", "hour")


def monthly_zone_trend(
    obs: DataFrame, m: Model, department: str = "sierra alta", year: int = 2025, zone: str | None = None
) -> DataFrame:
    """Monthly mean per zone of one department and year, with the change from the previous month."""
    facts = obs.where(
        (F.col("observed_at") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("observed_at") < ntz(f"{year + 1}-01-01 00:00:00"))
    )
    facts = _located(facts, m).where(F.lower("department_name") == F.lower(F.lit(department)))
    if zone is not None:
        facts = facts.where(F.lower("zone_name") == F.lower(F.lit(zone)))
    monthly = facts.groupBy(
        "zone_name", F.year("observed_at").alias("year"), F.month("observed_at").alias("month")
    ).agg(
        F.avg("value").alias("_mean"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("station_id").alias("stations"),
    )
    w = Window.partitionBy("zone_name").orderBy("year", "month")
    prev = F.lag("_mean").over(w)
    is_first = F.row_number().over(w) == 1
    out = monthly.withColumn("_prev", prev).withColumn("_first", is_first)
    trend = (
        F.when(F.col("_first"), F.lit("→"))
        .when(F.col("_mean") > F.col("_prev"), F.lit("↑"))
        .when(F.col("_mean") < F.col("_prev"), F.lit("↓"))
        .otherwise(F.lit("→"))
    )
    month_name = F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM")
    return out.select(
        "zone_name",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_name.alias("month_name"),
        round_half_up(F.col("_mean"), 3).alias("mean_value"),
        "n",
        "stations",
        round_half_up(F.col("_prev"), 3).alias("prev_mean"),
        round_half_up(F.col("_mean") - F.col("_prev"), 3).alias("change"),
        trend.alias("trend"),
    ).orderBy("zone_name", "year", "month")
