"""Daily temperatures of stations with outages, completed from stations nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import broadcast_computed, maybe_broadcast
from sensorlens.functions.timecols import ntz
from sensorlens.model import SERIES
from sensorlens.operators.continuity import plausible
from sensorlens.operators.monitoring import neighbours
from sensorlens.params import Params


def complete_daily_temperatures(
    obs: DataFrame,
    stations: DataFrame,
    start: str = "2025-01-01 00:00:00",
    end: str = "2025-11-01 00:00:00",
    max_km: float = 50.0,
    params: Params = Params(),
) -> DataFrame:
    """The mean temperature of every series on each day of the period, estimated where it has none.

    Each neighbour with readings on the day suggests its own mean, shifted by the mean difference of the two
    stations on the days that they share.  The estimate is the median suggestion.

    Only day means are joined, so the work after the first aggregation no longer grows with the sampling rate.
    """
    time, keys = F.col("observed_at"), [*SERIES, "day"]
    daily = (
        obs.where(plausible(params) & (time >= ntz(start)) & (time < ntz(end)))
        .groupBy(*SERIES, F.to_date(time).alias("day"))
        .agg(F.avg("value").alias("mean"))
        .join(maybe_broadcast(stations.select("station_id")), "station_id", "left_semi")
        .checkpoint()
    )
    beside = daily.select(F.col("station_id").alias("neighbour_id"), "sensor_id", "day", F.col("mean").alias("_beside"))
    compared = beside.join(broadcast_computed(neighbours(stations, max_km)), "neighbour_id").join(daily, keys, "left")
    # A window holds two stations' days at most.
    shift = F.avg(F.col("mean") - F.col("_beside")).over(Window.partitionBy(*SERIES, "neighbour_id"))
    suggested = (
        compared.withColumn("_suggestion", F.col("_beside") + shift)
        .where("mean is null and _suggestion is not null")
        .groupBy(*keys)
        .agg(F.median("_suggestion").alias("_estimate"), F.count(F.lit(1)).alias("_neighbours"))
    )
    last = F.date_sub(F.to_date(ntz(end)), 1)
    days = daily.select(*SERIES).distinct().withColumn("day", F.explode(F.sequence(F.to_date(ntz(start)), last)))
    return days.join(daily, keys, "left").join(suggested, keys, "left").select(
        *keys,
        F.coalesce("mean", "_estimate").alias("temperature"),
        F.when(F.col("mean").isNotNull(), "measured")
        .when(F.col("_estimate").isNotNull(), "estimated").otherwise("missing").alias("source"),
        F.coalesce("_neighbours", F.lit(0)).cast("long").alias("neighbours"),
    )
