"""Time-bucket rollups per series and per municipality.

Rollups aggregate with partial (map-side) aggregation on (bucket, group)
keys, so a busy station spreads over its buckets.  ``first_value`` and
``last_value`` use ``min_by``/``max_by`` over a struct that encodes the tie
rules, which also combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution
from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.rounding import round_half_up
from sensorlens.functions.timecols import month_start, truncate_ntz

DAILY_COLUMNS = [
    "day",
    "station_id",
    "sensor_id",
    "mean_value",
    "stddev",
    "max_value",
    "min_value",
    "n",
    "first_value",
    "last_value",
]
MONTHLY_COLUMNS = [
    "month",
    "station_id",
    "sensor_id",
    "mean_value",
    "stddev",
    "median",
    "max_value",
    "min_value",
    "n",
]
MUNICIPALITY_COLUMNS = [
    "day",
    "municipality_id",
    "municipality_name",
    "mean_value",
    "stddev",
    "max_value",
    "min_value",
    "n",
    "stations",
]


def _bucket(bucket: str) -> tuple[str, F.Column]:
    if bucket == "day":
        return "day", F.to_date("observed_at")
    if bucket == "hour":
        return "bucket_start", truncate_ntz("hour", F.col("observed_at"))
    raise ValueError("bucket must be 'day' or 'hour'")


def series_rollup(obs: DataFrame, bucket: str = "day", within: Sequence[str] = ()) -> DataFrame:
    """Per bucket and series: rounded mean and deviation, extremes, count, first and last value.

    first/last: the value of the earliest/latest observation of the bucket;
    ties on time go to the smaller value, then the smaller reading id, with
    null values last.

    ``within`` names columns that have one value in each bucket.  If ``obs`` is
    partitioned by series and these, buckets are complete where they are read,
    and nothing is shuffled.
    """
    name, expr = _bucket(bucket)
    v = F.col("value")
    first_key = F.struct(F.col("observed_at"), v.isNull(), v, F.col("reading_id"))
    last_key = F.struct(F.col("observed_at"), v.isNotNull(), -v, -F.col("reading_id"))
    out = obs.groupBy(expr.alias(name), "station_id", "sensor_id", *within).agg(
        F.avg(v).alias("_mean"),
        F.stddev_samp(v).alias("_sd"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.count(F.lit(1)).alias("n"),
        F.min_by(v, first_key).alias("first_value"),
        F.max_by(v, last_key).alias("last_value"),
    )
    return out.select(
        name,
        "station_id",
        "sensor_id",
        round_half_up(F.col("_mean"), 2).alias("mean_value"),
        round_half_up(F.col("_sd"), 2).alias("stddev"),
        "max_value",
        "min_value",
        "n",
        "first_value",
        "last_value",
    )


def monthly_rollup(obs: DataFrame) -> DataFrame:
    """Per month and series: rounded mean, deviation and exact median, extremes and count.

    The median needs every value of the month, so this is not derived from
    the daily rollup; it is computed from (month, series, value) counts.
    """
    facts = obs.select(month_start(F.col("observed_at")).alias("month"), "station_id", "sensor_id", "value")
    d = distribution(facts, ["month", "station_id", "sensor_id"], "value", probs=(0.5,), names=("median",), keep_empty=True)
    return d.select(
        "month",
        "station_id",
        "sensor_id",
        round_half_up(F.col("mean_value"), 2).alias("mean_value"),
        round_half_up(F.col("stddev"), 2).alias("stddev"),
        round_half_up(F.col("median"), 2).alias("median"),
        "max_value",
        "min_value",
        F.col("rows").alias("n"),
    )


def municipality_daily_rollup(obs: DataFrame, stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per day and municipality: rounded mean and deviation, extremes, count and stations."""
    places = stations.select("station_id", "municipality_id").join(
        municipalities.select("municipality_id", "municipality_name"), "municipality_id", "inner"
    )
    facts = obs.join(maybe_broadcast(places), "station_id", "inner")
    v = F.col("value")
    out = facts.groupBy(F.to_date("observed_at").alias("day"), "municipality_id", "municipality_name").agg(
        F.avg(v).alias("_mean"),
        F.stddev_samp(v).alias("_sd"),
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("station_id").alias("stations"),
    )
    return out.select(
        "day",
        "municipality_id",
        "municipality_name",
        round_half_up(F.col("_mean"), 2).alias("mean_value"),
        round_half_up(F.col("_sd"), 2).alias("stddev"),
        "max_value",
        "min_value",
        "n",
        "stations",
    )


def latest_rollups(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent rows of the monthly rollup, ties by station then sensor."""
    return monthly.orderBy(F.col("month").desc(), "station_id", "sensor_id").limit(n)


def approx_quantiles(obs: DataFrame, by: str = "sensor_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group (relative rank error 1/accuracy); n and extremes exact."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        obs.where(F.col("value").isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            q.alias("_q"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            by,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            "min_value",
            "max_value",
        )
    )
