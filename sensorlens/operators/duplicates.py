"""Duplicates: repeated raw rows, repeated stored readings, key conflicts and double sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.rounding import round_half_up
from sensorlens.functions.sequence import asc_nulls_last, consecutive_pairs
from sensorlens.functions.timecols import seconds_between

RAW_GROUP = [
    "station_code",
    "sensor_code",
    "observed_value",
    "station_name",
    "municipality_name",
    "zone_name",
    "unit",
    "observed_at",
]
STORED_GROUP = ["station_id", "sensor_id", "observed_at", "value", "unit"]


def raw_duplicates(raw: DataFrame) -> DataFrame:
    """Repeated raw-export groups; ``total`` counts rows with a value, largest first, then by the group's columns.

    Few rows repeat, so they are spread before they are grouped: a task would gain nothing from
    grouping what it reads, but hold all of it.
    """
    return (
        raw.repartition(*RAW_GROUP).groupBy(*RAW_GROUP)
        .agg(F.count("observed_value").alias("total"))
        .where(F.col("total") > 1)
        .orderBy(F.col("total").desc(), *RAW_GROUP)
    )


def _stored_groups(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(*STORED_GROUP)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .withColumn("surplus", F.col("n") - 1)
    )


def exact_duplicates(readings: DataFrame) -> DataFrame:
    """Stored rows repeated on (station, sensor, time, value, unit), nulls equal."""
    return _stored_groups(readings).orderBy(
        F.col("n").desc(), F.col("observed_at").desc(), "station_id", "sensor_id"
    )


def duplicates_by_series(readings: DataFrame, stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Repeated groups and surplus rows per series, with names."""
    per_series = _stored_groups(readings).groupBy("station_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("duplicate_groups"), F.sum("surplus").alias("surplus_rows")
    )
    return (
        per_series.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
        .join(maybe_broadcast(sensors.select("sensor_id", "sensor_name")), "sensor_id", "left")
        .select("station_id", "station_name", "sensor_id", "sensor_name", "duplicate_groups", "surplus_rows")
        .orderBy(F.col("surplus_rows").desc(), "station_id", "sensor_id")
    )


def key_conflicts(obs: DataFrame) -> DataFrame:
    """Series instants holding more than one observation, with their distinct values and spread."""
    grouped = obs.groupBy("station_id", "sensor_id", "observed_at").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("value")).alias("values")
    )
    return (
        grouped.where(F.col("n") > 1)
        .withColumn("value_range", F.array_max("values") - F.array_min("values"))
        .select("station_id", "sensor_id", "observed_at", "n", "values", "value_range")
        .orderBy(F.col("value_range").desc_nulls_last(), F.col("n").desc(), "station_id", "sensor_id", "observed_at")
    )


def near_duplicates(obs: DataFrame, minutes: float = 1.0) -> DataFrame:
    """Adjacent observations of a series with equal value at most ``minutes`` apart (and not equal times).

    Series order is (time, value with nulls last, reading id).
    """
    pairs = consecutive_pairs(
        obs.select("station_id", "sensor_id", "observed_at", "value", "reading_id", "unit"),
        ["station_id", "sensor_id"],
        "observed_at",
        ["observed_at", asc_nulls_last("value"), "reading_id", "unit"],
        ["observed_at", "value"],
    )
    diff = seconds_between(F.col("prev_observed_at"), F.col("observed_at"))
    return (
        pairs.where(F.col("value").isNotNull() & (F.col("value") == F.col("prev_value")))
        .withColumn("_d", diff)
        .where((F.col("_d") > 0) & (F.col("_d") <= F.lit(minutes * 60.0)))
        .select(
            "station_id",
            "sensor_id",
            F.col("prev_observed_at").alias("first_at"),
            F.col("observed_at").alias("second_at"),
            "value",
            round_half_up(F.col("_d"), 2).alias("diff_seconds"),
        )
    )


def near_duplicate_summary(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Near-duplicate pairs per station with the shortest, longest and mean difference."""
    return (
        pairs.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.min("diff_seconds").alias("min_diff_seconds"),
            F.max("diff_seconds").alias("max_diff_seconds"),
            F.avg("diff_seconds").alias("mean_diff_seconds"),
        )
        .join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
        .select("station_id", "station_name", "pairs", "min_diff_seconds", "max_diff_seconds", "mean_diff_seconds")
        .orderBy(F.col("pairs").desc(), "station_id")
    )
