"""Profiling aggregates: volumes, coverage of time, per-station and per-series statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution, distribution_from_counts, value_counts
from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.timecols import hours_between, month_start, ntz, seconds_between
from sensorlens.model import Model


def table_inventory(m: Model, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored rows per model table; only readings are limited to ``[start, end)``."""
    readings = m.readings
    if start is not None:
        readings = readings.where(F.col("observed_at") >= ntz(start))
    if end is not None:
        readings = readings.where(F.col("observed_at") < ntz(end))
    tables = [
        ("readings", readings),
        ("stations", m.stations),
        ("sensors", m.sensors),
        ("municipalities", m.municipalities),
        ("zones", m.zones),
        ("departments", m.departments),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def time_coverage(obs: DataFrame) -> DataFrame:
    """One row: first and last time, span, rows, stations, sensors, days and rows per day."""
    agg = obs.agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("station_id").alias("stations"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.countDistinct(F.to_date("observed_at")).alias("days"),
    )
    return agg.select(
        "first_at",
        "last_at",
        seconds_between(F.col("first_at"), F.col("last_at")).alias("span_seconds"),
        "rows",
        "stations",
        "sensors",
        "days",
        F.try_divide(F.col("rows").cast("double"), F.col("days")).alias("rows_per_day"),
    )


def monthly_volume(obs: DataFrame) -> DataFrame:
    """Per calendar month: rows, distinct stations, sensors and days, and value extremes and mean."""
    return (
        obs.groupBy(month_start(F.col("observed_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("station_id").alias("stations"),
            F.countDistinct("sensor_id").alias("sensors"),
            F.countDistinct(F.to_date("observed_at")).alias("days"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
        .orderBy("month")
    )


def _station_aggregates(obs: DataFrame) -> DataFrame:
    return obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def station_counts(obs: DataFrame, stations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Rows and first and last time per known station, by municipality and busiest first."""
    names = stations.select("station_id", "station_name", "municipality_id").join(
        municipalities.select("municipality_id", "municipality_name"), "municipality_id", "left"
    )
    return (
        _station_aggregates(obs)
        .join(maybe_broadcast(names), "station_id", "inner")
        .select("municipality_name", "station_id", "station_name", "rows", "first_at", "last_at")
        .orderBy("municipality_name", F.col("rows").desc(), "station_name", "station_id")
    )


def station_activity(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Per known station with data: sensors, rows, first/last time, active hours and days."""
    agg = obs.groupBy("station_id").agg(
        F.countDistinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.countDistinct(F.to_date("observed_at")).alias("days"),
    )
    return agg.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "inner").select(
        "station_id",
        "station_name",
        "sensors",
        "rows",
        "first_at",
        "last_at",
        hours_between(F.col("first_at"), F.col("last_at")).alias("active_hours"),
        "days",
    )


def series_stats(obs: DataFrame) -> DataFrame:
    """Per (station, sensor): count, extremes, mean, quartiles and sample deviation of value."""
    d = distribution(obs.select("station_id", "sensor_id", "value"), ["station_id", "sensor_id"], "value")
    return d.select(
        "station_id", "sensor_id", "n", "min_value", "max_value", "mean_value", "q1", "median", "q3", "stddev"
    )


def sensor_stats(obs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor over all stations: stations, count, extremes, mean, deviation and median."""
    valued = obs.where(F.col("value").isNotNull())
    d = distribution(valued.select("sensor_id", "value"), ["sensor_id"], "value", probs=(0.5,), names=("median",))
    stations_per_sensor = valued.select("sensor_id", "station_id").distinct().groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("stations")
    )
    return (
        d.join(stations_per_sensor, "sensor_id", "inner")
        .join(maybe_broadcast(sensors), "sensor_id", "left")
        .select("sensor_id", "sensor_name", "stations", "n", "min_value", "max_value", "mean_value", "stddev", "median")
    )


def coldest_series(obs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` series with the lowest mean value, with their extremes."""
    return (
        obs.where(F.col("value").isNotNull())
        .groupBy("station_id", "sensor_id")
        .agg(F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .orderBy("mean_value", "station_id", "sensor_id")
        .limit(n)
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``column`` from its minimum to its maximum.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the
    maximum.  Every bin appears, empty ones with count 0.  When all values
    are equal, bin 1 holds them all.
    """
    spark = df.sparkSession
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_v"))
    bounds = values.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    # One-row bounds are broadcast to every task (a one-row cross join).
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("_w") > 0, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)))
        .otherwise(F.lit(1))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = _bin_range(spark, bins).crossJoin(F.broadcast(bounds))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def _bin_range(spark: SparkSession, bins: int) -> DataFrame:
    return spark.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"))


def value_histogram(obs: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(obs, "value", bins)


def value_box_stats(obs: DataFrame, by: str = "station_id", k: float = 1.5) -> DataFrame:
    """Box-plot figures per group: quartiles, mean, whisker ends and the count beyond them.

    Whiskers are the extreme values inside the fences q1 - k*IQR and
    q3 + k*IQR.  Everything is computed from (group, value, count) pairs,
    so raw rows are shuffled once.
    """
    counted = value_counts(obs.where(F.col("value").isNotNull()).select(by, "value"), [by], "value")
    stats = distribution_from_counts(counted, [by], "value")
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(
        by, "n", "q1", "median", "q3", "mean_value",
        (F.col("q1") - F.lit(k) * iqr).alias("_lf"),
        (F.col("q3") + F.lit(k) * iqr).alias("_uf"),
    )
    v = F.col("value")
    inside = (v >= F.col("_lf")) & (v <= F.col("_uf"))
    whiskers = counted.join(fences.select(by, "_lf", "_uf"), by).groupBy(by).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("_dist_count"))), F.lit(0)).cast("bigint").alias("beyond"),
    )
    return fences.join(whiskers, by).select(
        by, "n", "q1", "median", "q3", "mean_value", "whisker_low", "whisker_high", "beyond"
    )


def normal_sample(obs: DataFrame, low: float = 5.0, high: float = 35.0, n: int = 10_000) -> DataFrame:
    """The earliest ``n`` observations with a value in [low, high]."""
    return (
        obs.where(F.col("value").between(low, high))
        .select("reading_id", "station_id", "sensor_id", "observed_at", "value")
        .orderBy("observed_at", "station_id", "sensor_id", "value", "reading_id")
        .limit(n)
    )
