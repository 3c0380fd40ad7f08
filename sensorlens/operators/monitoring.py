"""How stations and sensors behave over time: coverage, cadence, drift, stuck values and surroundings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import broadcast_computed, maybe_broadcast
from sensorlens.functions.sequence import consecutive_pairs, with_previous
from sensorlens.functions.timecols import hours_between, minutes_between, month_start, ntz, seconds_between
from sensorlens.model import OBSERVATION_COLUMNS, SERIES
from sensorlens.params import Params

EARTH_RADIUS_KM = 6371.0


def station_day_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Days with readings per station and month, for every month in which any station reported."""
    days = readings.select("station_id", F.to_date("observed_at").alias("_day")).distinct()
    per_month = days.groupBy("station_id", month_start(F.col("_day")).alias("_month")).agg(
        F.count(F.lit(1)).alias("days_with_data")
    )
    # One row with the list of months, which grows with the calendar only.
    months = per_month.agg(F.collect_set("_month").alias("_months"))
    grid = stations.select("station_id", "station_name").crossJoin(F.broadcast(months)).select(
        "station_id", "station_name", F.explode("_months").alias("_month")
    )
    found = F.coalesce("days_with_data", F.lit(0)).cast("bigint")
    expected = F.dayofmonth(F.last_day("_month"))
    return grid.join(per_month, ["station_id", "_month"], "left").select(
        "station_id",
        "station_name",
        F.year("_month").alias("year"),
        F.month("_month").alias("month"),
        found.alias("days_with_data"),
        expected.alias("expected_days"),
        (expected - found).alias("missing_days"),
        (F.lit(100.0) * found / expected).alias("coverage_pct"),
    )


def monthly_outlier_trend(obs: DataFrame, flagged: Mapping[str, DataFrame], stations: DataFrame) -> DataFrame:
    """Outliers per station, month and method, with the change from the station's previous month with data.

    ``flagged`` maps the name of each method to the readings that it flags.
    """
    month = month_start(F.col("observed_at")).alias("month")
    observed = obs.where(F.col("value").isNotNull()).groupBy("station_id", month).agg(
        F.count(F.lit(1)).alias("observations")
    )
    marks = None
    for method, rows in flagged.items():
        own = rows.select("station_id", month, F.lit(method).alias("method"))
        marks = own if marks is None else marks.unionByName(own)
    counts = marks.groupBy("station_id", "month", "method").agg(F.count(F.lit(1)).alias("_flagged"))
    per_month = (
        observed.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id")
        .withColumn("method", F.explode(F.array(*[F.lit(m) for m in flagged])))
        .join(counts, ["station_id", "month", "method"], "left")
        .withColumn("flagged", F.coalesce("_flagged", F.lit(0)).cast("bigint"))
        .withColumn("flagged_pct", F.lit(100.0) * F.col("flagged") / F.col("observations"))
    )
    in_order = Window.partitionBy("station_id", "method").orderBy("month")
    return per_month.select(
        "station_id",
        "station_name",
        "month",
        "method",
        "observations",
        "flagged",
        "flagged_pct",
        (F.col("flagged") - F.lag("flagged").over(in_order)).alias("change"),
        (F.col("flagged_pct") - F.lag("flagged_pct").over(in_order)).alias("change_pct"),
    )


def top_stations_per_method(
    flagged: Mapping[str, DataFrame], stations: DataFrame, municipalities: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` stations with the most outliers under each method; ties go to the smaller id."""
    tops = None
    for method, rows in flagged.items():
        counts = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("outliers"))
        own = counts.orderBy(F.col("outliers").desc(), "station_id").limit(n).withColumn("method", F.lit(method))
        tops = own if tops is None else tops.unionByName(own)
    names = stations.select("station_id", "station_name", "municipality_id").join(
        maybe_broadcast(municipalities.select("municipality_id", "municipality_name")), "municipality_id", "left"
    )
    rank = F.row_number().over(Window.partitionBy("method").orderBy(F.col("outliers").desc(), "station_id"))
    return (
        tops.withColumn("rank", rank)
        .join(maybe_broadcast(names), "station_id", "left")
        .select("method", "rank", "station_id", "station_name", "municipality_name", "outliers")
        .orderBy("method", "rank")
    )


def cadence_changes(readings: DataFrame, max_minutes: float = Params.max_interval_minutes) -> DataFrame:
    """Days on which the most frequent interval of a series differs from its previous day with intervals.

    An interval belongs to the day of its later reading; the smallest wins a tie.
    """
    times = readings.select(*SERIES, "observed_at").distinct()
    steps = consecutive_pairs(times, SERIES, "observed_at", ["observed_at"], ["observed_at"]).select(
        *SERIES,
        F.to_date("observed_at").alias("day"),
        minutes_between(F.col("prev_observed_at"), F.col("observed_at")).alias("minutes"),
    )
    counts = steps.where(F.col("minutes") <= max_minutes).groupBy(*SERIES, "day", "minutes").agg(
        F.count(F.lit(1)).alias("n")
    )
    typical = counts.groupBy(*SERIES, "day").agg(
        F.max_by("minutes", F.struct("n", -F.col("minutes"))).alias("minutes"), F.sum("n").alias("intervals")
    )
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    return (
        typical.withColumn("previous_day", F.lag("day").over(in_order))
        .withColumn("previous_minutes", F.lag("minutes").over(in_order))
        .where(F.col("minutes") != F.col("previous_minutes"))
        .select(*SERIES, "day", "previous_day", "previous_minutes", "minutes", "intervals")
    )


def stuck_sensor_runs(readings: DataFrame, min_hours: float = 6.0, gap_hours: float = Params.gap_hours) -> DataFrame:
    """Stretches of ``min_hours`` or more in which a series repeats one value, without a gap over ``gap_hours``.

    Runs are first formed within each day.  Only a day's first and last run can go on in
    another day, so only those are put together over the whole series.
    """
    order = ["observed_at", "value", "reading_id"]
    obs = readings.where(F.col("value").isNotNull()).select(*SERIES, *order).distinct()
    paired = with_previous(obs, SERIES, "observed_at", order, ["observed_at", "value"])
    goes_on = (F.col("value") == F.col("prev_value")) & (
        hours_between(F.col("prev_observed_at"), F.col("observed_at")) <= gap_hours
    )
    begins = (~F.coalesce(goes_on, F.lit(False))).cast("long")
    day = [*SERIES, "_day"]
    # Run 0 of a day, if there is one, began on an earlier day.
    numbered = paired.withColumn("_day", F.to_date("observed_at")).withColumn(
        "_run", F.sum(begins).over(Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    parts = (
        numbered.groupBy(*day, "_run")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("readings"),
        )
        .withColumn("_edge", (F.col("_run") == 0) | (F.col("_run") == F.max("_run").over(Window.partitionBy(*day))))
    )
    hours = hours_between(F.col("started_at"), F.col("ended_at"))
    columns = [*SERIES, "started_at", "ended_at", "value", "readings"]
    within = parts.where(~F.col("_edge") & (hours >= min_hours)).select(*columns)
    in_order = Window.partitionBy(*SERIES).orderBy("_day", "_run").rowsBetween(Window.unboundedPreceding, 0)
    across = (
        parts.where("_edge")
        .withColumn("_whole", F.sum((F.col("_run") > 0).cast("long")).over(in_order))
        .groupBy(*SERIES, "_whole")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.first("value").alias("value"),
            F.sum("readings").alias("readings"),
        )
        .where(hours >= min_hours)
        .select(*columns)
    )
    return within.unionByName(across).withColumn("run_hours", hours)


def sensor_agreement(
    readings: DataFrame, first: str = "0137", second: str = "0142", params: Params = Params()
) -> DataFrame:
    """How two sensors of a station differ (second minus first) at equal times, and how that drifts per day."""
    plausible = F.col("value").between(params.absolute_low, params.absolute_high)
    rows = readings.where(F.col("sensor_id").isin(first, second) & plausible).distinct()
    at_once = rows.groupBy("station_id", "observed_at").agg(
        F.avg(F.when(F.col("sensor_id") == first, F.col("value"))).alias("_first"),
        F.avg(F.when(F.col("sensor_id") == second, F.col("value"))).alias("_second"),
    )
    difference = F.col("_second") - F.col("_first")
    days = seconds_between(ntz("1970-01-01 00:00:00"), F.col("observed_at")) / 86_400.0
    return (
        at_once.withColumn("_diff", difference)
        .groupBy("station_id")
        .agg(
            F.count("_diff").alias("n"),
            F.avg("_diff").alias("mean_diff"),
            F.stddev_samp("_diff").alias("stddev_diff"),
            F.min("_diff").alias("min_diff"),
            F.max("_diff").alias("max_diff"),
            F.regr_slope("_diff", days).alias("drift_per_day"),
            F.count("_first").alias("_firsts"),
            F.count("_second").alias("_seconds"),
        )
        .where("_firsts > 0 and _seconds > 0")
        .drop("_firsts", "_seconds")
    )


def refresh_left_out(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Deliveries that came too late for the refresh of their rollup bucket.

    Daily rollups take what arrives within 7 days of the start of the day, the monthly
    one within 3 months of the start of the month.
    """
    arrived = readings.groupBy(*OBSERVATION_COLUMNS).agg(
        F.min("loaded_at").alias("_arrival"), F.max("loaded_at").alias("_latest"), F.count(F.lit(1)).alias("_deliveries")
    )
    placed = arrived.join(
        maybe_broadcast(stations.select("station_id", F.col("municipality_id").alias("_municipality"))), "station_id", "left"
    )
    day, month = F.to_date("observed_at"), month_start(F.col("observed_at"))

    def bucket(rollup: str, start: Column, horizon: str, series: bool) -> Column:
        return F.struct(
            F.lit(rollup).alias("rollup"),
            start.alias("bucket"),
            (F.col("station_id") if series else F.lit(None).cast("string")).alias("station_id"),
            (F.col("sensor_id") if series else F.lit(None).cast("string")).alias("sensor_id"),
            (F.lit(None).cast("int") if series else F.col("_municipality")).alias("municipality_id"),
            (F.col("_arrival") > start.cast("timestamp_ntz") + F.expr(f"INTERVAL {horizon}")).alias("late"),
        )

    buckets = F.array(
        bucket("daily_series", day, "7 DAYS", True),
        bucket("monthly_series", month, "3 MONTHS", True),
        bucket("daily_municipality", day, "7 DAYS", False),
    )
    each = placed.select("_latest", "_deliveries", F.explode(buckets).alias("b")).select("b.*", "_latest", "_deliveries")
    known = each.where((F.col("rollup") != "daily_municipality") | F.col("municipality_id").isNotNull())
    return (
        known.groupBy("rollup", "bucket", "station_id", "sensor_id", "municipality_id")
        .agg(
            F.count_if("late").alias("observations"),
            F.sum(F.when(F.col("late"), F.col("_deliveries"))).alias("deliveries"),
            F.max(F.when(F.col("late"), F.col("_latest"))).alias("latest_arrival"),
            F.bool_or(~F.col("late")).alias("stored"),
        )
        .where("observations > 0")
    )


def neighbours(stations: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Pairs ``station_id``, ``neighbour_id`` of stations at most ``max_km`` apart, in both directions.

    Positions in space are cut into cubes as wide as the distance, so a neighbour lies in the
    same cube or one beside it, at any latitude.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = [F.floor(c * EARTH_RADIUS_KM / max_km).alias(name) for c, name in zip(place, "xyz")]
    own = stations.select("station_id", lat.alias("lat"), lon.alias("lon"), *cube)
    around = own
    for name in "xyz":
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    other = around.withColumnsRenamed({"station_id": "neighbour_id", "lat": "lat_2", "lon": "lon_2"})
    half = F.pow(F.sin((F.col("lat_2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat_2") * F.pow(
        F.sin((F.col("lon_2") - F.col("lon")) / 2), 2
    )
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half)))
    return own.join(other, list("xyz")).where((F.col("station_id") != F.col("neighbour_id")) & (km <= max_km)).select(
        "station_id", "neighbour_id"
    )


def neighbour_departures(
    obs: DataFrame, stations: DataFrame, max_km: float = 50.0, params: Params = Params()
) -> DataFrame:
    """How far each station's day lies from that of its neighbours, each measured against its own mean."""
    plausible = F.col("value").between(params.absolute_low, params.absolute_high)
    daily = (
        obs.where(plausible)
        .groupBy(*SERIES, F.to_date("observed_at").alias("day"))
        .agg(F.avg("value").alias("day_mean"))
        .join(maybe_broadcast(stations.select("station_id")), "station_id")
    )
    usual = F.avg("day_mean").over(Window.partitionBy(*SERIES))
    daily = daily.withColumn("anomaly", F.col("day_mean") - usual).checkpoint()
    beside = daily.select(
        F.col("station_id").alias("neighbour_id"), "sensor_id", "day", F.col("anomaly").alias("_anomaly")
    )
    around = (
        beside.join(broadcast_computed(neighbours(stations, max_km)), "neighbour_id")
        .groupBy(*SERIES, "day")
        .agg(F.count(F.lit(1)).alias("neighbours"), F.median("_anomaly").alias("neighbour_anomaly"))
    )
    return daily.join(around, [*SERIES, "day"]).select(
        *SERIES,
        "day",
        "day_mean",
        "anomaly",
        "neighbours",
        "neighbour_anomaly",
        (F.col("anomaly") - F.col("neighbour_anomaly")).alias("departure"),
    )
