"""Figures for whole levels of the network, for any period, and for each reading's recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.timecols import MICROS_PER_SECOND, minutes_between, ntz
from sensorlens.model import SERIES, Model
from sensorlens.operators.continuity import plausible

#: Level name, id column and name column; zone and department are separate parents of a municipality.
LEVELS = [
    ("station", "station_id", "station_name"),
    ("municipality", "municipality_id", "municipality_name"),
    ("zone", "zone_id", "zone_name"),
    ("department", "department_id", "department_name"),
]
#: Accuracy of the stored summaries: ranks within about 0.7%, station counts within about 1.6%.
KLL_SIZE, HLL_BITS = 400, 12


def temperature_by_level(obs: DataFrame, m: Model) -> DataFrame:
    """Counts, means and spread per station, municipality, zone, department and the whole network.

    Readings are reduced to one row per station and sensor first; grouping sets then add these up for
    all levels at once.
    """
    value, weight = F.col("mean_value"), F.col("observations")
    per_station = obs.where(plausible()).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("value").alias("mean_value"),
        F.coalesce(F.var_pop("value") * F.count(F.lit(1)), F.lit(0.0)).alias("squares"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    placed = (
        per_station.join(maybe_broadcast(m.stations.select("station_id", "station_name", "municipality_id")), "station_id")
        .join(maybe_broadcast(m.municipalities.withColumn("_known", F.lit(True))), "municipality_id", "left")
        .join(maybe_broadcast(m.zones), "zone_id", "left").join(maybe_broadcast(m.departments), "department_id", "left")
        .withColumn("municipality_id", F.when(F.col("_known"), F.col("municipality_id")))
        .withColumn("zone_id", F.when(F.col("zone_name").isNotNull(), F.col("zone_id")))
        .withColumn("department_id", F.when(F.col("department_name").isNotNull(), F.col("department_id")))
    )
    ids = [key for _, key, _ in LEVELS]
    sets = [[F.col("sensor_id"), F.col(key)] for key in ids] + [[F.col("sensor_id")]]
    total = F.sum(weight)
    grouped = placed.groupingSets(sets, "sensor_id", *ids).agg(
        *[F.grouping(key).alias(f"_{key}") for key in ids], *[F.max(name).alias(name) for _, _, name in LEVELS],
        F.count(F.lit(1)).alias("stations"), total.alias("n"), (F.sum(value * weight) / total).alias("mean"),
        (F.sum("squares") + F.sum(value * value * weight)).alias("_squares"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )
    level, place, name = F.lit("network"), F.lit("all"), F.lit("all")
    unknown = F.lit(False)
    for of, key, label in LEVELS:
        own = F.col(f"_{key}") == 0
        level, name = F.when(own, of).otherwise(level), F.when(own, F.col(label)).otherwise(name)
        place, unknown = F.when(own, F.col(key).cast("string")).otherwise(place), unknown | (own & F.col(key).isNull())
    squares = F.greatest(F.col("_squares") - F.col("n") * F.col("mean") * F.col("mean"), F.lit(0.0))
    named = grouped.where(~unknown).select(
        level.alias("level"), place.alias("id"), name.alias("name"), "sensor_id", "stations", F.col("n").alias("observations"),
        F.col("mean").alias("mean_value"), F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("stddev"),
        "min_value", "max_value",
    )
    network = F.max(F.when(F.col("level") == "network", F.col("mean_value"))).over(Window.partitionBy("sensor_id"))
    return named.withColumn("departure", F.col("mean_value") - network)


def _totals(over: WindowSpec) -> Column:
    value, n = F.col("value"), F.count(F.lit(1)).over(over)
    return F.struct(
        n.alias("n"), F.sum(value).over(over).alias("sum"), (F.var_pop(value).over(over) * n).alias("squares"),
        F.min(value).over(over).alias("low"), F.max(value).over(over).alias("high"),
    )


def trailing_day_stats(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Count, mean and deviation of each observation's series over the ``hours`` up to it, both ends included.

    Time is cut into periods of that length.  What a reading looks back on is the start of its own period
    and the end of the one before, so running totals from both ends of each period suffice.  Each
    period is a window of its own, and its work grows in step with its readings.
    """
    obs = readings.where(plausible()).select("reading_id", *SERIES, "observed_at", "value").distinct()
    length = int(hours * 3600 * MICROS_PER_SECOND)
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("observed_at"))
    placed = obs.withColumn("_time", micros).withColumn("_period", F.col("_time") - F.pmod("_time", F.lit(length)))
    period = Window.partitionBy(*SERIES, "_period")
    totals = placed.select(
        "*", _totals(period.orderBy("_time")).alias("_until"), _totals(period.orderBy(F.desc("_time"))).alias("_from")
    )
    # A reading's totals to the end of its period count for the readings of the next one up to ``hours`` after it.
    ended = totals.select(*SERIES, *[(F.col(c) + length).alias(c) for c in ("_time", "_period")], "_from")
    both = totals.drop("_from").unionByName(ended, allowMissingColumns=True)
    a, b = F.col("_until"), F.last("_from", ignorenulls=True).over(period.orderBy(F.desc("_time")))
    joined = both.withColumn("_before", b).where("_until is not null")
    b = F.col("_before")
    n = a["n"] + F.coalesce(b["n"], F.lit(0))
    apart = a["sum"] / a["n"] - b["sum"] / b["n"]
    squares = a["squares"] + F.coalesce(b["squares"] + apart * apart * a["n"] * b["n"] / n, F.lit(0.0))
    # Equal values have no deviation, whatever the rounding of their means.
    equal = F.least(a["low"], b["low"]) == F.greatest(a["high"], b["high"])
    return joined.select(
        *obs.columns, n.alias("n"), ((a["sum"] + F.coalesce(b["sum"], F.lit(0.0))) / n).alias("mean_value"),
        F.when(n > 1, F.when(equal, 0.0).otherwise(F.sqrt(squares / (n - 1)))).alias("stddev"),
    )


def delivery_delay(readings: DataFrame) -> DataFrame:
    """Minutes from observation to first arrival per station and day; redeliveries don't count."""
    content = [c for c in readings.columns if c != "loaded_at"]
    arrived = readings.groupBy(*content).agg(F.min("loaded_at").alias("_arrived"))
    delays = arrived.select("station_id", F.to_date("observed_at").alias("day"), minutes_between(F.col("observed_at"), F.col("_arrived")).alias("_delay"))
    return delays.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.median("_delay").alias("median_minutes"), F.max("_delay").alias("max_minutes")
    )


def daily_summaries(obs: DataFrame) -> DataFrame:
    """One row of bounded size per sensor and day: the number of values, and sketches of values and stations."""
    valued = obs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return valued.groupBy("sensor_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", KLL_SIZE).alias("value_sketch"),
        F.hll_sketch_agg("station_id", HLL_BITS).alias("station_sketch"),
    )


def figures_from_summaries(summaries: DataFrame, *period: Column) -> DataFrame:
    """Quartiles and station counts per sensor and ``period``, from the daily summaries alone."""
    merged = summaries.groupBy("sensor_id", *period).agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("station_sketch")).alias("stations"),
        F.kll_merge_agg_double("value_sketch", KLL_SIZE).alias("_values"),
    )
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        merged = merged.withColumn(name, F.kll_sketch_get_quantile_double("_values", F.lit(p)))
    return merged.drop("_values")


def figures_by_month(summaries: DataFrame) -> DataFrame:
    """:func:`figures_from_summaries` for each month and, as period ``all``, for all time."""
    month = F.date_format("day", "yyyy-MM").alias("period")
    columns = ["sensor_id", "period", "n", "stations", "q1", "median", "q3"]
    return figures_from_summaries(summaries, month).select(*columns).unionByName(
        figures_from_summaries(summaries).withColumn("period", F.lit("all")).select(*columns)
    )
