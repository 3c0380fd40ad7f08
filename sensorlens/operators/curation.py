"""From the dirty delivery feed to observations that obey the model's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.timecols import ntz
from sensorlens.model import OBSERVATION_COLUMNS
from sensorlens.params import Params

KEPT = "kept"


def _known(ids: DataFrame, column: str) -> DataFrame:
    """The distinct ids of a parent table, with a flag that a left join leaves null for unknown ones."""
    distinct = ids.where(F.col(column).isNotNull()).select(column).distinct()
    return maybe_broadcast(distinct.withColumn(f"_known_{column}", F.lit(True)))


def _own_verdict(end: str, params: Params) -> Column:
    """The first rule that an observation breaks by itself, or null."""
    value = F.col("value")
    return (
        F.when(value.isNull() | F.isnan(value) | F.col("unit").isNull(), "incomplete")
        .when(F.col("_known_station_id").isNull() | F.col("_known_sensor_id").isNull(), "orphan")
        .when(F.col("observed_at") >= ntz(end), "after_period")
        .when((value < params.absolute_low) | (value > params.absolute_high), "implausible")
    )


def curate(
    readings: DataFrame, stations: DataFrame, sensors: DataFrame, end: str = "2025-11-01 00:00:00", params: Params = Params()
) -> DataFrame:
    """Each observation with its ``verdict``: ``kept``, or the first reason to reject it.

    ``incomplete``: no usable value or unit.  ``orphan``: unknown station or sensor.
    ``after_period``: observed at or after ``end``.  ``implausible``: outside the absolute
    range.  ``conflict``: a sound observation of the same series and time arrived earlier,
    or at the same time with a smaller id.  So one kept row remains for each series and time.
    """
    arrived = readings.groupBy(*OBSERVATION_COLUMNS).agg(F.min("loaded_at").alias("_arrived"))
    judged = (
        arrived.join(_known(stations, "station_id"), "station_id", "left")
        .join(_known(sensors, "sensor_id"), "sensor_id", "left")
        .withColumn("_own", _own_verdict(end, params))
    )
    order = F.struct("_arrived", "reading_id")
    same_instant = Window.partitionBy("station_id", "sensor_id", "observed_at")
    first = F.min(F.when(F.col("_own").isNull(), order)).over(same_instant)
    verdict = F.coalesce("_own", F.when(order > F.col("_first"), "conflict"), F.lit(KEPT))
    return judged.withColumn("_first", first).select(*OBSERVATION_COLUMNS, verdict.alias("verdict"))
