"""Monitoring on small tables whose results can be worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from sensorlens.model import LOGGER_READINGS, STATIONS
from sensorlens.operators import monitoring

START = datetime(2025, 3, 1, 20)


def _hourly(spark, values, sensor="0137", start=START, first_id=0):
    rows = [(first_id + i, "S", sensor, start + timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOGGER_READINGS)


def test_stuck_run_goes_on_over_two_midnights(spark):
    readings = _hourly(spark, [1.0] + [5.0] * 40 + [2.0] * 3)
    rows = monitoring.stuck_sensor_runs(readings).collect()
    assert [(r["started_at"], r["value"], r["readings"], r["run_hours"]) for r in rows] == [
        (START + timedelta(hours=1), 5.0, 40, 39.0)
    ]


def test_a_gap_ends_a_stuck_run_and_nulls_do_not(spark):
    before = _hourly(spark, [5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0])
    after = _hourly(spark, [5.0] * 7, start=START + timedelta(hours=10), first_id=100)
    rows = monitoring.stuck_sensor_runs(before.unionByName(after)).orderBy("started_at").collect()
    assert [(r["readings"], r["run_hours"]) for r in rows] == [(6, 6.0), (7, 6.0)]


def test_swapping_sensors_negates_their_difference_and_drift(spark):
    readings = _hourly(spark, [10.0, 11.0, 12.0]).unionByName(_hourly(spark, [10.5, 12.0, 13.5], "0142", first_id=10))
    one = monitoring.sensor_agreement(readings).first()
    other = monitoring.sensor_agreement(readings, "0142", "0137").first()
    assert (one["n"], one["mean_diff"]) == (3, 1.0)
    assert one["drift_per_day"] == pytest.approx(12.0)
    assert (other["n"], other["mean_diff"]) == (3, -1.0)
    assert other["drift_per_day"] == pytest.approx(-12.0)


def test_neighbours_are_found_across_the_date_line_and_near_the_pole(spark):
    places = [("a", 0.0, 179.9), ("b", 0.0, -179.9), ("c", 89.9, 0.0), ("d", 89.9, 180.0), ("e", 0.0, 179.0)]
    stations = spark.createDataFrame([(s, s, 1, lat, lon) for s, lat, lon in places], STATIONS)
    pairs = {tuple(r) for r in monitoring.neighbours(stations).collect()}
    assert pairs == {("a", "b"), ("b", "a"), ("c", "d"), ("d", "c")}
