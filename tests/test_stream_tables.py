"""Sensor pairs and reporting sessions from streams that stop and start again between files."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorlens.model import READINGS
from sensorlens.streaming.pairs import read_pairs, start_pair_stream
from sensorlens.streaming.sessions import read_sessions, start_session_stream

START = datetime(2025, 3, 1)


def _deliver(spark, folder, readings):
    """A file of readings: id, sensor, hour of the observation, value and hours until it arrives."""
    at = lambda hours: START + timedelta(hours=hours)
    rows = [(i, "A", sensor, at(hour), value, "°C", at(hour + delay)) for i, sensor, hour, value, delay in readings]
    spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(str(folder))


def test_pairs_come_once_over_restarts(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")

    def pairs():
        start_pair_stream(spark, str(feed), work, max_files_per_trigger=1).awaitTermination()
        found = read_pairs(spark, work).select("first_reading_id", "second_reading_id", "difference", "late").collect()
        return sorted(map(tuple, found), key=str)

    _deliver(spark, feed, [(1, "0137", 0, 10.0, 0), (2, "0137", 1, None, 0), (3, "0001", 0, 5.0, 0)])
    assert pairs() == [(1, None, None, False), (2, None, None, False)]
    # Partners arrive, one of them twice, and one reading is sent again.
    _deliver(spark, feed, [(4, "0142", 0, 12.0, 2), (4, "0142", 0, 12.0, 3), (5, "0142", 1, 9.0, 1), (1, "0137", 0, 10.0, 400)])
    assert pairs() == [(1, 4, 2.0, False), (2, 5, None, False)]
    assert pairs() == [(1, 4, 2.0, False), (2, 5, None, False)]
    # Seven days are still in time, more are late; two readings at one time give two pairs.
    _deliver(spark, feed, [(6, "0142", 0, 11.0, 168), (7, "0142", 0, 11.0, 169)])
    assert pairs() == [(1, 4, 2.0, False), (1, 6, 1.0, False), (2, 5, None, False), (None, 7, None, True)]


def test_late_readings_join_sessions(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")

    def sessions():
        start_session_stream(spark, str(feed), work, max_files_per_trigger=1).awaitTermination()
        hour = lambda t: (t - START).total_seconds() / 3600
        found = read_sessions(spark, work).collect()
        return sorted((hour(r["session_start"]), hour(r["session_end"]), r["observations"], r["sensors"]) for r in found)

    _deliver(spark, feed, [(1, "0137", 0, 1.0, 0), (2, "0137", 3, 1.0, 0), (3, "0137", 9, 1.0, 0), (4, "0137", 40, None, 0)])
    assert sessions() == [(0, 3, 2, 1), (9, 9, 1, 1), (40, 40, 1, 1)]
    assert sessions() == [(0, 3, 2, 1), (9, 9, 1, 1), (40, 40, 1, 1)]
    _deliver(spark, feed, [(5, "0142", 6, 1.0, 900), (1, "0137", 0, 1.0, 50)])
    assert sessions() == [(0, 9, 4, 2), (40, 40, 1, 1)]
    _deliver(spark, feed, [(5, "0142", 6, 1.0, 950)])
    assert sessions() == [(0, 9, 4, 2), (40, 40, 1, 1)]
