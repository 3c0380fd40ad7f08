"""Silence alarms from a stream that stops and starts again between files."""

from __future__ import annotations

from datetime import datetime, timedelta

from sensorlens.model import READINGS
from sensorlens.streaming.alarms import read_alarms, start_alarm_stream

START = datetime(2025, 3, 1)


def _deliver(spark, folder, minutes, station="A", late=0):
    """A file of readings that arrive at these minutes; ``late`` minutes lie between observation and arrival."""
    at = lambda m: START + timedelta(minutes=m)
    rows = [(m, station, "0137", at(m - late), 1.0, "°C", at(m)) for m in minutes]
    spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(str(folder))


def test_alarms_survive_restarts(spark, tmp_path):
    feed, work = tmp_path / "feed", str(tmp_path / "work")

    def alarms():
        start_alarm_stream(spark, str(feed), work, max_files_per_trigger=1).awaitTermination()
        minute = lambda t: None if t is None else (t - START).total_seconds() / 60
        return sorted((r["station_id"], *map(minute, (r["last_signal"], r["raised_at"], r["resumed_at"]))) for r in read_alarms(spark, work).collect())

    _deliver(spark, feed, range(0, 220, 10))
    assert alarms() == []
    # Another station keeps the clock running; A is silent since minute 210 and alarms after 30 minutes.
    _deliver(spark, feed, [225, 240], "B")
    assert alarms() == []
    _deliver(spark, feed, [241], "B")
    assert alarms() == [("A", 210, 240, None)]
    assert alarms() == [("A", 210, 240, None)]
    # A late delivery of an old reading is no sign of life.
    _deliver(spark, feed, [250], late=200)
    assert alarms() == [("A", 210, 240, None)]
    _deliver(spark, feed, [300, 310])
    assert alarms() == [("A", 210, 240, 300)]
    _deliver(spark, feed, [341, 342])
    assert alarms() == [("A", 210, 240, 300), ("A", 310, 340, 341)]
