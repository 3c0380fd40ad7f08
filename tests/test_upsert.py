"""Merging deliveries: split days, repeated runs and unreadable versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorlens.model import READINGS, load_model
from sensorlens.operators import outliers
from sensorlens.plans import jobs, upsert


def _reading(reading_id: int, value: float, hour: int = 1) -> dict:
    return {
        "reading_id": reading_id, "station_id": "0001", "sensor_id": "0137", "value": value, "unit": "°C",
        "observed_at": dt.datetime(2025, 3, 1, hour), "loaded_at": dt.datetime(2025, 3, 1, hour, 5),
    }


def _feed(spark, *rows):
    return spark.createDataFrame([tuple(r[f] for f in READINGS.fieldNames()) for r in rows], READINGS)


def _values(spark, path):
    return {r["reading_id"]: r["value"] for r in spark.read.schema(upsert.TABLE).parquet(path).collect()}


@pytest.mark.parametrize("whole_feed", [True, False])
def test_a_day_split_over_two_runs_is_whole(spark, tmp_path, whole_feed):
    first, second = _reading(1, 10.0), _reading(2, 11.0, hour=2)
    upsert.apply_pending(spark, _feed(spark, first), str(tmp_path))
    later = [first, second] if whole_feed else [second]
    assert _values(spark, upsert.apply_pending(spark, _feed(spark, *later), str(tmp_path))) == {1: 10.0, 2: 11.0}


def test_a_repeated_run_changes_nothing(spark, tmp_path):
    feed = _feed(spark, _reading(1, 10.0), _reading(1, 12.0, hour=3))
    first = upsert.apply_pending(spark, feed, str(tmp_path))
    assert upsert.apply_pending(spark, feed, str(tmp_path)) == first
    assert _values(spark, first) == {1: 12.0}


def test_an_unreadable_version_raises(spark, tmp_path):
    path = upsert.apply_pending(spark, _feed(spark, _reading(1, 10.0)), str(tmp_path))
    os.rename(path, path + "-moved")
    with pytest.raises(Exception):
        upsert.apply_pending(spark, _feed(spark, _reading(2, 10.0)), str(tmp_path))


def test_a_hot_series_is_split_in_the_join_with_its_statistics(spark):
    rows = [(i, "hot" if i % 10 else str(i), "a", dt.datetime(2025, 3, 1), float(i % 7), "C") for i in range(20_000)]
    columns = "reading_id long, station_id string, sensor_id string, observed_at timestamp_ntz, value double, unit string"
    own = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in own}
    limit = outliers.broadcast_computed.__defaults__
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        outliers.broadcast_computed.__defaults__ = (0,)
        found = outliers.zscore_outliers(spark.createDataFrame(rows, columns).repartition(8))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        outliers.broadcast_computed.__defaults__ = limit
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_repeated_job_on_a_kept_table_writes_no_new_version(spark, sf0001, tmp_path):
    first = jobs.upsert_observations(spark, sf0001, str(tmp_path))
    again = jobs.upsert_observations(spark, sf0001, str(tmp_path))
    assert len(list((tmp_path / "versions").iterdir())) == 1
    assert first.inputFiles() == again.inputFiles()
    assert again.count() == load_model(spark, sf0001).readings.select("reading_id").distinct().count()
