"""Physical-plan checks: pushdown, pruning, shuffle reuse and no Python evaluation."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

import sensorlens
from sensorlens.functions import parallel
from sensorlens.model import RAW_EXPORT, load_model
from sensorlens.operators import completeness, documents, duplicates, maintenance, outliers, rollups, trends
from sensorlens.plans import jobs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_library_source_has_no_python_udfs():
    root = os.path.dirname(sensorlens.__file__)
    pattern = re.compile(r"\budf\(|pandas_udf|applyInPandas|mapInPandas|\.rdd\.map")
    for area in ("functions", "operators", "plans", "sources", "streaming"):
        for folder, _, files in os.walk(os.path.join(root, area)):
            for name in files:
                # Timers per station have no counterpart among the built-in functions.
                if name.endswith(".py") and name != "alarms.py":
                    with open(os.path.join(folder, name), encoding="utf-8") as fh:
                        assert not pattern.search(fh.read()), name


@pytest.fixture(scope="module")
def model(spark, sf0001):
    return load_model(spark, sf0001)


def test_core_detectors_stay_in_the_jvm(spark, model):
    obs = model.observations
    frames = [
        completeness.find_gaps(obs),
        duplicates.near_duplicates(obs),
        outliers.series_iqr_outliers(obs, model.stations, model.sensors),
        outliers.monthly_iqr_outliers(obs, model.stations, model.sensors),
        rollups.series_rollup(obs, "day"),
        rollups.monthly_rollup(obs),
        trends.weekday_hour_profile(obs, model),
    ]
    for df in frames:
        assert not PYTHON_NODES.search(_plan(df))


def test_period_bounds_reach_the_readings_scan(spark, model):
    df = documents.station_period_average(model.observations, model.stations)
    scans = _scan_lines(_plan(df), "readings")
    assert scans
    for line in scans:
        pushed = line[line.index("PushedFilters") :]
        assert "GreaterThanOrEqual(observed_at" in pushed and "LessThan(observed_at" in pushed


def test_dimension_scans_read_only_needed_columns(spark, model):
    df = completeness.gap_summary(completeness.find_gaps(model.observations), model.stations, model.municipalities)
    scans = _scan_lines(_plan(df), "stations")
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema") :]
        assert "latitude" not in schema and "longitude" not in schema


def test_pairing_reuses_the_observation_shuffle(spark, model):
    # sensorlens pairs readings in two branches over the same input; the
    # second branch must reuse the first one's shuffle instead of recomputing it.
    df = duplicates.near_duplicates(model.observations)
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_bounded_reads_prune_chunks(spark, model, tmp_path):
    path = str(tmp_path / "chunks")
    maintenance.write_time_partitioned(model.observations, path)
    df = maintenance.read_time_partitioned(spark, path, start="2025-03-01 00:00:00", end="2025-04-01 00:00:00")
    plan = _plan(df)
    line = next(line for line in plan.splitlines() if "FileScan" in line)
    filters = line[line.index("PartitionFilters") : line.index("PushedFilters")]
    assert "chunk_start" in filters
    all_rows = maintenance.read_time_partitioned(spark, path).count()
    assert 0 < df.count() < all_rows


def test_interval_figures_pair_readings_once(spark, model):
    # One window finds each reading's predecessor within its day, one the last reading of the day before.
    for df in (completeness.interval_stats(model.observations), completeness.interval_distribution(model.observations)):
        assert len(re.findall(r"\bWindow \[", _plan(df))) == 2


def _spread_before_grouping(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_tasks_do_not_hold_the_export_to_find_repeats(spark):
    assert _spread_before_grouping(duplicates.raw_duplicates(spark.createDataFrame([], RAW_EXPORT)))


def test_repeated_raw_rows_come_by_total_then_by_group(spark):
    rows = [(str(i), "s", "t", 1.0, *["x"] * 4, 1.0, 1.0, "d", "C") for i in (3, 1, 2, 5, 3, 1, 2, 2, 4, 4)]
    found = duplicates.raw_duplicates(spark.createDataFrame(rows, RAW_EXPORT)).collect()
    assert [(r["station_code"], r["total"]) for r in found] == [("2", 3), ("1", 2), ("3", 2), ("4", 2)]


def test_tasks_do_not_hold_the_readings_to_find_repeats(spark, sf0001):
    assert _spread_before_grouping(load_model(spark, sf0001).observations)


def test_daily_rollups_spread_readings_before_grouping(spark, sf0001):
    assert _spread_before_grouping(rollups.series_rollup(load_model(spark, sf0001).observations, "day"))


def test_hourly_rollups_spread_readings_before_grouping(spark, sf0001):
    assert _spread_before_grouping(rollups.series_rollup(load_model(spark, sf0001).observations, "hour"))


@pytest.fixture
def small_tasks(spark, sf0001, monkeypatch):
    """Observations for tasks of about 400 readings, and how many such tasks there must be."""
    monkeypatch.setattr(parallel, "TASK_ROWS", 400)
    m = load_model(spark, sf0001)
    return m.observations, -(-m.readings.count() // 400)


def _spread_over(df) -> int:
    """Partitions in which readings are compared for repeats; adaptive execution doesn't join these."""
    return int(re.search(r"hashpartitioning\(station_id.*, (\d+)\), REPARTITION_BY_NUM", _plan(df))[1])


def test_daily_rollups_hold_a_bounded_number_of_readings(spark, small_tasks):
    observations, tasks = small_tasks
    sizes = [r["count"] for r in observations.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == tasks and max(sizes) < 800
    assert _spread_over(rollups.series_rollup(observations, "day")) == tasks


def test_hourly_rollups_hold_a_bounded_number_of_readings(small_tasks):
    observations, tasks = small_tasks
    assert _spread_over(rollups.series_rollup(observations, "hour")) == tasks


def _dealt_over(df) -> list[int]:
    """Partitions of each shuffle."""
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", _plan(df))]


def test_filled_series_shuffle_hours_over_bounded_partitions(spark, sf0001, small_tasks):
    assert _dealt_over(jobs.fill_hourly_series(spark, sf0001)) == [small_tasks[1]] * 2


def test_hourly_rollups_shuffle_readings_once_over_bounded_partitions(spark, sf0001, small_tasks):
    assert _dealt_over(jobs.hourly_series_rollup(spark, sf0001)) == [small_tasks[1]]
