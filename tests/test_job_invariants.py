"""Checks of the jobs that have no reference SQL.

Each job is tested against something computed independently: the jobs
that are checked against SQL, a brute-force version in pandas or numpy,
an exact round trip, or the stated rank accuracy of an approximation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.model import load_model
from sensorlens.operators import completeness, documents, duplicates, outliers, rollups
from sensorlens.plans import jobs


def _pdf(df, columns=None) -> pd.DataFrame:
    out = df.toPandas()
    return out if columns is None else out[columns]


@pytest.fixture(scope="module")
def detectors(spark, sf001):
    """Per-station and per-sensor counts from the SQL-checked detector jobs."""
    parts = {
        "gaps": _pdf(jobs.find_gaps(spark, sf001), ["station_id"]),
        "range_outliers": _pdf(jobs.range_outliers(spark, sf001), ["station_id", "sensor_id"]),
        "statistical_outliers": _pdf(jobs.series_iqr_outliers(spark, sf001), ["station_id", "sensor_id"]),
        "near_duplicates": _pdf(jobs.near_duplicates(spark, sf001), ["station_id", "sensor_id"]),
    }
    return parts


@pytest.fixture(scope="module")
def scores(spark, sf001) -> pd.DataFrame:
    return _pdf(jobs.station_quality_scores(spark, sf001))


def _points(count: int, steps: list[tuple[int, int]]) -> int:
    for bound, points in steps:
        if count <= bound:
            return points
    return 0


def _rubric(row) -> tuple[int, str]:
    score = (
        (20 if row.has_data else 0)
        + _points(row.gaps, [(0, 20), (4, 15), (9, 10)])
        + _points(row.range_outliers, [(0, 20), (9, 15), (49, 10)])
        + _points(row.statistical_outliers, [(0, 20), (19, 15), (99, 10)])
        + _points(row.near_duplicates, [(0, 20), (9, 15)])
    )
    klass = "excellent" if score >= 90 else "good" if score >= 75 else "fair" if score >= 60 else "poor"
    return score, klass


def test_station_scores_follow_the_rubric(spark, sf001, detectors, scores):
    stations = _pdf(load_model(spark, sf001).stations, ["station_id"])
    assert sorted(scores["station_id"]) == sorted(stations["station_id"])
    with_data = set(_pdf(load_model(spark, sf001).observations, ["station_id"])["station_id"].dropna())
    for name, part in detectors.items():
        counts = part.groupby("station_id").size()
        got = scores.set_index("station_id")[name]
        expected = got.index.map(lambda s: int(counts.get(s, 0)))
        assert list(got) == list(expected), name
    for row in scores.rename(columns={"class": "klass"}).itertuples():
        assert row.has_data == (row.station_id in with_data)
        assert (row.score, row.klass) == _rubric(row)


def test_class_summary_and_problem_rows(spark, sf001, scores):
    summary = _pdf(jobs.quality_class_summary(spark, sf001))
    counts = scores.groupby("class")["score"].agg(["size", "mean"])
    assert sorted(summary["class"]) == sorted(counts.index)
    for row in summary.rename(columns={"class": "klass"}).itertuples():
        assert row.stations == counts.loc[row.klass, "size"]
        assert row.mean_score == pytest.approx(counts.loc[row.klass, "mean"])
        assert row.pct == pytest.approx(100.0 * row.stations / len(scores))
    problems = _pdf(jobs.station_problems(spark, sf001))
    expected = sum(len(p) for p in scores["problems"])
    assert len(problems) == expected
    for sid, group in problems.groupby("station_id"):
        listed = list(scores.set_index("station_id").loc[sid, "problems"])
        assert list(group.sort_values("position")["problem"]) == listed


def test_quality_by_municipality_equals_pandas(spark, sf001, scores):
    got = _pdf(jobs.quality_by_municipality(spark, sf001))
    stations = _pdf(load_model(spark, sf001).stations, ["station_id", "municipality_id"])
    joined = scores.merge(stations, on="station_id")
    assert got["stations"].sum() == len(joined)
    for row in got.itertuples():
        s = joined.loc[joined["municipality_id"] == row.municipality_id, "score"].to_numpy()
        assert row.stations == len(s)
        assert row.min_score == s.min() and row.max_score == s.max()
        assert row.mean_score == pytest.approx(s.mean())
        assert [row.q1, row.median, row.q3] == pytest.approx(list(np.percentile(s, [25, 50, 75])))
    means = list(got["mean_score"])
    assert means == sorted(means)


def test_quality_report_agrees_with_detectors(spark, sf001, detectors, scores):
    report = _pdf(jobs.quality_report(spark, sf001)).iloc[0]
    assert report["gaps"] == len(detectors["gaps"])
    assert report["range_outliers"] == len(detectors["range_outliers"])
    assert report["statistical_outliers"] == len(detectors["statistical_outliers"])
    assert report["near_duplicates"] == len(detectors["near_duplicates"])
    assert report["outliers_summed"] == report["range_outliers"] + report["statistical_outliers"]
    assert report["stations"] == len(scores)
    assert report["mean_score"] == pytest.approx(scores["score"].mean())
    for c in ["excellent", "good", "fair", "poor"]:
        assert report[f"{c}_stations"] == int((scores["class"] == c).sum())
    obs = _pdf(load_model(spark, sf001).observations)
    assert report["observations"] == len(obs)
    assert report["valued_observations"] == int(obs["value"].notna().sum())
    dup = _pdf(jobs.exact_duplicates(spark, sf001))
    assert report["duplicate_groups"] == len(dup)


def test_sensor_problems_sum_both_methods(spark, sf001, detectors):
    got = _pdf(jobs.sensor_problems(spark, sf001)).set_index("sensor_id")
    flagged = pd.concat([detectors["range_outliers"], detectors["statistical_outliers"]]).groupby("sensor_id").size()
    near = detectors["near_duplicates"].groupby("sensor_id").size()
    for sid, row in got.iterrows():
        assert row["outliers"] == int(flagged.get(sid, 0))
        assert row["near_duplicates"] == int(near.get(sid, 0))
        assert row["clean"] == (row["outliers"] == 0 and row["near_duplicates"] == 0)


def test_outlier_breakdown_and_ranking_agree_with_detectors(spark, sf001, detectors):
    breakdown = _pdf(jobs.outlier_breakdown(spark, sf001))
    per_method = breakdown.groupby("method")["outliers"].sum()
    assert per_method.get("range", 0) == len(detectors["range_outliers"])
    assert per_method.get("iqr", per_method.drop("range", errors="ignore").sum()) == len(
        detectors["statistical_outliers"]
    )
    ranked = _pdf(jobs.outliers_by_method(spark, sf001))
    r = detectors["range_outliers"].groupby("station_id").size()
    s = detectors["statistical_outliers"].groupby("station_id").size()
    for row in ranked.itertuples():
        assert row.range_count == int(r.get(row.station_id, 0))
        assert row.iqr_count == int(s.get(row.station_id, 0))
        assert row.total == row.range_count + row.iqr_count
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert list(ranked["total"]) == sorted(ranked["total"], reverse=True)


def _within_rank_error(values: np.ndarray, q: float, p: float, accuracy: int) -> bool:
    n = len(values)
    slack = n / accuracy + 1
    below = int((values < q).sum())
    at_most = int((values <= q).sum())
    return below <= p * n + slack and at_most >= p * n - slack


def test_approximate_sensor_quartiles_meet_their_rank_accuracy(spark, sf001):
    got = _pdf(jobs.approx_sensor_quantiles(spark, sf001))
    obs = _pdf(load_model(spark, sf001).observations, ["sensor_id", "value"]).dropna()
    assert sorted(got["sensor_id"]) == sorted(obs["sensor_id"].unique())
    for row in got.itertuples():
        v = obs.loc[obs["sensor_id"] == row.sensor_id, "value"].to_numpy()
        assert row.n == len(v) and row.min_value == v.min() and row.max_value == v.max()
        for p, q in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert _within_rank_error(v, q, p, 10_000)


def test_approximate_interval_quartiles_meet_their_rank_accuracy(spark, sf001):
    got = _pdf(jobs.approx_interval_quantiles(spark, sf001)).iloc[0]
    pool = _pdf(completeness.intervals(load_model(spark, sf001).observations), ["minutes"])["minutes"].to_numpy()
    assert got["n"] == len(pool)
    for p, q in [(0.25, got["q1_minutes"]), (0.5, got["median_minutes"]), (0.75, got["q3_minutes"])]:
        assert _within_rank_error(pool, q, p, 10_000)


def test_compaction_round_trips_and_inventory_counts(spark, sf001):
    weekly = _pdf(jobs.write_weekly_partitions(spark, sf001))
    compacted = _pdf(jobs.compact_old_partitions(spark, sf001))
    cols = ["reading_id", "station_id", "sensor_id", "observed_at", "value", "unit"]
    a = weekly[cols].sort_values(cols).reset_index(drop=True)
    b = compacted[cols].sort_values(cols).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    # The job compacts at 2025-10-01 the chunks that ended a week or more before.
    chunk_end = compacted["chunk_start"] + pd.Timedelta(days=7)
    assert (compacted["compacted"] == (chunk_end <= pd.Timestamp("2025-09-24"))).all()
    assert compacted["compacted"].any() and not compacted["compacted"].all()
    inventory = _pdf(jobs.partition_inventory(spark, sf001))
    assert inventory["rows"].sum() == len(compacted)
    assert (inventory["files"] >= 1).all()
    per_chunk = compacted.groupby("chunk_start").size()
    for row in inventory.itertuples():
        assert row.rows == per_chunk[row.range_start]


def test_loaded_observations_match_the_reconciliation(spark, sf001):
    loaded = _pdf(jobs.load_observations(spark, sf001))
    recon = _pdf(jobs.load_reconciliation(spark, sf001)).iloc[0]
    assert len(loaded) == recon["kept_rows"]
    key = ["station_id", "sensor_id", "observed_at", "value", "unit"]
    assert not loaded.duplicated(key).any()
    assert loaded["observation_id"].is_unique


def test_derived_municipalities_are_numbered_by_zone_then_name(spark, sf001):
    munis = _pdf(jobs.derive_municipalities(spark, sf001))
    assert list(munis.sort_values("municipality_id")["municipality_id"]) == list(range(1, len(munis) + 1))
    ordered = munis.sort_values(["zone_id", "municipality_name", "department_id"])
    assert list(ordered["municipality_id"]) == list(range(1, len(munis) + 1))
    assert not munis.duplicated(["municipality_name", "department_id", "zone_id"]).any()
    deps = _pdf(jobs.derive_departments(spark, sf001)).set_index("department_name")["department_id"]
    zones = _pdf(jobs.derive_zones(spark, sf001)).set_index("zone_name")["zone_id"]
    assert (munis["department_id"] == munis["department_name"].map(deps)).all()
    assert (munis["zone_id"] == munis["zone_name"].map(zones)).all()


def test_attached_keys_keep_every_row_and_match_the_dimensions(spark, sf001):
    keyed = _pdf(jobs.attach_dimension_keys(spark, sf001))
    raw_rows = spark.read.parquet(f"{sf001}/raw_export.parquet").count()
    assert len(keyed) == raw_rows
    munis = _pdf(jobs.derive_municipalities(spark, sf001))
    named = keyed.dropna(subset=["municipality_id"])
    ids = set(munis["municipality_id"])
    assert set(named["municipality_id"].astype(int)) <= ids
    by_id = munis.set_index("municipality_id")
    for row in named.drop_duplicates("municipality_id").itertuples():
        m = by_id.loc[int(row.municipality_id)]
        assert row.municipality_name.lower() == m["municipality_name"].lower()
        assert int(row.zone_id) == m["zone_id"] and int(row.department_id) == m["department_id"]


def test_document_keys_and_station_documents(spark, sf001):
    mapping = _pdf(jobs.remap_document_keys(spark, sf001))
    assert mapping["new_id"].is_unique
    assert mapping["new_id"].str.fullmatch(r"[0-9a-f]{24}").all()
    assert not mapping.duplicated(["collection", "legacy_id"]).any()
    docs = _pdf(jobs.station_documents(spark, sf001))
    assert docs["station_oid"].is_unique
    assert docs["station_oid"].str.fullmatch(r"[0-9a-f]{24}").all()


def test_nested_period_average_equals_the_flat_one(spark, sf001):
    nested_rows = jobs.build_measurements(spark, sf001)
    flat_rows = nested_rows.select(
        F.col("metadata.station_id").alias("station_id"), "observed_at", "value"
    )
    names = nested_rows.select(
        F.col("metadata.station_id").alias("station_id"), F.col("metadata.station_name").alias("station_name")
    ).distinct()
    flat = _pdf(documents.station_period_average(flat_rows, names))
    nested = _pdf(documents.station_period_average_nested(nested_rows))
    assert len(nested) > 0
    pd.testing.assert_frame_equal(flat, nested, check_dtype=False)
    assert _pdf(jobs.station_period_average_nested(spark, sf001)).equals(nested)


def test_raw_rows_are_kept_surplus_or_rejected(spark, sf001, odd):
    for folder in (sf001, odd):
        r = _pdf(jobs.load_reconciliation(spark, folder)).iloc[0]
        assert r["raw_rows"] == r["kept_rows"] + r["surplus_rows"] + r["rejected_rows"]
        assert r["rejected_rows"] >= r["bad_time_rows"] + r["null_time_rows"]


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_no_result(spark, odd, parts):
    m = load_model(spark, odd)
    base = m.observations
    moved = base.repartition(parts)
    cases = [
        lambda obs: duplicates.near_duplicates(obs),
        lambda obs: completeness.find_gaps(obs),
        lambda obs: rollups.series_rollup(obs, "day"),
        lambda obs: rollups.monthly_rollup(obs),
        lambda obs: outliers.monthly_iqr_outliers(obs, m.stations, m.sensors),
    ]
    for make in cases:
        a = _pdf(make(base))
        b = _pdf(make(moved))
        cols = list(a.columns)
        a = a.sort_values(cols).reset_index(drop=True)
        b = b.sort_values(cols).reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b)
