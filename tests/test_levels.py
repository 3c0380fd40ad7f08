"""Summaries, forecasts and score steps against plain computations over the same rows."""

from __future__ import annotations

import bisect
from datetime import datetime, timedelta
from random import Random
from statistics import mean, stdev

import pytest

from sensorlens.model import READINGS, load_model
from sensorlens.operators import levels
from sensorlens.plans import jobs


def test_merged_summaries_keep_their_stated_accuracy(spark, sf001):
    rows = load_model(spark, sf001).observations.where("value is not null and not isnan(value)")
    rows = rows.selectExpr("sensor_id", "date_format(observed_at, 'yyyy-MM') as month", "station_id", "value").toPandas()
    found = {(r["sensor_id"], r["period"]): r for r in jobs.figures_from_daily_summaries(spark, sf001).collect()}
    groups = {**dict(list(rows.groupby(["sensor_id", "month"]))), **{(s, "all"): g for s, g in rows.groupby("sensor_id")}}
    assert set(found) == set(groups)
    for key, group in groups.items():
        r, values, n = found[key], sorted(group["value"]), len(group)
        true = group["station_id"].nunique()
        assert r["n"] == n and abs(r["stations"] - true) <= max(1, 0.05 * true)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            first, last = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            assert first <= last and first - 0.02 * n - 1 <= p * n <= last + 0.02 * n + 1


def test_forecasts_beat_yesterday(spark, sf001):
    found = jobs.forecast_next_day(spark, sf001).toPandas()
    assert (found.groupby(["station_id", "sensor_id"]).size() == 8 * 24).all()
    assert not found.duplicated(["station_id", "sensor_id", "hour"]).any() and found["forecast"].dropna().between(0, 40).all()
    known = found.dropna(subset=["forecast", "actual", "yesterday"])
    assert len(known) >= 1000
    assert known["error"].abs().mean() < (known["yesterday"] - known["actual"]).abs().mean()


def test_score_steps_hold_every_station(spark, sf0001):
    steps = jobs.score_histogram(spark, sf0001).toPandas()
    scores = jobs.station_quality_scores(spark, sf0001).toPandas()["score"]
    assert steps["bin"].tolist() == list(range(1, 11)) and steps["stations"].sum() == len(scores)
    assert steps["lower"].iloc[0] == scores.min() and steps["upper"].iloc[-1] == pytest.approx(scores.max())


def test_trailing_stats_match_a_plain_computation_without_a_frame_per_reading(spark):
    random = Random(5)
    start = datetime(2025, 1, 1)
    times = [start + timedelta(minutes=random.choice([0, 7, 1440, random.randrange(6000)])) for _ in range(300)]
    times += [start + timedelta(days=20), start + timedelta(days=21), start + timedelta(days=21, microseconds=1), datetime(1969, 12, 31, 23)]
    rows = [(i, random.choice("ab"), "s", t, random.choice([21.3, 20.1, 35.7]) if t < start + timedelta(days=3) else 21.3, "C", t) for i, t in enumerate(times)]
    found = levels.trailing_day_stats(spark.createDataFrame(rows + rows[:9], READINGS))
    assert "RangeFrame, -" not in found._jdf.queryExecution().executedPlan().toString()
    found = {r["reading_id"]: r for r in found.collect()}
    assert len(found) == len(rows)
    for i, station, _, time, *_ in rows:
        recent = [r[4] for r in rows if r[1] == station and time - timedelta(days=1) <= r[3] <= time]
        assert found[i]["n"] == len(recent) and found[i]["mean_value"] == pytest.approx(mean(recent))
        assert found[i]["stddev"] == (pytest.approx(stdev(recent)) if len(recent) > 1 else None)
