"""Hand-computed cases for thresholds, tie rules and boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlens.model import READINGS, Model
from sensorlens.model import DEPARTMENTS, MUNICIPALITIES, SENSORS, STATIONS, ZONES, RAW_EXPORT
from sensorlens.operators import (
    completeness,
    documents,
    duplicates,
    normalize,
    outliers,
    profile,
    quality,
    rollups,
    trends,
)
from sensorlens.plans import refresh

T0 = dt.datetime(2025, 1, 6, 0, 0)


def readings(spark, rows):
    """rows: (reading_id, station, sensor, observed_at, value[, unit[, loaded_at]])."""
    full = []
    for r in rows:
        r = list(r)
        if len(r) == 5:
            r.append("°C")
        if len(r) == 6:
            r.append(r[3] + dt.timedelta(minutes=5))
        full.append(tuple(r))
    return spark.createDataFrame(full, READINGS)


def obs_of(df):
    return df.drop("loaded_at").distinct()


def model(spark, rdf):
    return Model(
        readings=rdf,
        stations=spark.createDataFrame(
            [("0000000001", "ALPHA", 1, 6.0, -75.0), ("0000000002", "BETA", 1, 6.1, -75.1)], STATIONS
        ),
        sensors=spark.createDataFrame([("0137", "AIR"), ("0209", "SOIL")], SENSORS),
        municipalities=spark.createDataFrame([(1, "EL PUEBLO", 1, 1)], MUNICIPALITIES),
        zones=spark.createDataFrame([(1, "RÍO ALTO")], ZONES),
        departments=spark.createDataFrame([(1, "SIERRA ALTA"), (2, "LLANO")], DEPARTMENTS),
    )


def test_twelve_hour_clock_and_junk(spark):
    raw = spark.createDataFrame(
        [(t,) for t in ["2025 Jan 05 12:10:00 AM", "2025 jan 05 12:10:00 PM", "2025 Jan 05 13:15:00 PM",
                        "2025 Feb 30 01:00:00 AM", "N/A", None, "2025-01-05T13:10:00", "2025 Jan 05 00:10:00 AM"]],
        "observed_at string",
    )
    out = raw.select(
        F.col("observed_at"), normalize.parse_observation_time(F.col("observed_at")).alias("t")
    ).collect()
    got = {r["observed_at"]: r["t"] for r in out}
    assert got["2025 Jan 05 12:10:00 AM"] == dt.datetime(2025, 1, 5, 0, 10)
    assert got["2025 jan 05 12:10:00 PM"] == dt.datetime(2025, 1, 5, 12, 10)
    assert got["2025-01-05T13:10:00"] == dt.datetime(2025, 1, 5, 13, 10)
    for bad in ["2025 Jan 05 13:15:00 PM", "2025 Feb 30 01:00:00 AM", "N/A", None, "2025 Jan 05 00:10:00 AM"]:
        assert got[bad] is None


def _raw(spark, rows):
    base = ("0042", "0137", "2025 Jan 05 01:00:00 PM", 20.0, "ALPHA", "SIERRA ALTA", "EL PUEBLO", "RÍO", 6.0, -75.0, "AIR", "°C")
    out = []
    for changes in rows:
        r = list(base)
        for i, v in changes.items():
            r[i] = v
        out.append(tuple(r))
    return spark.createDataFrame(out, RAW_EXPORT)


def test_spellings_merge_case_insensitively(spark):
    raw = _raw(spark, [{7: "Río"}, {7: "RÍO"}, {7: "río "}])
    zones = normalize.derive_zones(raw).collect()
    assert sorted(z["zone_name"] for z in zones) == ["RÍO", "río "]


def test_repeats_load_reconcile(spark):
    raw = _raw(spark, [{3: 20.0}, {3: 20.0}, {3: 21.0}, {2: "junk"}, {0: None}])
    obs = normalize.build_observations(raw)
    assert obs.count() == 2
    assert obs.select("observation_id").distinct().count() == 2
    rec = normalize.load_reconciliation(raw).first()
    assert (rec.raw_rows, rec.kept_rows, rec.surplus_rows, rec.rejected_rows, rec.bad_time_rows) == (5, 2, 1, 2, 1)
    assert rec.raw_rows == rec.kept_rows + rec.surplus_rows + rec.rejected_rows


def test_conflicts_and_exact_duplicates(spark):
    t = T0
    rdf = readings(spark, [(1, "0000000001", "0137", t, 20.0), (2, "0000000001", "0137", t, 20.0),
                           (3, "0000000001", "0137", t, 21.0), (3, "0000000001", "0137", t, 21.0)])
    conflict = duplicates.key_conflicts(obs_of(rdf)).first()
    assert conflict.n == 3 and conflict.value_range == 1.0 and conflict["values"] == [20.0, 21.0]
    dup = duplicates.exact_duplicates(rdf).collect()
    assert sorted((r.value, r.n, r.surplus) for r in dup) == [(20.0, 2, 1), (21.0, 2, 1)]


def test_quartiles_and_fences(spark):
    values = [1, 1, 2, 4, 4, 10]
    rdf = readings(spark, [(i, "0000000001", "0137", T0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)])
    m = model(spark, rdf)
    stats = profile.series_stats(m.observations).first()
    assert (stats.q1, stats.median, stats.q3) == (1.25, 3.0, 4.0)
    flagged = outliers.monthly_iqr_outliers(m.observations, m.stations, m.sensors).collect()
    assert [r.value for r in flagged] == [10.0]
    assert flagged[0].upper_fence == 8.125 and flagged[0].label == "high"


def test_two_years_never_share_fences(spark):
    jan24 = [(i, "0000000001", "0137", dt.datetime(2024, 1, 1 + i), v) for i, v in enumerate([1.0, 1.0, 2.0, 4.0, 4.0, 10.0])]
    jan25 = [(10 + i, "0000000001", "0137", dt.datetime(2025, 1, 1 + i), v) for i, v in enumerate([10.0, 10.0, 11.0, 12.0, 12.0, 13.0])]
    m = model(spark, readings(spark, jan24 + jan25))
    flagged = outliers.monthly_iqr_outliers(m.observations, m.stations, m.sensors).collect()
    assert [(r.observed_at.year, r.value) for r in flagged] == [(2024, 10.0)]


def test_range_labels(spark):
    vals = [-1.0, 0.0, 5.0, 35.0, 40.0, 41.0]
    m = model(spark, readings(spark, [(i, "0000000001", "0137", T0 + dt.timedelta(hours=i), v) for i, v in enumerate(vals)]))
    got = {r.value: r.label for r in outliers.range_outliers(m.observations, m.stations, m.sensors).collect()}
    assert got == {-1.0: "below_absolute", 0.0: "below_normal", 40.0: "above_normal", 41.0: "above_absolute"}


def test_gap_and_interval_boundaries(spark):
    times = [T0, T0 + dt.timedelta(minutes=180), T0 + dt.timedelta(minutes=361)]
    m = model(spark, readings(spark, [(i, "0000000001", "0137", t, 20.0 + i) for i, t in enumerate(times)]))
    gaps = completeness.find_gaps(m.observations).collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(times[1], times[2])]
    assert gaps[0].gap_hours == pytest.approx(181 / 60)
    stats = completeness.interval_stats(m.observations).first()
    assert (stats.n, stats.min_minutes) == (1, 180.0)


def test_near_duplicate_window(spark):
    t = T0
    times = [t, t, t + dt.timedelta(seconds=60), t + dt.timedelta(seconds=121)]
    m = model(spark, readings(spark, [(i, "0000000001", "0137", ts, 20.0) for i, ts in enumerate(times)]))
    pairs = duplicates.near_duplicates(m.observations).collect()
    assert [(p.first_at, p.second_at, p.diff_seconds) for p in pairs] == [(times[1], times[2], 60.0)]


def test_single_reading_has_null_deviation_and_spacing(spark):
    m = model(spark, readings(spark, [(1, "0000000001", "0137", T0, 20.0)]))
    day = rollups.series_rollup(m.observations).first()
    assert day.stddev is None and day.n == 1 and day.first_value == day.last_value == 20.0
    spacing = completeness.station_spacing(m.observations, m.stations).first()
    assert spacing.readings == 1 and spacing.min_minutes is None and spacing.stddev_pop_minutes is None


def test_leap_february(spark):
    days = [dt.datetime(2024, 2, 1) + dt.timedelta(days=i) for i in range(29)]
    rdf = readings(spark, [(i, "0000000001", "0137", d, 1.0) for i, d in enumerate(days)])
    row = completeness.monthly_day_coverage(rdf).first()
    assert (row.expected_days, row.days_with_data, row.missing_days, row.coverage_pct) == (29, 29, 0, 100.0)


def test_rounding_modes(spark):
    rdf = readings(spark, [(1, "0000000001", "0137", T0, 0.1), (2, "0000000001", "0137", T0 + dt.timedelta(hours=1), 0.15),
                           (3, "0000000001", "0137", dt.datetime(2025, 5, 2), 0.1), (4, "0000000001", "0137", dt.datetime(2025, 5, 3), 0.15)])
    m = model(spark, rdf)
    daily = rollups.series_rollup(m.observations.where(F.col("reading_id") <= 2)).first()
    assert daily.mean_value == 0.13
    avg = documents.station_period_average(m.observations, m.stations).first()
    assert avg.mean_value == 0.12


def test_moving_means_skip_missing_cells(spark):
    sunday = dt.datetime(2025, 1, 5)
    rows = [(1, "0000000001", "0137", sunday + dt.timedelta(hours=0), 10.0),
            (2, "0000000001", "0137", sunday + dt.timedelta(hours=1), 20.0),
            (3, "0000000001", "0137", sunday + dt.timedelta(hours=5), 60.0)]
    m = model(spark, readings(spark, rows))
    out = trends.weekday_hour_profile(m.observations, m).collect()
    assert [(r.weekday, r.hour, r.hour_moving_mean) for r in out] == [(0, 0, 15.0), (0, 1, 30.0), (0, 5, 40.0)]
    assert out[0].zone_mean == pytest.approx(30.0)


def test_trend_signs(spark):
    rows = [(i, "0000000001", "0137", dt.datetime(2025, i + 1, 10), v) for i, v in enumerate([20.0, 21.0, 21.0, 19.0])]
    m = model(spark, readings(spark, rows))
    out = trends.monthly_zone_trend(m.observations, m).collect()
    assert [r.trend for r in out] == ["→", "↑", "→", "↓"]
    assert out[0].prev_mean is None and out[1].change == 1.0 and out[0].month_name == "January"


def _score(spark, counts):
    stations = spark.createDataFrame([("0000000001", "ALPHA", 1, 6.0, -75.0)], STATIONS)
    munis = spark.createDataFrame([(1, "EL PUEBLO", 1, 1)], MUNICIPALITIES)

    def rows(n):
        return spark.createDataFrame([("0000000001",)] * n, "station_id string")

    obs = rows(1 if counts["data"] else 0)
    scored = quality.station_quality(
        obs, stations, munis, rows(counts["gaps"]), rows(counts["range"]), rows(counts["stat"]), rows(counts["near"])
    ).first()
    return scored


@pytest.mark.parametrize(
    "counts,score,klass",
    [
        (dict(data=True, gaps=0, range=0, stat=0, near=0), 100, "excellent"),
        (dict(data=True, gaps=4, range=9, stat=19, near=9), 80, "good"),
        (dict(data=True, gaps=5, range=10, stat=20, near=9), 65, "fair"),
        (dict(data=True, gaps=10, range=50, stat=100, near=10), 20, "poor"),
        (dict(data=True, gaps=9, range=49, stat=99, near=0), 70, "fair"),
        (dict(data=False, gaps=0, range=0, stat=0, near=0), 80, "good"),
    ],
)
def test_rubric_boundaries(spark, counts, score, klass):
    row = _score(spark, counts)
    assert (row.score, row["class"]) == (score, klass)
    if score == 20:
        assert row.problems == ["10 gaps", "50 range outliers", "100 statistical outliers", "10 near-duplicates"]
    if not counts["data"]:
        assert row.problems == ["no data"] and row.has_data is False


def test_refresh_only_touches_window(spark, tmp_path):
    now = "2025-06-08 00:00:00"
    old = (1, "0000000001", "0137", dt.datetime(2025, 5, 29, 12), 10.0, "°C", dt.datetime(2025, 5, 29, 13))
    recent = (2, "0000000001", "0137", dt.datetime(2025, 6, 6, 12), 10.0, "°C", dt.datetime(2025, 6, 6, 13))
    late_old = (3, "0000000001", "0137", dt.datetime(2025, 5, 29, 14), 30.0, "°C", dt.datetime(2025, 6, 7, 9))
    late_recent = (4, "0000000001", "0137", dt.datetime(2025, 6, 6, 14), 30.0, "°C", dt.datetime(2025, 6, 7, 9))
    rdf = spark.createDataFrame([old, recent, late_old, late_recent], READINGS)
    path = str(tmp_path / "daily")
    prior = refresh.available_observations(rdf, "2025-06-07 00:00:00")
    refresh.write_rollup(rollups.series_rollup(prior), path, "day")
    buckets = refresh.day_buckets(now, dt.timedelta(days=7), dt.timedelta(hours=1))
    assert buckets[0] == dt.date(2025, 6, 1) and buckets[-1] == dt.date(2025, 6, 6)
    refresh.refresh(spark, path, "day", buckets, refresh.available_observations(rdf, now), rollups.series_rollup, F.to_date)
    got = {r.day: (r.n, r.mean_value) for r in spark.read.parquet(path).collect()}
    assert got == {dt.date(2025, 5, 29): (1, 10.0), dt.date(2025, 6, 6): (2, 20.0)}


def test_refresh_clears_buckets_that_became_empty(spark, tmp_path):
    path = str(tmp_path / "daily")
    row = (1, "0000000001", "0137", dt.datetime(2025, 6, 3, 12), 10.0, "°C", dt.datetime(2025, 6, 3, 13))
    refresh.write_rollup(rollups.series_rollup(obs_of(spark.createDataFrame([row], READINGS))), path, "day")
    empty = spark.createDataFrame([], READINGS)
    buckets = refresh.day_buckets("2025-06-08 00:00:00", dt.timedelta(days=7), dt.timedelta(hours=1))
    refresh.refresh(spark, path, "day", buckets, obs_of(empty), rollups.series_rollup, F.to_date)
    assert spark.read.parquet(path).count() == 0


def test_month_window():
    assert refresh.month_buckets("2025-07-15 00:00:00", 3, dt.timedelta(days=1)) == [dt.date(2025, 5, 1), dt.date(2025, 6, 1)]


def test_document_rules(spark):
    # Documents made up for the test.
    good = '{"_id": {"$oid": "a1"}, "value": 200, "unit": "°C", "observed_at": {"$date": "2025-03-18T01:15:00.000Z"}, "station_id": {"$oid": "s"}, "station_name": "ALPHA", "sensor_id": "x", "sensor_name": "AIR"}'
    over = good.replace('"value": 200', '"value": 200.1').replace("a1", "a2")
    short = good.replace('"ALPHA"', '"AL"').replace("a1", "a3")
    extra = good[:-1].replace("a1", "a4") + ', "note": "x"}'
    text_value = good.replace('"value": 200', '"value": "20"').replace("a1", "a5")
    docs = spark.createDataFrame(
        [("observations", b, dt.datetime(2025, 11, 3)) for b in [good, over, short, extra, text_value]],
        "collection string, body string, exported_at timestamp_ntz",
    )
    rules = {(r.doc_id, r.rule) for r in documents.validate_documents(docs).collect()}
    assert rules == {("a2", "range:value"), ("a3", "range:station_name"), ("a4", "extra:note"), ("a5", "type:value")}
    measurements, rejects = documents.build_measurements(docs)
    assert [r.doc_id for r in measurements.collect()] == ["a1"]
    assert rejects.count() == 4


def test_missing_days_by_station_matches_calendar_product(spark):
    rows = [(1, "0000000001", "0137", dt.datetime(2025, 1, 2), 1.0), (2, "0000000001", "0137", dt.datetime(2025, 1, 5), 1.0),
            (3, "0000000002", "0137", dt.datetime(2024, 12, 30), 1.0)]
    rdf = readings(spark, rows)
    got = [(r.station_id, r.day) for r in completeness.missing_days_by_station(rdf, "2025-01-01", "2025-01-06").collect()]
    want = [(s, dt.date(2025, 1, d)) for s in ["0000000001", "0000000002"] for d in range(1, 7)
            if not (s == "0000000001" and d in (2, 5))]
    assert got == want
    assert completeness.missing_days_by_station(rdf, "2025-01-06", "2025-01-01").count() == 0
