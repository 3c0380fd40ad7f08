"""Brute-force checks of the shared building blocks, and stream restarts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution
from sensorlens.functions.sequence import asc_nulls_last, with_previous
from sensorlens.model import READINGS
from sensorlens.operators import rollups
from sensorlens.streaming import ingest
from sensorlens.streaming import rollups as stream_rollups


def _random_rows(n, seed=7):
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n):
        station = rng.choice(["A", "B", "C"]) if i % 5 else "HOT"
        ts = t0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6), seconds=rng.choice([0, 0, 30]))
        value = None if rng.random() < 0.05 else round(rng.uniform(-5, 35), 1)
        rows.append((i, station, rng.choice(["01", "02"]), ts, value))
    # Ties on time and value inside a series, and a lone row.
    rows.append((n, "A", "01", t0, 1.0))
    rows.append((n + 1, "A", "01", t0, None))
    rows.append((n + 2, "LONE", "01", t0, 3.0))
    return rows


def test_with_previous_equals_a_plain_window_lag(spark):
    rows = _random_rows(3000)
    df = spark.createDataFrame(rows, "rid long, station string, sensor string, ts timestamp_ntz, value double")
    order = ["ts", asc_nulls_last("value"), "rid"]
    got = with_previous(df, ["station", "sensor"], "ts", order, ["ts", "value", "rid"]).select("rid", "prev_rid", "prev_ts")
    got = {r.rid: (r.prev_rid, r.prev_ts) for r in got.collect()}
    # Brute force in Python: sort each series and pair neighbours.
    want = {}
    series = {}
    for r in rows:
        series.setdefault((r[1], r[2]), []).append(r)
    for items in series.values():
        items.sort(key=lambda r: (r[3], r[4] is None, r[4] if r[4] is not None else 0.0, r[0]))
        prev = None
        for r in items:
            want[r[0]] = (prev[0], prev[3]) if prev else (None, None)
            prev = r
    assert got == want


def test_distribution_equals_numpy(spark):
    rows = _random_rows(2000, seed=3)
    df = spark.createDataFrame(rows, "rid long, station string, sensor string, ts timestamp_ntz, value double")
    got = {
        r.station: r
        for r in distribution(df, ["station"], "value", mode=True, keep_empty=True).collect()
    }
    for station in {r[1] for r in rows}:
        values = np.array([r[4] for r in rows if r[1] == station and r[4] is not None])
        g = got[station]
        assert g.n == len(values) and g.rows == sum(1 for r in rows if r[1] == station)
        assert g.q1 == pytest.approx(np.percentile(values, 25))
        assert g.median == pytest.approx(np.percentile(values, 50))
        assert g.mean_value == pytest.approx(values.mean())
        if len(values) > 1:
            assert g.stddev == pytest.approx(values.std(ddof=1))
        else:
            assert g.stddev is None
        uniq, counts = np.unique(values, return_counts=True)
        assert g.mode_value == uniq[np.argmax(counts)]


def _feed_files(spark, tmp_path, rows, parts):
    """Write the feed as ``parts`` files in loaded_at order, like deliveries landing in a folder."""
    df = spark.createDataFrame(rows, READINGS)
    folder = tmp_path / "feed"
    ordered = sorted(rows, key=lambda r: r[6])
    size = (len(ordered) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        path = str(folder / f"part-{i:03d}")
        spark.createDataFrame(chunk, READINGS).coalesce(1).write.parquet(path)
        paths.append(path)
    return df, str(folder), paths


def _stream_rows():
    # Deliveries made up for the test: copies, a resend, and one arrival too late to count.
    base = dt.datetime(2025, 4, 1, 8)
    rows = []
    for i in range(40):
        ts = base + dt.timedelta(hours=3 * i)
        rows.append((i, "S1", "0137", ts, 10.0 + i % 7, "°C", ts + dt.timedelta(minutes=4)))
    rows.append(rows[5])
    rows.append(rows[6][:6] + (rows[6][6] + dt.timedelta(days=2),))
    rows.append((99, "S1", "0137", base, 50.0, "°C", base + dt.timedelta(days=9)))
    return rows


def test_stream_rollup_survives_restart_and_replay(spark, tmp_path):
    rows = _stream_rows()
    df, folder, paths = _feed_files(spark, tmp_path, rows, 4)
    work = str(tmp_path / "work")
    # First run sees one file per trigger and is stopped after everything present.
    q = stream_rollups.start_rollup_stream(spark, f"{folder}/*", stream_rollups.DAILY, work, max_files_per_trigger=1)
    q.awaitTermination()
    # A restart on the same checkpoint finds nothing new and changes nothing.
    stream_rollups.start_rollup_stream(spark, f"{folder}/*", stream_rollups.DAILY, work).awaitTermination()
    # Replaying batch 0 (the first file) rewrites its own facts instead of adding to them.
    updater = stream_rollups.RollupUpdater(stream_rollups.DAILY, f"{work}/facts", f"{work}/rollup")
    updater(spark.read.schema(READINGS).parquet(paths[0]), 0)
    got = stream_rollups.read_rollup(spark, work, rollups.DAILY_COLUMNS)
    counted = df.where(F.col("loaded_at") <= F.to_timestamp_ntz(F.date_add(F.to_date("observed_at"), 7).cast("string")))
    want = rollups.series_rollup(counted.drop("loaded_at").distinct())
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where(F.col("max_value") == 50.0).count() == 0


def test_ingest_keeps_first_delivery_once(spark, tmp_path):
    rows = _stream_rows()
    df, folder, _ = _feed_files(spark, tmp_path, rows, 3)
    work = str(tmp_path / "ingest")
    ingest.start_ingest_stream(spark, f"{folder}/*", work, max_files_per_trigger=1).awaitTermination()
    ingest.start_ingest_stream(spark, f"{folder}/*", work).awaitTermination()
    got = ingest.read_ingested(spark, work)
    assert got.count() == df.drop("loaded_at").distinct().count()
    first = {r.reading_id: r.first_loaded_at for r in got.collect()}
    assert first[6] == rows[6][6]


def test_shuffle_sizing_follows_the_input(spark, sf001):
    from sensorlens.session import input_bytes, shuffle_partitions_for

    size = input_bytes(spark, f"{sf001}/readings.parquet", f"{sf001}/stations.parquet")
    assert size > 0
    cores = spark.sparkContext.defaultParallelism
    assert shuffle_partitions_for(spark, size) == cores
    assert shuffle_partitions_for(spark, 100 * 10**12) == -(-100 * 10**12 // (512 * 1024 * 1024))
    assert shuffle_partitions_for(spark, 10 * 1024**3, partition_bytes=1024**3) == max(cores, 10)


def test_ids_stay_unique_when_hashes_collide(spark):
    from sensorlens.operators.normalize import unique_id

    rows = spark.range(1000).selectExpr("id as a", "if(id % 7 = 0, null, id * 0.5) as b")
    ids = lambda df: dict(df.select("a", unique_id(["a", "b"], hash_bits=4).alias("id")).collect())
    first = ids(rows)
    assert len(set(first.values())) == 1000
    assert ids(rows.repartition(5, "b")) == first
