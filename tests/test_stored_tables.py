"""Stored tables can be replaced, and flat exports survive the way through CSV files."""

from __future__ import annotations

import uuid

import pytest

from sensorlens.model import load_model
from sensorlens.operators import maintenance
from sensorlens.plans import jobs
from sensorlens.sources import writers
from sensorlens.sources.tables import current_table, replace_table
from sensorlens.sources.writers import export_csv


def test_a_new_version_replaces_the_old_one_without_disturbing_its_readers(spark):
    name = f"test_{uuid.uuid4().hex}"
    with pytest.raises(LookupError):
        current_table(spark, name)
    old = replace_table(spark.range(3), name)
    replace_table(spark.range(5), name)
    assert current_table(spark, name).count() == 5
    assert old.count() == 3


def test_curated_and_rejected_observations_are_stored_apart(spark, odd):
    judged = jobs.curate_observations(spark, odd)
    kept = current_table(spark, "curated_observations")
    assert kept.count() == kept.select("station_id", "sensor_id", "observed_at").distinct().count() > 0
    assert kept.count() + current_table(spark, "rejected_observations").count() == judged.count()


def test_trimming_reports_what_it_removed(spark, sf0001):
    obs = load_model(spark, sf0001).observations
    left = jobs.trim_after_cutoff(spark, sf0001).count()
    assert current_table(spark, "trimmed_rows").first()["rows_removed"] == obs.count() - left


def test_no_csv_file_grows_beyond_its_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(writers, "CSV_ROWS", 10)
    export_csv(spark.range(95).coalesce(1), str(tmp_path / "ids"))
    lines = [len(f.read_text().splitlines()) for f in (tmp_path / "ids").glob("*.csv")]
    assert max(lines) == 11 and sum(lines) == 95 + len(lines)
