"""The audit's totals agree with the detail tables that they sum up."""

from __future__ import annotations

import pytest

from sensorlens.operators import quality
from sensorlens.plans import jobs


def test_totals_match_the_detail_tables(spark, sf0001):
    totals = jobs.audit_totals(spark, sf0001).toPandas()
    assert len(totals) == 1
    got = totals.iloc[0]
    months = jobs.monthly_volume(spark, sf0001).toPandas().sort_values(["rows", "month"])
    gaps = jobs.gap_summary(spark, sf0001).toPandas()
    intervals = jobs.interval_stats(spark, sf0001).toPandas()
    series = jobs.series_stats(spark, sf0001).toPandas()
    copies = jobs.exact_duplicates(spark, sf0001).toPandas()
    scores = jobs.station_quality_scores(spark, sf0001).toPandas()["score"]
    assert got["quietest_month"] == months["month"].iloc[0]
    assert got["busiest_month"] == months[months["rows"] == months["rows"].max()]["month"].min()
    expected = {
        "months": len(months), "mean_month_rows": months["rows"].mean(),
        "gap_stations": len(gaps), "gaps": gaps["gaps"].sum(), "mean_gaps": gaps["gaps"].mean(),
        "longest_gap_hours": gaps["max_hours"].max(), "total_gap_hours": gaps["total_hours"].sum(),
        "mean_interval": intervals["mean_minutes"].mean(), "median_interval": intervals["median_minutes"].median(),
        "interval_stddev": intervals["stddev_minutes"].mean(),
        "min_value": series["min_value"].min(), "max_value": series["max_value"].max(),
        "mean_value": series["mean_value"].mean(), "value_stddev": series["stddev"].mean(),
        "duplicate_groups": len(copies), "surplus_rows": copies["surplus"].sum(),
        "mean_score": scores.mean(), "median_score": scores.median(), "min_score": scores.min(),
        "max_score": scores.max(), "score_stddev": scores.std(),
    }
    assert {k: float(got[k]) for k in expected} == pytest.approx({k: float(v) for k, v in expected.items()})


def test_equal_months_name_the_earliest_and_empty_tables_give_zeros(spark):
    months = spark.sql("SELECT * FROM VALUES (DATE'2025-02-01', 5L), (DATE'2025-01-01', 5L) AS t(month, rows)")
    gaps = spark.createDataFrame([], "gaps long, max_hours double, total_hours double")
    intervals = spark.createDataFrame([], "mean_minutes double, median_minutes double, stddev_minutes double")
    series = spark.createDataFrame([], "min_value double, max_value double, mean_value double, stddev double")
    copies, scores = spark.createDataFrame([], "surplus long"), spark.createDataFrame([], "score int")
    row = quality.audit_totals(months, gaps, intervals, series, copies, scores).first()
    assert str(row["busiest_month"]) == str(row["quietest_month"]) == "2025-01-01"
    assert (row["gap_stations"], row["gaps"], row["total_gap_hours"], row["surplus_rows"]) == (0, 0, 0.0, 0)
    assert row["mean_interval"] is row["min_value"] is row["mean_score"] is None
