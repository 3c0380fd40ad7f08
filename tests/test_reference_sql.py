"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from sensorlens.oracle import reference_sql
from sensorlens.plans import jobs
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same comparison over tables rich in nulls, repeated rows and repeated keys."""
    job = getattr(jobs, name)
    assert_same_rows(job(spark, odd), SQL[name], odd)
