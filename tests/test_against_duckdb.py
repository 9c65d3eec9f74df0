"""Every job with a DuckDB statement of its result agrees with it on the sample."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans.duckdb_sql import DUCKDB_SQL

from compare import assert_same


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_duckdb(spark, sample_dir, name):
    result = getattr(jobs, name)(spark, sample_dir)
    assert_same(result, sample_dir, DUCKDB_SQL[name])


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    assert_same(result, odd_dir, DUCKDB_SQL[name])
