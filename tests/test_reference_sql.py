"""Every job that has reference SQL returns the same rows as DuckDB does."""

import pytest

from recordflow import jobs, sql
from tests.compare import diff_rows
from tests.conftest import duck

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf_dir, name):
    got = getattr(jobs, name)(spark, sf_dir).collect()
    want = duck(sf_dir).execute(sql.load(name)).fetchall()
    assert not diff_rows(got, want), diff_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    want = duck(odd_dir).execute(sql.load(name)).fetchall()
    assert not diff_rows(got, want), diff_rows(got, want)
