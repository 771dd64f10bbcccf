"""Every packaged job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tenderlens.plans import jobs
from tests.conftest import assert_same_rows, duck_for

CASES = sorted(jobs.reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, duck, sf001, name):
    _compare(spark, duck, sf001, name)


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_duck, odd, name):
    _compare(spark, odd_duck, odd, name)


def _compare(spark, duck, folder, name):
    sql = jobs.reference_sql()[name]
    want_rel = duck.execute(sql)
    want_cols = [d[0] for d in want_rel.description]
    want = want_rel.fetchall()
    got_df = getattr(jobs, name)(spark, folder)
    assert got_df.columns == want_cols
    assert_same_rows(got_df.collect(), want)
