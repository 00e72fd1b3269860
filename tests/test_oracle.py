"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from trifold import jobs
from trifold.plans.oracle import sql_for, sql_names

from conftest import assert_same_rows, duck_for, duck_rows, sf_dir, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck():
    return {sf: duck_for(sf_dir(sf)) for sf in SCALES}


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, duck, sf, name):
    df = getattr(jobs, name)(spark, sf_dir(sf))
    got = spark_rows(df)
    result = duck[sf].execute(sql_for(name))
    assert df.columns == [d[0] for d in result.description]
    want = duck_rows(duck[sf], sql_for(name))
    assert_same_rows(got, want)
