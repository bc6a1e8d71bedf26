"""Every job that has a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from riskframe.plans import find_job, reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, run_duckdb, sql_key


SCALES = ["sf0.01", "odd"] + (["sf0.1"] if os.environ.get("RISKFRAME_LARGE_TESTS") else [])


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", SCALES)
def test_job_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    sql = reference_sql(name)
    expected = run_duckdb(folder, sql)
    actual = find_job(name)(spark, folder).toPandas()
    assert_same_rows(actual, expected, sql_key(sql), rel=1e-7, abs_=1e-9)
