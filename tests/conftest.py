"""Shared fixtures: a local session, the data folders, and a DuckDB runner."""

from __future__ import annotations

import glob
import math
import os
import re

import duckdb
import pandas as pd
import pytest

from riskframe.session import build_session

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(scale: str) -> str:
    if DATA_ROOT is None:
        pytest.skip("TEST_DATA_DIR does not name the folder of test tables")
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="riskframe-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


def run_duckdb(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` over every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def sql_key(sql: str) -> list[str]:
    m = re.search(r"^-- key: (.*)$", sql, re.M)
    return [k.strip() for k in m.group(1).split(",")] if m and m.group(1).strip() != "none" else []


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp) and v.tz is None and v == v.normalize():
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_: float = 1e-9):
    """Compare two frames row by row after ordering on ``key`` (or all columns)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    order = key or list(actual.columns)
    a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)]
    idx = [actual.columns.get_loc(c) for c in order]

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (col, ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)
