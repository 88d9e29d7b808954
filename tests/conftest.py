"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from ridgeline.sources.schemas import TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridgeline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ridgeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="ridgeline-case-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    return ("v", v)


def _sort_key(row):
    def part(x):
        kind, v = x
        if v is None:
            return (1, "")
        if kind == "f":
            return (0, f"{v:.6g}")
        return (0, str(v))

    return tuple(part(x) for x in row)


def rows_of(values):
    return [tuple(_norm(v) for v in r) for r in values]


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of row tuples, floats compared with a tolerance."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a.sort(key=_sort_key)
    e.sort(key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if x[0] == "f" or y[0] == "f":
                xv, yv = x[1], y[1]
                if xv is None or yv is None or (isinstance(xv, float) and math.isnan(xv)):
                    assert xv == yv or (xv is None and yv is None), (ra, re_)
                else:
                    assert math.isclose(float(xv), float(yv), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]
