"""Shared fixtures: one local Spark session, test-table folders, DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("jobsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return json.dumps(json.loads(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want):
    """Equal row lists, floats compared with a relative tolerance."""
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
