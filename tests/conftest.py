"""Shared fixtures: one local session, the test-data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from fleetlens.session import build_session
from fleetlens.sources.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = build_session(
        master="local[4]", app_name="fleetlens-tests", shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetlens-run-")


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over the landed tables of a folder, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key_part(x):
    if isinstance(x, float):
        x = round(x, 4)
    elif isinstance(x, tuple):
        x = tuple(_key_part(y) for y in x)
    return (x is None, str(type(x)), str(x))


def _sort_key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b) -> bool:
    """Equal values, with floats equal to a relative 1e-9 (sums differ in the last bits by order)."""
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, expected: list[tuple], columns: list[str] | None = None):
    """Compare a Spark frame with expected rows as multisets (floats to a relative 1e-9)."""
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    got_s, exp_s = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    if len(got_s) != len(exp_s) or not all(_close(g, e) for g, e in zip(got_s, exp_s)):
        missing = [r for r in exp_s if not any(_close(r, g) for g in got_s)][:5]
        extra = [r for r in got_s if not any(_close(r, e) for e in exp_s)][:5]
        raise AssertionError(
            f"rows differ: got {len(got_s)}, expected {len(exp_s)}\n"
            f"missing: {missing}\nextra: {extra}")


def assert_matches_sql(df, data_dir: str, sql: str):
    """The frame equals the DuckDB statement's result over the same folder, column by column."""
    expected, cols = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df, expected)
