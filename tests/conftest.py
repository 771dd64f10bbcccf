"""Shared fixtures: one local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tenderlens.session import build_session

STORED = ("tender_results", "companies", "company_ratings", "rating_criteria", "rating_categories",
          "scrape_logs", "deal_pages", "listing_pages", "detail_docs", "deal_bids",
          "deal_notices", "company_activities", "registry_decisions", "saved_searches")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tenderlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlens-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORED:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _sort_text(x) -> str:
    if isinstance(x, float):
        if x.is_integer() and abs(x) < 1e18:
            return f"{int(x):+020d}"
        return f"{x:+.9e}"
    return repr(x)


def _key(row):
    return tuple((x is None, _sort_text(x)) for x in row)


def same_value(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, tol: float = 1e-6):
    """Compare two lists of rows as multisets, numerics within ``tol``."""
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b)), \
            f"row {i} differs:\n got  {a}\n want {b}"
