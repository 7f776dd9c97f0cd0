"""Shared fixtures: one local Spark session, the test table folders, and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="vacantia-tests-")
    s = (SparkSession.builder.master("local[4]").appName("vacantia-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root() / "odd"
    if not path.exists():
        path = data_root().parent / "odd"
    return str(path)


def duck_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A comparable form of a value from Spark or DuckDB: floats rounded, times as naive UTC, rows as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
