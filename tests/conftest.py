"""Shared fixtures: one local Spark session, the test-data folders and a
comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import time
from collections import Counter
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from mercato.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="mercato-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter) -> None:
    if got == want:
        return
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    raise AssertionError(
        f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
