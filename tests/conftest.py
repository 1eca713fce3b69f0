"""Shared fixtures: one local session and a DuckDB view of the landing tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest

from loomstat.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("loomstat-tests", cores=4, partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loomstat-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_rows(tables: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    from decimal import Decimal
    if isinstance(value, Decimal):
        return float(value)
    return value


def canonical(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sorted_exact(rows, digits: int) -> list[tuple]:
    exact = [tuple(_norm(v, 17) for v in r) for r in rows]
    key = lambda r: tuple((v is None, str(_norm(v, digits))) for v in r)
    return sorted(exact, key=key)


def assert_rows_close(got_rows, want_rows, digits: int = 6, rel: float = 1e-9) -> None:
    got = _sorted_exact([tuple(r) for r in got_rows], digits)
    want = _sorted_exact([tuple(r) for r in want_rows], digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)


def assert_same_rows(spark_df, tables: str, sql: str, digits: int = 6) -> None:
    assert_rows_close(spark_df.collect(), duck_rows(tables, sql), digits)
