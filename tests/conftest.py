from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from trifold.session import local_session
from trifold.sources.tables import SCHEMAS, table_path


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trifold-tests-")
    session = local_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="trifold-out-")


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def normalized(rows, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def spark_rows(df, digits: int = 9):
    return normalized(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 9):
    return normalized(con.execute(sql).fetchall(), digits)


def assert_same_rows(left, right):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference: {a} != {b}"
