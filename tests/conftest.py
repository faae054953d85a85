"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from lakesync.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "lakesync-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # No shared folder configured on this machine: use a private one for the tests.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakesync-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    """DuckDB over the sf0.001 tables, registered as views under their names."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Comparable form of a Spark or DuckDB value (UTC-naive times, rounded floats)."""
    import datetime
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
