"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

TABLES = ["link_lines", "crawl_objects", "rank_lines", "crawl_shards"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crawlrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def normalise(value):
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def same_bag(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two bags of rows, doubles to a relative tolerance."""

    def key(row):
        exact = tuple(repr(v) for v in row if not isinstance(v, float))
        approx = tuple(round(v, 6) if math.isfinite(v) else repr(v) for v in row if isinstance(v, float))
        return exact, repr(approx)

    a = sorted(actual, key=key)
    b = sorted(expected, key=key)
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""
