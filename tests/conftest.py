"""Shared fixtures: one local Spark session, the table folders, and result comparison with DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "pos_lines",
    "pos_lines_stage",
    "stock_levels",
    "product_master",
    "table_specs",
    "job_runs",
    "load_history",
    "file_listing",
    "feed_expectations",
    "file_transfers",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeloader-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return data_dir("sf0.01")


def duck_views(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir: str):
    return duck_views(sf_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    """A folder of tables and DuckDB views over it: the sf0.01 tables, and a small copy with
    NULLs, repeated rows and repeated keys."""
    folder = data_dir(request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder, duck_views(folder)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, (datetime, date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(frame) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in frame.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(frame, con, sql: str) -> None:
    got = spark_rows(frame)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
