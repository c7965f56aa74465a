"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["airlines", "airports", "taxi_zones", "flights", "taxi_trips", "bike_messages"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tripyard-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripyard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.9g}")
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return (1, text.replace("+00:00", ""))
    return (1, str(v))


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples of text (floats to 9 significant digits), sorted."""
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement over the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
