"""Shared fixtures: a local Spark session, the test table folders and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["log_lines", "sku_lines", "price_quotes", "opening_stock"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cellarbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellarbook-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``base`` as views under their names."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{base}/{name}.parquet'")
    return con


def value(x):
    """A comparable form of a result value: floats rounded, times and dates as ISO text."""
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 4)
    if isinstance(x, Decimal):
        return round(float(x), 4)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None).isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, dict):
        return tuple(value(y) for y in x.values())
    if isinstance(x, (list, tuple)) or hasattr(x, "asDict"):
        return tuple(value(y) for y in x)
    return x


def bag(records) -> Counter:
    """Rows as a multiset of comparable tuples."""
    return Counter(tuple(value(x) for x in r) for r in records)


def write_tables(spark: SparkSession, folder: str, logs=None, skus=None, quotes=None, stock=None) -> str:
    """Write hand-built raw tables as Parquet under ``folder``; missing ones are written empty."""
    tables = {
        "log_lines": (logs or [], "source_file string, line_no bigint, line string"),
        "sku_lines": ([(s,) for s in (skus or [])], "line string"),
        "price_quotes": (quotes or [], "timestamp bigint, quote_id string, price_usd double, __index_level_0__ bigint"),
        "opening_stock": (stock or [], "code string, opening_units bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
