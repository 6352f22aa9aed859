"""Fixed schemas of the raw input tables and readers for them.

Each input lives at ``<base>/<name>.parquet``. Readers apply an explicit schema, so Spark never
infers one and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "source_file string, line_no bigint, line string"
SKU_LINES_SCHEMA = "line string"
# Epoch nanoseconds are read as a plain 64-bit integer; the exporter's index column is not read.
PRICE_QUOTES_SCHEMA = "timestamp bigint, quote_id string, price_usd double"
OPENING_STOCK_SCHEMA = "code string, opening_units bigint"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_lines", LOG_LINES_SCHEMA)


def read_sku_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sku_lines", SKU_LINES_SCHEMA)


def read_price_quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_quotes", PRICE_QUOTES_SCHEMA)


def read_opening_stock(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "opening_stock", OPENING_STOCK_SCHEMA)
