"""Market price quotes with nanosecond epoch times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources.tables import read_price_quotes


def ingest_price_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Quotes as `timestamp bigint, quote_id string, price_usd double`, copied unchanged.

    The exporter's leftover index column is outside the schema and so never read.
    """
    return read_price_quotes(spark, base)
