"""Ingestion plans: typed copies of the raw inputs and their quarantines, written as Parquet.

Each output is published whole or not at all, so downstream jobs never read half an ingest.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cellarbook.operators import quality
from cellarbook.plans.publish import publish_parquet
from cellarbook.session import prepare_session
from cellarbook.sources.catalog import parse_catalog_lines
from cellarbook.sources.logs import parse_log_lines
from cellarbook.sources.tables import read_log_lines, read_price_quotes, read_sku_lines


def ingest_to_parquet(spark: SparkSession, base: str, out: str) -> None:
    """Typed log rows, the parsed nested catalog and the quotes, as Parquet tables under ``out``."""
    prepare_session(spark)
    publish_parquet(spark, parse_log_lines(read_log_lines(spark, base)), f"{out}/typed_logs")
    publish_parquet(spark, parse_catalog_lines(read_sku_lines(spark, base)), f"{out}/catalog")
    publish_parquet(spark, read_price_quotes(spark, base), f"{out}/price_quotes")


def quarantine_inputs(spark: SparkSession, base: str, out: str) -> None:
    """Quarantine tables of all three inputs, and the usable log lines as the clean input.

    The log lines are classified once; quarantined and usable lines are two filters of the same
    classification and together are every input line.
    """
    prepare_session(spark)
    lines = read_log_lines(spark, base)
    publish_parquet(spark, quality.quarantine_log_lines(lines), f"{out}/log_quarantine")
    publish_parquet(spark, quality.usable_log_lines(lines), f"{out}/usable_log_lines")
    publish_parquet(spark, quality.quarantine_catalog_lines(read_sku_lines(spark, base)), f"{out}/catalog_quarantine")
    publish_parquet(spark, quality.quarantine_price_quotes(read_price_quotes(spark, base)), f"{out}/quote_quarantine")
