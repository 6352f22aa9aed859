"""Streaming readers for landed log files and quote files, with the fixed raw schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.sources.tables import LOG_LINES_SCHEMA, PRICE_QUOTES_SCHEMA


def log_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw log lines (source_file, line_no, line) from Parquet files landing in ``folder``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    return (
        spark.readStream.schema(LOG_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def quote_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw quotes from Parquet files landing in ``folder``; the exporter's index column is not read."""
    return (
        spark.readStream.schema(PRICE_QUOTES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )
