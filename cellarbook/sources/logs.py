"""The delimited trade log.

Each log line is `time | message_type | trace_id | details`. Lines sharing a trace id form one
transaction. Lines are kept exactly as written: no trimming or case change, so a lower-case
`order` or an upper-cased trace id stays distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.parsing import parse_log_time, piece, with_log_pieces
from cellarbook.sources.tables import read_log_lines

TYPED_LOG_COLUMNS = ["source_file", "line_no", "timestamp", "message_type", "trace_id", "details"]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from raw lines, one per input row.

    The first four pieces are timestamp, message_type, trace_id and details; further pieces are
    ignored, missing or empty pieces are null, and a time that is not a real
    `yyyy-MM-dd HH:mm:ss` calendar time is null.
    """
    pieces = F.col("pieces")
    return with_log_pieces(lines).select(
        "source_file",
        "line_no",
        parse_log_time(piece(pieces, 0)).alias("timestamp"),
        piece(pieces, 1).alias("message_type"),
        piece(pieces, 2).alias("trace_id"),
        piece(pieces, 3).alias("details"),
    )


def ingest_trade_logs(spark: SparkSession, base: str) -> DataFrame:
    """Read the log table with its fixed schema and type every line."""
    return parse_log_lines(read_log_lines(spark, base))


def dedup_redelivered(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): a file delivered twice contributes its lines once.

    Copies of a position are identical, so any copy may stand for it. The aggregation combines
    map-side, which keeps a hot file from landing whole in one task.
    """
    return lines.groupBy("source_file", "line_no").agg(F.any_value("line").alias("line"))
