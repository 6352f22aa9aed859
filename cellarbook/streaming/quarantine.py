"""Quarantine of unusable log lines as files land.

Lines are judged alone, so each micro-batch is classified on its own: quarantined lines are
appended to the quarantine table with their reason, the others to the clean input table. Both
writes replace only the micro-batch's own partition, so a replay after a restart gives the same
tables. Each (source_file, line_no) is taken once: lines that an earlier micro-batch stored in either
table are left out, however long ago that was and whatever their file is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarbook.operators.quality import QUARANTINE_LOG_LINES_SQL, classify_log_lines
from cellarbook.plans.publish import exists
from cellarbook.session import stored

LINE_KEY = ["source_file", "line_no"]


def _new_lines(batch: DataFrame, batch_id: int, tables: tuple[str, ...]) -> DataFrame:
    """Each line of the micro-batch once, without those that other micro-batches stored in ``tables``."""
    # The smallest text, so that both writes below see the same line should a key have two texts.
    spark, lines = batch.sparkSession, batch.groupBy(*LINE_KEY).agg(F.min("line").alias("line"))
    for path in tables:
        if exists(spark, path):
            known = spark.read.schema("source_file string, line_no bigint, batch int").parquet(path)
            lines = lines.join(known.where(F.col("batch") != batch_id).select(*LINE_KEY), LINE_KEY, "left_anti")
    return lines


def _write_batch(batch: DataFrame, batch_id: int, quarantine: str, usable: str) -> None:
    lines = _new_lines(batch, batch_id, (quarantine, usable))
    # Stored once, as both tables are written from them.
    classified = stored(classify_log_lines(lines), "classified-lines").withColumn("batch", F.lit(batch_id))
    for rows, path in (
        (classified.where(F.col("reason").isNotNull()), quarantine),
        (classified.where(F.col("reason").isNull()).drop("reason"), usable),
    ):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def start_log_quarantine(lines: DataFrame, quarantine: str, usable: str, checkpoint: str) -> StreamingQuery:
    """Start splitting landed lines into the quarantine table and the usable-lines table."""
    return (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, int(batch_id), quarantine, usable))
        .trigger(availableNow=True)
        .start()
    )


# DuckDB statement of the stream's final result: each landed line once, with its reason.
STREAM_QUARANTINE_LOG_LINES_SQL = QUARANTINE_LOG_LINES_SQL.replace(
    "FROM log_lines", "FROM (SELECT DISTINCT source_file, line_no, line FROM log_lines)"
)
