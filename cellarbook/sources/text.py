"""Readers for the raw files as they are delivered: log text files and JSON Lines catalog files.

They produce the same rows as the Parquet input tables, so every job can start from either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.session import stored

#: Files are read in ranges of up to 128 MB, so this many ranges are terabytes of text, and a few MB as a table.
SENT_RANGES = 50_000


def _root_path(spark: SparkSession, folder: str) -> str:
    """The path of ``folder`` as its file system names it, without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every plain text file under ``folder`` as (source_file, line_no, line).

    ``source_file`` is the file's path within ``folder`` and ``line_no`` the line's position in it, from 1.
    Only a line feed ends a line: carriage returns, white space and empty lines stay.

    Large files are read in byte ranges by several tasks. Each task numbers the lines of its ranges; how
    many lines stand before a range follows from the line counts of the ranges before it, one row each. The
    lines are stored once in the shared folder, so both steps see the same ranges whatever the cluster's
    size is at the time.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    # Within a task ids rise by one from line to line.
    ranges = stored(lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), "value",
    ), "log-folder")
    counts = ranges.groupBy("path", "start").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("lines"), F.max("size").alias("size"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    in_file = Window.partitionBy("path").orderBy("start")
    before = F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Readers drop a byte order mark, which is three bytes; without a last line feed one byte more was counted.
    missing = F.col("size") - F.sum("bytes").over(Window.partitionBy("path"))
    encoded = F.regexp_replace(F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), r"\+", "%2B")
    starts = counts.select(
        "path", "start", (before - F.col("first_id") + 1).alias("shift"),
        F.when(missing.isin(2, 3) & (before == 0), F.lit("\ufeff")).otherwise(F.lit("")).alias("mark"),
        F.url_decode(encoded).substr(F.lit(len(_root_path(spark, folder)) + 2), F.length("path")).alias("source_file"),
    )
    starts = F.broadcast(starts) if counts.count() <= SENT_RANGES else starts
    line_no = F.col("id") + F.col("shift")
    return ranges.join(starts, ["path", "start"]).select(
        "source_file", line_no.alias("line_no"), F.when(line_no == 1, F.concat("mark", "value")).otherwise(F.col("value")).alias("line")
    )


def read_catalog_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines of every JSON Lines file under ``folder`` as (line)."""
    return spark.read.option("recursiveFileLookup", "true").text(folder).select(F.col("value").alias("line"))
