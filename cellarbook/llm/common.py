"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: A table of at most this many bytes may be sent to all tasks instead of being joined by a shuffle.
SENT_BYTES = 16_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """``table`` marked to be broadcast if it is small; its texts and numbers are added up for that."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in table.dtypes if kind == "string"]
    size = table.agg(F.sum(sum(texts, F.lit(16 * len(table.columns))))).first()[0] or 0
    return F.broadcast(table) if size <= SENT_BYTES else table


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) under ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def without(documents: DataFrame, dropped: DataFrame, content: Column | None = None) -> DataFrame:
    """``documents`` without the rows whose doc_id is in ``dropped``; rows without a doc_id stay.

    With ``content``, a string that tells the texts of one doc_id apart, only rows whose content is in
    the column ``content`` of ``dropped`` as well go, and rows that repeat both leave one row. Both
    steps deal rows out by the same key, so the table is shuffled once.
    """
    unique = content is not None
    own = content if unique else F.when(F.col("doc_id").isNull(), F.xxhash64("text").cast("string")).otherwise(F.lit(""))
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), own.alias("content"))
    dropped = dropped.select(F.col("doc_id").alias("id"), F.col("content") if unique else F.lit("").alias("content"))
    rows = rows.join(dropped, ["id", "content"], "left_anti")
    if unique:
        rows = rows.dropDuplicates(["id", "content"])
    return rows.select("document.*")


def id_remainder(column: str, divisor: int) -> F.Column:
    """CRC-32 of an id as text, modulo ``divisor``: a fixed split of documents into learned and held out."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))
