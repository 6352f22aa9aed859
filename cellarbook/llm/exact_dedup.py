"""Exact deduplication of documents by composable polynomial fingerprints.

Two texts are equal when they are identical after deleting white space (space and the control
characters 9 to 13). A text's fingerprint is the polynomial of its UTF-8 bytes at fixed bases,
modulo two primes, beside its length. It is composable: a text of any length is cut into fixed-size
chunks that are hashed side by side as one matrix product, and chunk hashes are joined by shifting
each by the length that follows it.

Fingerprints only propose classes. Every class of two or more texts is then compared chunk by chunk
with streaming minimum and maximum, which Spark combines before the shuffle, so a text copied a
million times moves about once per task. Should two different texts ever share a fingerprint,
another base is added and the classes are built again, until every class compares equal.

Defined results for unusual input:

- a null text counts as an empty one, and all empty texts are copies of each other;
- rows that repeat a doc_id with an equal text are one document; rows that repeat a doc_id with
  different texts are several documents of that id;
- a null doc_id sorts after all others when ties are broken, and is reported as null;
- an empty table gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents, without
from cellarbook.session import stored

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes hashed by one row of the matrix product; with 31-bit powers its sums stay exact in float64.
CHUNK_BYTES = 1024
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749, 1313131313, 1998244353)
#: Characters compared at a time.
PIECE_CHARS = 1 << 16


@lru_cache(maxsize=64)
def _chunk_powers(base: int, prime: int) -> np.ndarray:
    """base**(CHUNK_BYTES-1) down to base**0, modulo prime."""
    powers = [1]
    for _ in range(CHUNK_BYTES - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], dtype=np.float64)


def polynomial_hashes(texts: list[bytes], base: int, prime: int) -> np.ndarray:
    """The polynomial hash of each byte string, all chunks of all strings hashed together.

    Strings are padded with zero bytes in front, which leaves a polynomial's value unchanged.
    """
    counts = np.array([max(1, -(-len(t) // CHUNK_BYTES)) for t in texts], dtype=np.int64)
    ends = np.cumsum(counts)
    buffer = np.zeros(int(ends[-1]) * CHUNK_BYTES, dtype=np.uint8)
    for text, end in zip(texts, ends.tolist()):
        stop = end * CHUNK_BYTES
        buffer[stop - len(text) : stop] = np.frombuffer(text, dtype=np.uint8)
    chunks, powers = buffer.reshape(-1, CHUNK_BYTES), _chunk_powers(base, prime)
    step = 4096
    hashes = np.concatenate([chunks[i : i + step].astype(np.float64) @ powers for i in range(0, len(chunks), step)])
    hashes = hashes.astype(np.uint64) % np.uint64(prime)
    # The number of chunks after each one within its string decides how far its hash is shifted.
    after = np.repeat(ends, counts) - 1 - np.arange(len(chunks))
    shift, shifts = pow(base, CHUNK_BYTES, prime), [1]
    for _ in range(int(after.max())):
        shifts.append(shifts[-1] * shift % prime)
    shifted = hashes * np.array(shifts, dtype=np.uint64)[after] % np.uint64(prime)
    return np.add.reduceat(shifted, ends - counts) % np.uint64(prime)


def join_hashes(first: int, second: int, second_bytes: int, base: int, prime: int) -> int:
    """The hash of two byte strings put together, from their own hashes and the second's length."""
    return (first * pow(base, second_bytes, prime) + second) % prime


def _print_columns(bases: tuple[int, ...]) -> list[str]:
    return ["n_bytes", *(f"h{i}" for i in range(len(bases)))]


def _with_fingerprints(texts: DataFrame, bases: tuple[int, ...], digest: bool) -> DataFrame:
    """``texts`` (with a binary column ``body``) with its fingerprint columns.

    With ``digest``, the SHA-256 of the normalised text takes the place of the text itself.
    """
    kept = [f for f in texts.schema if f.name != "body" or not digest]
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in kept]
        + ["n_bytes bigint", *(f"h{i} bigint" for i in range(len(bases)))]
        + ["text_sha256 string"] * digest
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bodies = [b.translate(None, WHITE_SPACE) for b in batch.column("body").to_pylist()]
            columns = {f.name: batch.column(f.name) for f in kept}
            columns["n_bytes"] = pa.array([len(b) for b in bodies], pa.int64())
            for i, base in enumerate(bases):
                columns[f"h{i}"] = pa.array(polynomial_hashes(bodies, base, PRIMES[i % len(PRIMES)]).astype(np.int64))
            if digest:
                columns["text_sha256"] = pa.array([hashlib.sha256(b).hexdigest() for b in bodies])
            yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(add, schema)


def _differing_classes(documents: DataFrame, classes: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Classes of several documents whose normalised texts are not all equal, compared piece by piece."""
    key = _print_columns(bases)
    texts = documents.select(F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    shared = _with_fingerprints(texts, bases, digest=False).join(classes.where("group_size > 1").select(key), key)
    plain = F.regexp_replace(F.col("body").cast("string"), r"[\x20\x09-\x0D]+", "")
    starts = F.sequence(F.lit(1), F.greatest(F.length("plain"), F.lit(1)), F.lit(PIECE_CHARS))
    pieces = shared.select(*key, plain.alias("plain")).select(*key, "plain", F.explode(starts).alias("start"))
    pieces = pieces.select(*key, "start", F.col("plain").substr(F.col("start"), F.lit(PIECE_CHARS)).alias("piece"))
    compared = pieces.groupBy(*key, "start").agg(F.min("piece").alias("least"), F.max("piece").alias("most"))
    return compared.where(F.col("least") != F.col("most"))


def equal_texts(documents: DataFrame, bases: tuple[int, ...] = BASES[:2]) -> DataFrame:
    """Group documents of equal text; one row per document.

    Columns: ``doc_id``, ``keep_id`` (the document of the group that stays: the one with the most
    characters in its original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).
    """
    body = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.length(body).alias("n_chars"), body.cast("binary").alias("body"))
    while True:
        key = _print_columns(bases)
        prints = _with_fingerprints(texts, bases, digest=True)
        prints = prints.groupBy("doc_id", *key).agg(F.max("n_chars").alias("n_chars"), F.max("text_sha256").alias("text_sha256"))
        prints = stored(prints, "exact-dedup")
        best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"))).getField("id")
        classes = stored(prints.groupBy(key).agg((-best).alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "exact-dedup")
        if _differing_classes(documents, classes, bases).isEmpty():
            break
        more = len(bases)
        bases = (*bases, BASES[more] if more < len(BASES) else BASES[more % len(BASES)] + more)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return prints.join(classes, key).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document of ``documents`` with the copy of its text that stays."""
    return equal_texts(read_documents(spark, base))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without all but one of each group of equal texts.

    Rows that repeat a doc_id with an equal text leave one row; other texts of that id stay. Rows without a doc_id can't be told apart by it: of
    those with the same text, white space included, one stays.
    """
    dropped = equal_texts(documents).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("content"))
    plain = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE.decode(), "")
    content = F.when(F.col("doc_id").isNull(), F.xxhash64("text").cast("string")).otherwise(F.sha2(plain.cast("binary"), 256))
    return without(documents, dropped, content)
