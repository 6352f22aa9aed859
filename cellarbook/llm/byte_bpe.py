"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Texts are encoded by the ranks, each match of the split pattern separately and without special
tokens. Long texts are first cut where the pattern always starts a new match: before a single space
between two characters that are not white space. The cuts bound the memory that one call needs and
change no token. Long runs of white space, which the pattern could only match by deep backtracking,
are cut as the pattern itself would divide them. Decoding joins the raw bytes of the ids, so texts
come back unchanged even where a token ends within a character.

Defined results for unusual input: a null text counts as an empty one, which has no tokens; rows
that repeat a doc_id are each encoded; an empty table gives an empty result; other columns are
ignored, whatever their names.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the split pattern's \s matches.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACES}]{{1000,}}")
SAFE_BOUNDARY = re.compile(f"(?<=[^{SPACES}])(?= [^{SPACES}])")
#: Characters encoded by one call, up to the next safe boundary.
PART_CHARS = 100_000


class ByteBpe:
    """Encoder and decoder for one rank file's content."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.by_pattern = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.as_one = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.tokens = {rank: token for token, rank in table.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}

    def encode(self, text: str) -> list[int]:
        if len(text) < 1000:
            return self.by_pattern.encode_ordinary(text)
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            # The pattern leaves the last white-space character before other text to the next match.
            stop = run.end() - (run.end() < len(text))
            ids += self._encode_parts(text[start : run.start()])
            ids += self.as_one.encode_ordinary(text[run.start() : stop])
            start = stop
        return ids + self._encode_parts(text[start:])

    def _encode_parts(self, text: str) -> list[int]:
        ids, start = [], 0
        while len(text) - start > PART_CHARS and (cut := SAFE_BOUNDARY.search(text, start + PART_CHARS)):
            ids += self.by_pattern.encode_ordinary(text[start : cut.start()])
            start = cut.start()
        return ids + self.by_pattern.encode_ordinary(text[start:])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # ids take more room than texts
                part = batch.slice(at, 500)
                ids = pa.array([coder.encode(t.as_py()) for t in part.column("text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``body``, the UTF-8 bytes of the text, from ``doc_id`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                bodies = pa.array([coder.decode(ids.as_py()) for ids in part.column("ids")], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), bodies], ["doc_id", "body"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, body binary")


def round_trip(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text, decode its ids again, and report both by digest.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a space) and
    ``decoded_sha256`` (of the decoded bytes).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file under ``folder``, by default the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document of ``documents``."""
    return round_trip(read_documents(spark, base), read_ranks())
