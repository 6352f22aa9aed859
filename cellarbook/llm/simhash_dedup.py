"""Near-duplicate detection by SimHash fingerprints and vantage-point trees.

A text's words are grouped in shingles of three, each shingle is hashed to 64 bits, and a bit of the
text's fingerprint is 1 where it is 1 in over half of the hashes. Texts whose fingerprints differ in
two bits or fewer are near duplicates, and groups are the connected components of those links.

Close pairs are found exactly, without comparing all fingerprints with each other. A vantage-point
tree splits the distinct fingerprints by their Hamming distance to chosen points. By the triangle
inequality, two fingerprints within the radius differ by at most the radius in their distance to any
vantage point, so it is enough to send the fingerprints just outside a boundary to the inner side as
well: every close pair then meets in some shard. The top of the tree is built from a bounded sample
and only decides how the work is dealt out; each shard carries on with a tree of its own. A shard
returns links that connect its groups, not all pairs within them.

Defined results for unusual input:

- a text with fewer than three words is one shingle; null texts and texts without words have
  fingerprint zero, and are linked like any others;
- rows that repeat a doc_id are each fingerprinted and returned;
- a null doc_id is returned as null, and never names a group unless all its members are null;
- an empty table gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents, without
from cellarbook.operators.resolution import connected_labels
from cellarbook.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles hashed at a time, so that a huge text needs little memory.
BLOCK_SHINGLES = 1 << 16

#: Distinct fingerprints that one shard of the tree holds on average, before boundary copies.
SHARD_FINGERPRINTS = 20_000
#: Fingerprints that the top of the tree is built from, at most. The sample only balances shards.
SAMPLE_FINGERPRINTS = 500_000
#: Within a shard, sets up to this size are compared directly.
LEAF_FINGERPRINTS = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash fingerprint of a UTF-8 text."""
    words = text.translate(LOWER).split()  # bytes split at exactly the ASCII white space
    total = max(len(words) - shingle_words + 1, min(len(words), 1))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK_SHINGLES):
        block = words[start : start + BLOCK_SHINGLES + shingle_words - 1]
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(block[i:] for i in range(shingle_words))))
        hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, of every document."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(body.as_py(), shingle_words) for body in batch.column("body")]
            bits = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return texts.mapInArrow(add, "doc_id bigint, bits bigint")


def _distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def _split(prints: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and boundary that part ``prints`` best, or None if none spares enough work."""
    best, cost = None, 0.9
    for point in prints[rng.integers(0, len(prints), 6)]:
        counts = np.bincount(_distances(prints, point), minlength=66).cumsum() / len(prints)
        for edge in np.flatnonzero((counts[:-1] > 0.1) & (counts[:-1] < 0.9)):
            inner, outer = counts[min(edge + radius, 65)], 1 - counts[edge]
            if inner**2 + outer**2 < cost:
                best, cost = (point, int(edge)), inner**2 + outer**2
    return best


def build_tree(sample: np.ndarray, shards: int, radius: int) -> list[tuple]:
    """A vantage-point tree with up to ``shards`` leaves.

    Each node is ("split", point, edge, inner node, outer node) or ("shard", number).
    """
    rng, nodes, numbers = np.random.default_rng(0), [], iter(range(shards))

    def grow(prints: np.ndarray, leaves: int) -> int:
        at = len(nodes)
        nodes.append(())
        split = _split(prints, radius, rng) if leaves > 1 and len(prints) > 8 else None
        if split is None:
            nodes[at] = ("shard", next(numbers))
            return at
        distance = _distances(prints, split[0])
        inner, outer = prints[distance <= split[1]], prints[distance > split[1]]
        to_inner = min(leaves - 1, max(1, round(leaves * len(inner) / len(prints))))
        nodes[at] = ("split", *split, grow(inner, to_inner), grow(outer, leaves - to_inner))
        return at

    grow(sample, shards)
    return nodes


def route(nodes: list[tuple], prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard's number and the positions of the fingerprints that belong to it."""
    todo = [(0, np.arange(len(prints)))]
    while todo:
        at, rows = todo.pop()
        if nodes[at][0] == "shard":
            yield nodes[at][1], rows
            continue
        _, point, edge, inner, outer = nodes[at]
        distance = _distances(prints[rows], point)
        todo += [(inner, rows[distance <= edge + radius]), (outer, rows[distance > edge])]


def _leaf_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect the groups of ``prints``, by direct comparison in linear memory."""
    near = np.concatenate(
        [(np.bitwise_count(prints[i : i + 256, None] ^ prints) <= radius).sum(axis=1) for i in range(0, len(prints), 256)]
    )
    left = prints[near > 1]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            point = reached.pop()
            close = _distances(left, point) <= radius
            if close.any():
                found = left[close]
                yield from zip(repeat(point), found)
                reached.extend(found)
                left = left[~close]


def close_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links between distinct fingerprints that connect all those within ``radius`` bits."""
    rng, todo = np.random.default_rng(0), [prints]
    while todo:
        part = todo.pop()
        split = _split(part, radius, rng) if len(part) > LEAF_FINGERPRINTS else None
        if split is None:
            yield from _leaf_links(part, radius)
            continue
        distance = _distances(part, split[0])
        todo += [part[distance <= split[1] + radius], part[distance > split[1]]]


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` of ``prints`` within ``radius``."""
    total = prints.count()
    fraction = min(1.0, SAMPLE_FINGERPRINTS / max(total, 1))
    # Hashing picks the same sample whenever a task runs again.
    sample = prints.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) < int(fraction * (1 << 30)))
    points = np.array([r.bits for r in sample.toLocalIterator()] if total > shard_size else [0], dtype=np.int64)
    nodes = build_tree(points.view(np.uint64), min(-(-total // shard_size) or 1, max(1, len(points) // 32)), radius)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            for shard, rows in route(nodes, bits.view(np.uint64), radius):
                yield pd.DataFrame({"shard": shard, "bits": bits[rows]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        links = list(close_links(shard["bits"].to_numpy().view(np.uint64), radius))
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    dealt = prints.select("bits").mapInPandas(deal, "shard int, bits bigint")
    return dealt.groupBy("shard").applyInPandas(search, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id that links of up to ``max_bits`` differing bits reach.
    """
    prints = stored(with_fingerprints(documents, shingle_words), "near-dedup")
    # Copies share a fingerprint, so groups of any size shrink to one row before the search.
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "near-dedup")
    labels = connected_labels(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(labels, distinct["bits"] == labels["v"], "left")
    labelled = labelled.select("bits", "first_id", F.coalesce("label", "bits").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(groups, "label").select("bits", "component_id")
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return prints.join(component, "bits").select("doc_id", text.alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    return near_duplicate_groups(read_documents(spark, base))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document, that of the smallest doc_id, of each near-duplicate group.

    Rows without a doc_id stay; rows that repeat a doc_id share their fate.
    """
    groups = near_duplicate_groups(documents)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return without(documents, dropped)
