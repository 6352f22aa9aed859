"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

A test item leaks into a training text as an exact, edited or paraphrased copy. Short word n-grams
of the items that are rare by the corpus' own word frequencies seed the search: a text is looked at
only where it shares such an n-gram with an item. Rarity is judged from the frequencies of the
words, counted over all documents, not of the n-gram, so an item that thousands of documents copy
is found in all of them. Around its seeds, the text is then aligned with the whole item by
Smith-Waterman local alignment of words, which allows for changed, added and left-out words, and
the pair is reported when the alignment reaches ``MIN_SCORE`` of the score of an exact copy. A long
excerpt is reported too, however small its share of the item: one that still scores ``LONG_COPY``
words when each difference costs so much that only nearly equal passages add up.

Items are taken in blocks of bounded size, each compared with all documents in two passes (word
frequencies, then alignment); neither shuffles texts.

Defined results for unusual input:

- null texts and texts without words match nothing;
- an item whose words are all so frequent that even its longest n-grams are expected by chance, or
  with fewer words than the shortest n-gram, can't be told from ordinary text and matches nothing;
- rows that repeat a doc_id or item_id with equal result are reported once; null ids are reported
  as null;
- an empty table on either side gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents, without

WORD = re.compile(r"\w+")
#: Each place of an item is covered by the shortest of these n-grams that is rare enough there.
SEED_WORDS = (3, 5, 8)
#: Most probable n-gram that may seed: the product of its words' shares of the corpus.
MAX_CHANCE = 1e-8
MIN_SCORE = 0.6
#: Cost of a changed, added or left-out word, in matching words.
DIFFERENCE = 0.5
#: Score from which an excerpt counts by its length alone, and the cost of a difference within it.
LONG_COPY, LONG_COPY_DIFFERENCE = 30, 2.0
#: Characters of items compared with the documents in one go.
BLOCK_CHARS = 10_000_000

RESULT = "doc_id bigint, item_id bigint, score double, first_word bigint, n_words bigint"


def alignment(text: np.ndarray, item: np.ndarray, difference: float = DIFFERENCE) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its score and where it starts and ends in ``text``.

    A match scores 1, a changed, added or left-out word costs ``difference``. One row of the score
    table is computed at a time; a running maximum carries gaps along the row.
    """
    slope = difference * np.arange(len(text) + 1)
    above, start_above = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        row = np.zeros(len(text) + 1)
        start = np.arange(len(text) + 1)
        diagonal = above[:-1] + np.where(text == word, 1.0, -difference)
        skip = above[1:] - difference
        row[1:] = np.maximum(0, np.maximum(diagonal, skip))
        start[1:] = np.where(row[1:] == 0, start[1:], np.where(diagonal >= skip, start_above[:-1], start_above[1:]))
        reach = row + slope
        carried = np.maximum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == carried, np.arange(len(reach)), 0))
        row, start = carried - slope, start[source]
        at = int(row.argmax())
        if row[at] > best[0]:
            best = (float(row[at]), int(start[at]), at)
        above, start_above = row, start
    return best


class ItemIndex:
    """A block of test items with the rare n-grams that lead to them."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in WORD.findall((text or "").lower())]
            self.items.append((item_id, np.array(words, np.int64)))
        self.mixers = np.random.default_rng(0).integers(1, 1 << 62, max(SEED_WORDS)).astype(np.uint64) | np.uint64(1)
        self.seeds: dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]] = {}

    def word_ids(self, text: str) -> np.ndarray:
        """The text's words by their number in the vocabulary, -1 for all others."""
        get = self.vocabulary.get
        return np.array([get(w, -1) for w in WORD.findall(text.lower())], np.int64)

    def _keys(self, ids: np.ndarray, n: int) -> np.ndarray:
        """A hash of every n-gram; equal hashes of different n-grams only cost an alignment."""
        places = max(len(ids) - n + 1, 0)
        keys = np.zeros(places, np.uint64)
        for i in range(n):
            keys += (ids[i : i + places] + 1).astype(np.uint64) * self.mixers[i]
        return keys

    def choose_seeds(self, shares: np.ndarray) -> None:
        """Keep the n-grams that are rare by the ``shares`` of the vocabulary's words in the corpus."""
        chance = np.log(np.maximum(shares, 1e-12))
        found: dict[int, dict[int, list[tuple[int, int]]]] = {n: defaultdict(list) for n in SEED_WORDS}
        for number, (_, ids) in enumerate(self.items):
            covered = np.zeros(len(ids), bool)
            for n in SEED_WORDS:
                keys = self._keys(ids, n)
                sums = np.convolve(chance[ids], np.ones(n), "valid") if len(keys) else np.empty(0)
                for at in np.flatnonzero(sums <= np.log(MAX_CHANCE)):
                    if not covered[at]:
                        covered[at] = True
                        found[n][int(keys[at])].append((number, int(at)))
        self.seeds = {n: (np.array(sorted(places), np.uint64), dict(places)) for n, places in found.items() if places}

    def matches(self, text: str) -> Iterator[tuple[int | None, float, int, int]]:
        """(item_id, score, first word, words) of every item that the text holds a copy of."""
        ids = self.word_ids(text)
        offsets: dict[int, list[int]] = defaultdict(list)
        for n, (keys, places) in self.seeds.items():
            known = np.flatnonzero(np.convolve(ids >= 0, np.ones(n, int), "valid") == n) if len(ids) >= n else ()
            if len(known):
                own = self._keys(ids, n)[known]
                spot = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                for hit in np.flatnonzero(keys[spot] == own):
                    for number, at in places[int(own[hit])]:
                        offsets[number].append(int(known[hit]) - at)
        for number, starts in offsets.items():
            item_id, item = self.items[number]
            best, excerpt, slack = (0.0, 0, 0), (0.0, 0, 0), len(item) // 2 + 4
            starts = sorted(set(starts))
            groups = np.split(starts, np.flatnonzero(np.diff(starts) > slack) + 1)
            for group in groups:
                low = max(int(group[0]) - slack, 0)
                passage = ids[low : int(group[-1]) + len(item) + slack]
                score, start, stop = alignment(passage, item)
                best = max(best, (score / len(item), low + start, stop - start))
                if score >= LONG_COPY and best[0] < MIN_SCORE:
                    score, start, stop = alignment(passage, item, LONG_COPY_DIFFERENCE)
                    if score >= LONG_COPY:
                        excerpt = max(excerpt, (score / len(item), low + start, stop - start))
            if best[0] >= MIN_SCORE:
                yield item_id, *best
            elif excerpt[0]:
                yield item_id, *excerpt


def _word_shares(texts: DataFrame, index: ItemIndex) -> np.ndarray:
    """The share of all the corpus' words that each word of the index's vocabulary has."""
    size = len(index.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                totals += np.bincount(index.word_ids(text.as_py()) + 1, minlength=size + 1)
        words = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(words - 1), pa.array(totals[words])], ["word", "n"])

    totals = np.zeros(size + 1)
    for row in texts.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        totals[row.word + 1] = row.n
    return totals[1:] / max(totals.sum(), 1)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a test item that it holds a copy of.

    Columns: ``doc_id``, ``item_id``, ``score`` (1 for an exact copy), ``first_word`` and
    ``n_words`` (where the copy stands in the document, in words from 0).
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("text").isNotNull())
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where(F.col("text").isNotNull())
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARS)
    found = documents.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted({(r.item_id, r.text) for r in rows}, key=str))
        index.choose_seeds(_word_shares(texts, index))
        found = found.unionByName(_leaks_of(texts, index))
    return found.distinct()


def _leaks_of(texts: DataFrame, index: ItemIndex) -> DataFrame:
    names = ["doc_id", "item_id", "score", "first_word", "n_words"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (doc_id.as_py(), *match)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for match in index.matches(text.as_py())
            ]
            columns = zip(*found) if found else [[]] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts.mapInArrow(search, RESULT)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every copy of a ``benchmark`` item in ``documents``."""
    return find_leaks(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a copy of a test item; rows without a doc_id stay."""
    return without(documents, find_leaks(documents, benchmark).select("doc_id").distinct())
