"""Language identification with word-first backoff to character n-grams.

Each word of a text is scored for every language by the logarithm of its frequency in that
language's labelled texts. A word that was never counted is scored by its character n-grams
instead: by the longest ones of which any are known, then progressively shorter ones. The language
with the highest sum over all words of the text wins; its score is its posterior probability under
equal priors, by the mean over words so that it doesn't saturate on long texts.

The tables are counted by Spark over a bounded sample of each language's labelled documents, picked by
a hash of their id. Each language brings in a bounded number of its own most frequent words and
n-grams, so a rare language is known as well as a dominant one.

Defined results for unusual input:

- a null text, or one without a letter, is ``und`` with score 0, as is every text when no labelled
  text is available;
- on a tie the language that sorts first wins;
- a null doc_id is predicted and returned, but not learned from; rows that repeat a doc_id are each
  predicted; null languages are not learned;
- an empty table gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import id_remainder, read_documents

UNKNOWN = "und"
#: Runs of letters (and letter-like numerals).
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: Bounds of the sample and of the model, for each language.
SAMPLE_DOCUMENTS = 5_000
KEPT_WORDS = 15_000
KEPT_GRAMS = 15_000
SMOOTHING = 0.5
CACHED_WORDS = 300_000


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies by language of known words and character n-grams."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """counts: (language, word or gram, count); grams are prefixed by their length and a colon."""
        self.languages = sorted({language for language, _, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        table: dict[str, dict[int, int]] = defaultdict(dict)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(column)))
        for language, key, count in counts:
            table[key][column[language]] = count
            totals[key[0]][column[language]] += count
        for key in table:
            totals[key[0]] += SMOOTHING
        # Most keys occur in few languages; all others share the score of a key never counted.
        self.unseen = {kind: np.log(SMOOTHING / total) for kind, total in totals.items()}
        self.known = {
            key: tuple((i, math.log((count + SMOOTHING) / totals[key[0]][i])) for i, count in row.items())
            for key, row in table.items()
        }
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores: dict[str, np.ndarray] = {}
        self.vectors = np.zeros((1024, len(self.languages)))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "unseen": self.unseen, "known": self.known}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _scores(self, key: str) -> np.ndarray:
        if (scores := self.scores.get(key)) is None:
            scores = self.scores[key] = self.unseen[key[0]].copy()
            for i, score in self.known[key]:
                scores[i] = score
        return scores

    def word_score(self, word: str) -> np.ndarray:
        """The word's log frequency in each language, or that of its longest known n-grams."""
        if (own := f"w:{word}") in self.known:
            return self._scores(own)
        for n in range(LONGEST_GRAM, 0, -1):
            found = [self._scores(key) for g in grams(word, n) if (key := f"{n}:{g}") in self.known]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        if (row := self.rows.get(word)) is None:
            row = self.rows[word] = len(self.rows)
            if row == len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            self.vectors[row] = self.word_score(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(WORD.findall((text or "").lower()))
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        rows = [self._row(word) for word in counts]
        times = np.fromiter(counts.values(), np.float64, len(counts))
        mean = times @ self.vectors[rows] / times.sum()
        best = int(mean.argmax())
        return self.languages[best], float(1 / np.exp(mean - mean[best]).sum())


def _sampled(documents: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of at most about ``SAMPLE_DOCUMENTS`` labelled documents of each language."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (id_remainder("doc_id", 5) != 0))
    sizes = labelled.groupBy("lang").count().where(F.col("count") > SAMPLE_DOCUMENTS).collect()
    share = _by_language({r.lang: SAMPLE_DOCUMENTS / r["count"] for r in sizes}, 1.0)
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")


def _by_language(values: dict[str, float], default: float) -> Column:
    """The value of the row's language."""
    if not values:
        return F.lit(default)
    return F.coalesce(F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")], F.lit(default))


def _count_words(sample: DataFrame) -> DataFrame:
    """(lang, word, n) over the sample; each batch is summed up before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts[lang].update(WORD.findall(text.as_py().lower()))
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "word", "n"])

    return sample.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def most_frequent(table: DataFrame, limit: int) -> DataFrame:
    """The keys that are among about ``limit`` most frequent of some language, with the counts of all languages.

    The counts alone decide where each language's list ends, so no task sorts a whole language. Of
    the keys that tie there, a hash picks as many as still fit.
    """
    left: dict[str, int] = defaultdict(lambda: limit)
    edge, share = {}, {}
    for row in sorted(table.groupBy("lang", "n").count().collect(), key=lambda row: -row.n):
        if left[row.lang] > 0:
            edge[row.lang], share[row.lang] = float(row.n), min(1.0, left[row.lang] / row["count"])
            left[row.lang] -= row["count"]
    last, part = _by_language(edge, 0.0), F.pmod(F.xxhash64("key"), F.lit(1_000_003))
    own = table.where((F.col("n") > last) | ((F.col("n") == last) & (part < _by_language(share, 1.0) * 1_000_003)))
    return table.join(own.select("key").distinct(), "key", "left_semi").select("lang", "key", "n")


def learn(documents: DataFrame) -> LanguageModel:
    """Count the words and n-grams in the sample and keep the most frequent of each language."""
    words = _count_words(_sampled(documents)).persist()
    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams_of = lambda n: F.transform(
        F.sequence(F.lit(1), F.length(marked) - (n - 1)),
        lambda i: F.concat(F.lit(f"{n}:"), F.substring(marked, i, F.lit(n))),
    )
    pieces = F.flatten(F.array(*(F.when(F.length(marked) >= n, grams_of(n)).otherwise(F.array()) for n in range(1, LONGEST_GRAM + 1))))
    pieces = words.select("lang", F.explode(pieces).alias("key"), "n").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    whole = words.select("lang", F.concat(F.lit("w:"), "word").alias("key"), "n").where("n > 1")
    pieces = pieces.persist()
    counts = [tuple(r) for table, limit in ((whole, KEPT_WORDS), (pieces, KEPT_GRAMS)) for r in most_frequent(table, limit).collect()]
    pieces.unpersist()
    words.unpersist()
    return LanguageModel(counts)


def predict_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of the whole text of every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document of ``documents``.

    ``held_out`` marks documents whose language labels are never learned from.
    """
    documents = read_documents(spark, base)
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    return predict_documents(documents, learn(documents)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
