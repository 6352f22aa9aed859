"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read as overlapping windows of words. Each word enters the network by what labelled texts
say about it: the log-odds, between toxic and clean documents, of the word itself and of the
character n-grams it is made of, so an unseen inflection of a known insult still speaks. The network
reads each window in both directions, pools its states by attention and gives one score; a text's
score is that of its most toxic window, calibrated to a probability.

The network is trained in numpy on a bounded sample of labelled documents: at most
``SAMPLE_PER_CLASS`` toxic and as many clean ones, picked by a hash of their id; of texts longer than
``SAMPLE_CHARS`` characters, stretches spread over the whole text. Log-odds are cross-fitted: a training document never contributes to
its own inputs. Scoring covers every window of every text.

Defined results for unusual input:

- null and empty texts, and texts without words, are scored as one window of no words;
- without labelled documents of both classes every score is 0;
- a null doc_id is scored and returned, but not learned from; rows that repeat a doc_id are each
  scored; rows of ``labels`` without a toxicity are not used;
- an empty table gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import id_remainder, read_documents, without

WORD = re.compile(r"\w+")
WINDOW_WORDS = 32
STRIDE_WORDS = 16
GRAM_CHARS = (3, 4, 5, 6, 7)
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 16_000
STRETCH_CHARS = 1000
#: Documents that must hold a word or n-gram before it counts, and pseudo-counts of its log-odds.
MIN_DOCUMENTS = 4
SMOOTHING = 1.0
#: Words and n-grams whose log-odds are closer to zero say nothing.
LEAST_ODDS = 0.1
HIDDEN = 8
FOLDS = 5
THRESHOLD = 0.3
#: Word inputs that a task remembers before it starts afresh, and windows it scores together.
CACHED_WORDS = 300_000
WINDOWS_AT_ONCE = 512


#: Inputs of the network for each word.
INPUTS = 4


def word_keys(word: str) -> list[str]:
    """What is counted of a word: itself, behind a space, and its n-grams with the ends marked."""
    marked = f"<{word}>"
    return [" " + word] + [marked[i : i + n] for n in GRAM_CHARS for i in range(len(marked) - n + 1)]


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of keys that so many documents of either class hold; 0 for those that say nothing."""
    if not n_toxic or not n_clean:
        return np.zeros(len(toxic))
    prior = SMOOTHING / (n_toxic + n_clean)
    odds = np.log((toxic + prior * n_toxic) / (n_toxic + SMOOTHING) / (clean + prior * n_clean) * (n_clean + SMOOTHING))
    return np.where((toxic + clean >= MIN_DOCUMENTS) & (np.abs(odds) >= LEAST_ODDS), odds, 0.0)


def word_inputs(odds: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The network's inputs of words, from the log-odds of their keys one after the other.

    These are the word's own log-odds, whether it has any, and the highest and the mean of its n-grams.
    """
    first = np.cumsum(sizes) - sizes
    own, parts = odds[first], odds.copy()
    parts[first] = 0
    telling = np.add.reduceat((parts != 0).astype(np.int32), first)
    highest = np.maximum.reduceat(np.where(parts != 0, parts, -np.inf), first)
    mean = np.add.reduceat(parts, first) / np.maximum(telling, 1)
    return np.stack([own / 3, own != 0, np.where(telling > 0, highest, 0) / 3, mean / 3], axis=1).astype(np.float32)


class Numbers(dict):
    """Numbers from 0 for keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: list[str]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, keys)), np.int64)


def windows(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover ``n_words`` words; at least one."""
    return np.arange(0, max(n_words - WINDOW_WORDS + STRIDE_WORDS, 1), STRIDE_WORDS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent units, attention pooling and a logistic output.

    Arrays are stacked by gate (update, reset and candidate state), then by direction (forward and
    backward), so that each step works on whole blocks of memory.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.p = {
            "wx": new(3, 2, INPUTS, HIDDEN), "wh": new(3, 2, HIDDEN, HIDDEN), "b": np.zeros((3, 2, 1, HIDDEN), np.float32),
            "wa": new(2 * HIDDEN, HIDDEN), "va": new(HIDDEN, 1), "wo": new(2 * HIDDEN, 1), "bo": np.zeros(1, np.float32),
        }

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """The part of the gates that depends on the words alone, of shape (3, 2, words, hidden)."""
        return inputs @ self.p["wx"] + self.p["b"]

    def forward(self, gates: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows from their projected inputs (3, 2, steps, windows, hidden)."""
        steps, count = gates.shape[2:4]
        h = np.zeros((2, count, HIDDEN), np.float32)
        states, kept = np.empty((2, steps, count, HIDDEN), np.float32), []
        for t in range(steps):
            x = np.stack([gates[:, 0, t], gates[:, 1, steps - 1 - t]], axis=1)
            u = h @ self.p["wh"]
            z, r = _sigmoid(x[:2] + u[:2])
            n = np.tanh(x[2] + r * u[2])
            kept.append((h, z, r, n, u[2]))
            h = n + z * (h - n)
            states[0, t], states[1, steps - 1 - t] = h[0], h[1]
        both = np.concatenate([states[0], states[1]], axis=-1)
        hidden = np.tanh(both @ self.p["wa"])
        weight = np.exp(hidden @ self.p["va"])
        weight /= weight.sum(axis=0)
        pooled = (weight * both).sum(axis=0)
        return (pooled @ self.p["wo"])[:, 0] + self.p["bo"], (kept, both, hidden, weight, pooled)

    def gradients(self, inputs: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows of ``inputs`` (steps, windows, size)."""
        steps, count = inputs.shape[:2]
        flat = inputs.reshape(-1, inputs.shape[-1])
        logits, (kept, both, hidden, weight, pooled) = self.forward(self.project(flat).reshape(3, 2, steps, count, -1))
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        out = ((_sigmoid(logits) - target) / count)[:, None].astype(np.float32)
        g["wo"], g["bo"] = pooled.T @ out, out.sum(axis=0)
        d_pooled = out @ self.p["wo"].T
        d_both = weight * d_pooled
        d_weight = (both * d_pooled).sum(axis=-1, keepdims=True)
        d_energy = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["va"] = np.einsum("tbh,tbo->ho", hidden, d_energy)
        d_hidden = d_energy * self.p["va"][:, 0] * (1 - hidden**2)
        g["wa"] = np.einsum("tbi,tbh->ih", both, d_hidden)
        d_both = d_both + d_hidden @ self.p["wa"].T
        d_states = np.stack([d_both[..., :HIDDEN], d_both[..., HIDDEN:]])
        d_h = np.zeros((2, count, HIDDEN), np.float32)
        for t in reversed(range(steps)):
            h, z, r, n, un = kept[t]
            d_h = d_h + np.stack([d_states[0, t], d_states[1, steps - 1 - t]])
            d_n = d_h * (1 - z) * (1 - n**2)
            d_z, d_r = d_h * (h - n) * z * (1 - z), d_n * un * r * (1 - r)
            d_x, d_u = np.stack([d_z, d_r, d_n]), np.stack([d_z, d_r, d_n * r])
            x = np.stack([inputs[t], inputs[steps - 1 - t]])
            g["wx"] += x.transpose(0, 2, 1) @ d_x
            g["wh"] += h.transpose(0, 2, 1) @ d_u
            g["b"] += d_x.sum(axis=2, keepdims=True)
            d_h = d_h * z + (d_u @ self.p["wh"].swapaxes(2, 3)).sum(axis=0)
        return g

    def fit(self, inputs: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01) -> None:
        """Train by Adam on windows (windows, steps, size), half of each batch toxic."""
        rng, first, second = np.random.default_rng(1), {}, {}
        sides = [np.flatnonzero(target == 1), np.flatnonzero(target == 0)]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            for k, g in self.gradients(inputs[rows].transpose(1, 0, 2), target[rows]).items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.999 * second.get(k, 0) + 0.001 * g**2
                self.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)


class ToxicityModel:
    """Log-odds by key, network and calibration; scores lists of texts."""

    def __init__(self, odds: dict[str, float], network: Network, slope: float, offset: float):
        self.odds, self.network, self.slope, self.offset = odds, network, slope, offset
        self._forget()

    def _forget(self) -> None:
        # The empty word, which has no log-odds, fills up windows.
        self.rows, self.gates = Numbers({"": 0}), np.empty((0, 3, 2, HIDDEN), np.float32)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("odds", "network", "slope", "offset")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _projected(self) -> np.ndarray:
        """The gates of all words met so far, row by row; only new words are computed."""
        if new := [word_keys(word) for word in islice(self.rows, len(self.gates), None)]:
            odds = np.array(list(map(self.odds.get, chain.from_iterable(new), repeat(0.0))))
            gates = self.network.project(word_inputs(odds, list(map(len, new))))
            self.gates = np.concatenate([self.gates, np.moveaxis(gates, 2, 0)])
        return self.gates

    def logits(self, texts: list[str]) -> np.ndarray:
        """The network's output for the most toxic window of each text."""
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        best = np.full(len(texts), -np.inf, np.float32)
        starts, owners, flat, at = [], [], [], 0
        for i, text in enumerate(texts):
            rows = self.rows.of(WORD.findall(text.lower()))
            own = windows(len(rows))
            starts.append(own + at)
            owners.append(np.full(len(own), i))
            flat.append(np.pad(rows, (0, own[-1] + WINDOW_WORDS - len(rows))))
            at += len(flat[-1])
        gates, flat, starts, owners = self._projected(), *map(np.concatenate, (flat, starts, owners))
        for i in range(0, len(starts), WINDOWS_AT_ONCE):
            own = starts[i : i + WINDOWS_AT_ONCE]
            near = gates.take(flat[own[0] : own[-1] + WINDOW_WORDS], axis=0)
            words = near.take(own - own[0] + np.arange(WINDOW_WORDS)[:, None], axis=0)
            np.maximum.at(best, owners[i : i + WINDOWS_AT_ONCE], self.network.forward(words.transpose(2, 3, 0, 1, 4))[0])
        return best

    def scores(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.slope * self.logits(texts).astype(np.float64) + self.offset)


def _windowed(vectors: np.ndarray) -> np.ndarray:
    """All windows (windows, WINDOW_WORDS, size) of one document's word inputs."""
    starts = windows(len(vectors))
    padded = np.zeros((starts[-1] + WINDOW_WORDS, INPUTS), np.float32)
    padded[: len(vectors)] = vectors
    return padded[starts[:, None] + np.arange(WINDOW_WORDS)]


def train(texts: list[str], toxic: list[int], weights: list[float]) -> ToxicityModel | None:
    """Fit a model on labelled texts; ``weights`` say how many documents each stands for."""
    target, weight = np.array(toxic), np.array(weights, dtype=np.float64)
    if not len(target) or target.min() == target.max():
        return None
    words, keys = Numbers(), Numbers()
    rows = [words.of(WORD.findall(t.lower())) for t in texts]
    held = [keys.of(word_keys(word)) for word in words]
    fold = np.arange(len(texts)) % FOLDS
    counts = np.zeros((FOLDS, 2, len(keys)), np.int32)
    for own, f, c in zip(rows, fold, toxic):
        if len(own):
            # What a document says counts once, however often it says it.
            counts[f, c, np.unique(np.concatenate([held[w] for w in np.unique(own)]))] += 1
    sizes = np.array([[((fold == f) & (target == c)).sum() for c in (0, 1)] for f in range(FOLDS)])

    def odds_without(left: int | None) -> np.ndarray:
        rest = [f for f in range(FOLDS) if f != left]
        (clean, hits), (n_clean, n_toxic) = counts[rest].sum(axis=0), sizes[rest].sum(axis=0)
        return log_odds(hits, clean, n_toxic, n_clean)

    documents: list[np.ndarray] = [np.empty(0)] * len(texts)
    flat, lengths = np.concatenate([*held, np.empty(0, np.int64)]), list(map(len, held))
    for f in range(FOLDS):
        inputs = word_inputs(odds_without(f)[flat], lengths) if held else np.empty((0, INPUTS), np.float32)
        for i in np.flatnonzero(fold == f):
            documents[i] = _windowed(inputs[rows[i]])
    # A toxic document has its toxic passage in some window: at first the one whose inputs stand out
    # most, then the one that the network itself picks. All windows of clean documents are clean.
    owners = np.repeat(np.arange(len(texts)), [len(d) for d in documents])
    everything = np.concatenate(documents)
    heat, network = everything[..., [0, 2]].max(axis=1).sum(axis=1), Network()
    for steps in (200, 300):
        order = np.lexsort((-heat, owners))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(owners, owners[order])
        chosen = np.flatnonzero(np.where(target[owners] == 1, rank < 1, rank < 4))
        network.fit(everything[chosen], target[owners[chosen]], steps)
        gates = lambda part: network.project(part.reshape(-1, INPUTS)).reshape(3, 2, *part.shape[:2], -1)
        parts = [everything[i : i + WINDOWS_AT_ONCE].transpose(1, 0, 2) for i in range(0, len(everything), WINDOWS_AT_ONCE)]
        heat = np.concatenate([network.forward(gates(part))[0] for part in parts])
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, owners, heat)
    slope, offset = _calibrate(best, target, weight)
    odds = odds_without(None)
    telling = {key: value for key, value in zip(keys, odds.tolist()) if value}
    return ToxicityModel(telling, network, slope, offset)


def _calibrate(logits: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression of the target on one logit, by short Newton steps.

    A ridge towards the logit itself keeps the result finite where the classes don't overlap.
    """
    x, beta = np.stack([logits, np.ones_like(logits)], axis=1), np.array([1.0, 0.0])
    for _ in range(100):
        p = _sigmoid(np.clip(x @ beta, -30, 30))
        slope = x.T @ (weight * (p - target)) + beta - [1.0, 0.0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -0.2, 0.2)
    return float(max(beta[0], 1e-3)), float(beta[1])


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``weight`` of a bounded sample of the labelled documents."""
    number = SAMPLE_CHARS // STRETCH_CHARS
    stretches = F.transform(
        F.sequence(F.lit(0), F.lit(number - 1)),
        lambda i: F.col("text").substr((i * (F.length("text") - STRETCH_CHARS) / (number - 1)).cast("int") + 1, F.lit(STRETCH_CHARS)),
    )
    text = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.array_join(stretches, " "))
    rows = documents.where(F.col("text").isNotNull()).select("doc_id", text.alias("text"))
    labels = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1)).where(id_remainder("doc_id", 4) != 2)
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.lit(0.0)
    for toxic, size in sizes.items():
        share = F.when(F.col("toxic") == toxic, F.lit(min(1.0, SAMPLE_PER_CLASS / size))).otherwise(share)
    picked = labels.withColumn("share", share).where(chance < F.col("share"))
    # The picked labels are bounded by the sample's size; sent to the texts, they spare shuffling those.
    return rows.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic", F.try_divide(F.lit(1.0), "share").alias("weight"))


def learn(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model fitted on the labelled sample, or None if it lacks either class.

    The sample is small enough for one task, which returns the pickled model.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["doc_id"], r["text"], r["toxic"], r["weight"]) for b in batches for r in b.to_pylist()), key=str)
        model = train(*([r[i] for r in rows] for i in (1, 2, 3)))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    sample = labelled_sample(documents, labels).repartition(1)
    return next((pickle.loads(row.model) for row in sample.mapInArrow(fit, "model binary").collect()), None)


def score_documents(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` of the whole text of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = np.zeros(part.num_rows) if model is None else model.scores(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double")


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from ``labels``.

    ``held_out`` marks documents whose labels are never learned from.
    """
    documents = read_documents(spark, base)
    scored = score_documents(documents, learn(documents, spark.read.parquet(f"{base}/labels.parquet")))
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored as toxic; rows without a doc_id stay."""
    scored = score_documents(documents, learn(documents, labels))
    return without(documents, scored.where(F.col("score") >= THRESHOLD).select("doc_id").distinct())
