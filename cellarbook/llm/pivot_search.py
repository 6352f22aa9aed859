"""Exact search for the vectors with the highest inner product, by eliminating on a pivot table.

A few dozen vectors serve as pivots. A table holds every vector's distance to each of them, computed
once and stored. By the triangle inequality, a query and a candidate are at least as far apart as
their distances to any one pivot differ; the largest of these lower bounds limits their inner product
from above, since ``q.x = (|q|^2 + |x|^2 - |q-x|^2) / 2``. Candidates are evaluated in the order of that
limit, highest first, until none that is left can reach the query's k-th best score.

Queries are taken in blocks of a fixed size, each sent to all tasks and matched against the whole
stored table, so memory depends neither on the number of queries nor on that of the vectors. A task
returns at most k rows for each query.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.session import stored

#: Components are compared as whole multiples of 1 / SCALE.
SCALE = 1024
#: Results for each query.
MATCHES = 10
#: The registered search asks with every vector whose id is a multiple of this.
QUERY_STEP = 100
#: Columns of the pivot table.
PIVOTS = 32
#: Vectors that pivots are chosen from; a query's k-th best score among them is its first threshold.
SAMPLE = 2048
#: Queries that are matched in one pass over the table, about.
QUERY_BLOCK = 16_384
#: Vectors in one row of the stored table, at most.
VECTOR_BLOCK = 8192
#: Candidates evaluated before the stopping rule is looked at for the first time.
FIRST_CANDIDATES = 256

TABLE_SCHEMA = "width bigint, ids binary, vectors binary, distances binary"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: list) -> np.ndarray:
    """One row per vector, its components in whole multiples of 1 / SCALE; shorter vectors end in zeros."""
    width = max((len(v) for v in vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return np.floor(rows * SCALE)


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products; one that does not fit 64 bits is an error."""
    largest = np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * rows.shape[1]
    if largest < 2**53:
        return (rows @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([sum(int(a) * b for a, b in zip(row, whole)) for row in rows], dtype=np.int64)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all rows to all pivots, a line for each pivot."""
    width = max(rows.shape[1], pivots.shape[1])
    rows, pivots = widened(rows, width), widened(pivots, width)
    return np.array([np.sqrt(((rows - pivot) ** 2).sum(axis=1)) for pivot in pivots]).reshape(len(pivots), len(rows))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of the sample, each the farthest from those chosen before it."""
    chosen = [0] if len(sample) else []
    nearest = distances(sample, sample[chosen]).min(axis=0, initial=np.inf)
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[0])
    return sample[chosen]


def _table_rows(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTOR_BLOCK):
            part = batch.slice(start, VECTOR_BLOCK)
            rows = whole_vectors(part.column("vector").to_pylist())
            ids = np.array(part.column("id").to_pylist(), dtype=np.int64)
            # Whole numbers that single precision holds exactly take half the space.
            small = rows.astype(np.float32)
            packed = small if (small == rows).all() else rows
            row = [rows.shape[1], ids.tobytes(), packed.tobytes(), distances(rows, pivots).astype(np.float32).tobytes()]
            yield pa.RecordBatch.from_pydict(dict(zip(("width", "ids", "vectors", "distances"), ([x] for x in row))))


class Queries:
    """A block of queries with their distances to the pivots and the scores they have to reach."""

    def __init__(self, ids: list[int], vectors: list, pivots: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, whole_vectors(vectors), k
        self.norms = (self.rows**2).sum(axis=1)
        self.distances = distances(self.rows, pivots).T.astype(np.float32)
        self.reached = np.full(len(ids), -np.inf)
        width = max(self.rows.shape[1], sample.shape[1])
        others = widened(sample, width).T
        rounding = 1e-12 * np.sqrt(self.norms * (sample**2).sum(axis=1).max(initial=0))
        for i, row in enumerate(widened(self.rows, width)):
            scores = (row @ others)[sample_ids != ids[i]]
            if len(scores) >= k:
                self.reached[i] = np.partition(scores, -k)[-k] - rounding[i]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best matches of each query within a task's part of the table."""
        reached = self.reached.copy()
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.ids)
        for batch in batches:
            for block in batch.to_pylist():
                ids = np.frombuffer(block["ids"], np.int64)
                shape = len(ids), block["width"]
                kind = np.float64 if len(block["vectors"]) == 8 * shape[0] * shape[1] else np.float32
                rows = np.frombuffer(block["vectors"], kind).reshape(shape).astype(np.float64)
                table = np.frombuffer(block["distances"], np.float32).reshape(-1, len(ids))
                self._match(ids, rows, table, reached, best)
        found = [(q, i, s) for q, (scores, ids) in zip(self.ids, best) for i, s in zip(ids.tolist(), scores.tolist())]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def _match(self, ids: np.ndarray, rows: np.ndarray, table: np.ndarray, reached: np.ndarray, best: list) -> None:
        width = max(rows.shape[1], self.rows.shape[1])
        rows, queries = widened(rows, width), widened(self.rows, width)
        norms = (rows**2).sum(axis=1)
        # Distances are rounded to single precision; the bounds give way by more than that.
        rounding = 2.0**-21 * (table.max(initial=0) + self.distances.max(axis=1, initial=0))
        for i, query in enumerate(queries):
            sums = self.norms[i] + norms
            apart = np.abs(table - self.distances[i][:, None]).max(axis=0, initial=0).astype(np.float64)
            apart = np.maximum(apart - rounding[i], 0)
            limit = (sums - apart**2) / 2 + 1e-9 * sums
            order = np.flatnonzero((limit >= reached[i]) & (ids != self.ids[i]))
            order = order[np.argsort(-limit[order])]
            start, count = 0, FIRST_CANDIDATES
            while start < len(order) and limit[order[start]] >= reached[i]:
                some = order[start : start + count]
                scores = np.concatenate([best[i][0], inner_products(rows[some], query)])
                names = np.concatenate([best[i][1], ids[some]])
                top = np.lexsort((names, -scores))[: self.k]
                best[i] = scores[top], names[top]
                if len(top) == self.k:
                    reached[i] = max(reached[i], float(scores[top[-1]]))
                start, count = start + count, 2 * count


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = MATCHES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; other columns are not read. Returns query_id, rank (from 1),
    vec_id and score (the inner product of the components in whole multiples of 1 / SCALE, rounded
    down); ties go to the smaller vec_id. A row without an id or vector, or whose vector holds a null or
    non-finite component, takes no part. A vector shorter than another is compared as if it ended in
    zeros. Rows with the query's own id are never its matches. A row repeated in ``vectors`` takes as
    many ranks as it has copies; of query rows that share an id, the one with the greatest vector asks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))
    columns = (F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"))
    rows = vectors.where(usable).select(*columns)
    drawn = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).collect()
    sample_ids, sample = np.array([r.id for r in drawn], np.int64), whole_vectors([r.vector for r in drawn])
    pivots = choose_pivots(sample)
    table = stored(rows.mapInArrow(functools.partial(_table_rows, pivots=pivots), TABLE_SCHEMA), "pivot-table")
    asked = stored(queries.where(usable).select(*columns).groupBy("id").agg(F.max("vector").alias("vector")), "pivot-queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = table.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        matcher = Queries([r.id for r in own], [r.vector for r in own], pivots, sample_ids, sample, k)
        sent = table.sparkSession.sparkContext.broadcast(matcher)
        found = found.union(stored(table.mapInArrow(functools.partial(_search, sent), MATCH_SCHEMA), "pivot-matches"))
        sent.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(sent, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return sent.value.search(batches)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The best matches within ``embeddings`` of every vector whose id is a multiple of QUERY_STEP."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return best_matches(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
