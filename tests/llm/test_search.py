"""Exact vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from cellarbook.llm import pivot_search

SCHEMA = "vec_id bigint, embedding array<double>, id string, vector string, score int"


def table(spark, rows):
    """Vectors with further columns of clashing names."""
    return spark.createDataFrame([(i, v, "i", "v", 1) for i, v in rows], SCHEMA)


def brute_force(rows, queries, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    asked = {}
    for i, v in usable:
        if i in queries:
            asked[i] = max(asked.get(i, v), v)
    found = set()
    for q, query in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def clustered(seed, count, width=12):
    """Made-up vectors around a few centres, so that bounds rule out some of them."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    return [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(count)]


def check(spark, rows, queries, k=10):
    vectors = table(spark, rows)
    got = pivot_search.best_matches(vectors, vectors.where(vectors.vec_id.isin(*queries)), k).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(rows, queries, k)


def test_matches_brute_force(spark, monkeypatch):
    # Small blocks, so that queries and vectors take several.
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    check(spark, clustered(1, 900), list(range(0, 900, 40)))


def test_odd_vectors(spark):
    odd = [(None, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, []), (6, [0.5]),
           (7, [0.5, 0.0, 0.25]), (8, [-0.0001, 0.3]), (9, [0.5]), (10, [-3e5, 4e5, 1e6]), (11, [0.5])]
    check(spark, odd, [i for i, _ in odd if i is not None], 4)


def test_scores_beyond_double_precision_are_exact(spark):
    rng = random.Random(2)
    check(spark, [(i, [rng.uniform(-1e5, 1e5) for _ in range(5)]) for i in range(60)], [0, 7, 33])


def test_a_distant_pivot_does_not_spoil_the_bounds(spark):
    check(spark, clustered(4, 300) + [(300, [1e6] * 12), (301, [-1e6, 1e6] * 6)], [0, 100, 200, 300], 3)


def test_few_and_no_vectors(spark):
    check(spark, [(0, []), (1, [])], [0])
    check(spark, [(0, [1.0]), (100, [2.0])], [0, 100])
    assert pivot_search.best_matches(table(spark, []), table(spark, [])).isEmpty()


def test_bounds_rule_out_distant_candidates(monkeypatch):
    rows = np.array([v for _, v in clustered(3, 4000)])
    whole, ids = pivot_search.whole_vectors(rows.tolist()), np.arange(4000)
    pivots = pivot_search.choose_pivots(whole[:200])
    queries = pivot_search.Queries([0, 100], [rows[0], rows[100]], pivots, ids[:200], whole[:200], 10)
    evaluated = []
    exact = pivot_search.inner_products
    monkeypatch.setattr(pivot_search, "inner_products", lambda some, query: evaluated.append(len(some)) or exact(some, query))
    queries._match(ids, whole, pivot_search.distances(whole, pivots).astype(np.float32), queries.reached.copy(), [(ids[:0], ids[:0])] * 2)
    assert 0 < sum(evaluated) < 4000
