"""Catalog entity resolution: clusters of catalog entries that are the same product.

Entries (distinct (id, code) pairs) are linked when they share a non-null code or a non-null id,
and clusters are the connected components of those links. Components are found over a graph whose
vertices are the ids and codes themselves: every
entry is an edge between its id vertex and its code vertex. Rounds merge neighbouring
vertices until no link is left; every round is stored in the shared folder, so lineage stays short
and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.session import stored
from cellarbook.tables_sql import with_tables


def _vertex(kind: str, value: str) -> F.Column:
    # Codes sort before ids ("c" < "i"), so a component's least label is a code when it has one.
    return F.when(F.col(value).isNotNull(), F.concat(F.lit(kind), F.col(value).cast("string")))


def connected_labels(edges: DataFrame) -> DataFrame:
    """Least vertex of each vertex's component, as ``(v, label)``, for an undirected edge list ``(a, b)``.

    Each round merges every vertex into its first neighbour in a hashed order where that comes
    before it, follows one more step of those merges, renames the edges accordingly and drops those
    that became loops. The order is as good as random, so a round leaves a fraction of the vertices
    however long their chains are, and the loop ends when no edge is left.
    """
    edges = stored(edges.select("a", "b"), "components")
    labels = edges.select(F.col("a").alias("v")).union(edges.select("b")).distinct().select("v", F.col("v").alias("root"))
    edges, rounds = edges.where(F.col("a") != F.col("b")), []
    while not edges.isEmpty():
        first = F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("v")))
        merged = edges.union(edges.select("b", "a")).groupBy("a").agg(first.alias("first"))
        merged = merged.where(F.col("first") < F.struct(F.xxhash64("a"), "a"))
        merged = stored(merged.select(F.col("a").alias("old"), F.col("first.v").alias("into")), "components")
        rounds.append(_renamed(merged.withColumnRenamed("into", "next"), merged, "next").withColumnRenamed("next", "into"))
        edges = _renamed(_renamed(edges, rounds[-1], "a"), rounds[-1], "b").where(F.col("a") != F.col("b"))
        edges = stored(edges.distinct(), "components")
    for merged in rounds:
        labels = _renamed(labels, merged, "root")
    least = labels.groupBy("root").agg(F.min("v").alias("label"))
    return labels.join(least, "root").select("v", "label")


def _renamed(df: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    joined = df.join(merged.withColumnRenamed("old", column), column, "left")
    return joined.select(*(F.coalesce("into", c).alias(c) if c == column else c for c in df.columns))


def catalog_entity_resolution(spark: SparkSession, flat_skus: DataFrame) -> DataFrame:
    """One row per distinct (id, code) entry with its cluster's least code and cluster size."""
    nodes = flat_skus.select("id", "code").where(F.col("id").isNotNull() | F.col("code").isNotNull()).distinct()
    with_vertices = nodes.select("id", "code", _vertex("c", "code").alias("cv"), _vertex("i", "id").alias("iv"))
    # An entry with both parts links its two vertices; one with a single part is its own vertex.
    edges = with_vertices.select(F.coalesce("cv", "iv").alias("a"), F.coalesce("iv", "cv").alias("b"))
    labels = connected_labels(edges)
    # Both vertices of an entry share a component, so the label of its first vertex is its label.
    entries = with_vertices.select("id", "code", F.coalesce("cv", "iv").alias("v")).join(labels, "v")
    entries = entries.select("id", "code", "label")
    clusters = entries.groupBy("label").agg(
        F.min("code").alias("cluster_code"), F.count(F.lit(1)).alias("cluster_size")
    )
    return entries.join(clusters, "label").select("id", "code", "cluster_code", "cluster_size")


# DuckDB statement of the clusters: reachability over id and code vertices by a recursive query,
# a brute-force form that suits a catalog-sized graph.
CATALOG_ENTITY_RESOLUTION_SQL = with_tables(
    recursive=True,
    extra="""
entries AS (
  SELECT DISTINCT id, code,
         CASE WHEN code IS NOT NULL THEN 'c' || code END AS cv,
         CASE WHEN id IS NOT NULL THEN 'i' || CAST(id AS VARCHAR) END AS iv
  FROM flat_skus WHERE id IS NOT NULL OR code IS NOT NULL
),
links AS (
  SELECT coalesce(cv, iv) AS a, coalesce(iv, cv) AS b FROM entries
  UNION SELECT coalesce(iv, cv), coalesce(cv, iv) FROM entries
),
reach(v, r) AS (
  SELECT a, a FROM links
  UNION SELECT l.b, reach.r FROM reach JOIN links l ON reach.v = l.a
),
labels AS (SELECT v, min(r) AS label FROM reach GROUP BY v)""",
    select="""
SELECT id, code, min(code) OVER (PARTITION BY label) AS cluster_code, count(*) OVER (PARTITION BY label) AS cluster_size
FROM entries JOIN labels ON coalesce(cv, iv) = labels.v""",
)
