"""How the sources of each language differ in their use of terms.

Each task turns every character that no term holds into white space, so that splitting a text gives its
terms, and counts them over many documents before it passes them on. A document is counted by one task
only, so the documents that hold a term add up like its occurrences, and no document is carried along.

Shares of terms are compared in tiles, each holding some of a language's terms for all its sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents
from cellarbook.session import stored

#: A term is one or more characters that are ASCII letters or outside ASCII. On UTF-8, this lower-cases
#: A to Z and turns all other ASCII characters into spaces.
TERM_BYTES = bytes(x if x > 127 else ord(chr(x).lower()) if chr(x).isalpha() else 32 for x in range(256))
#: Documents of a language that a term has to occur in.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Shares are whole parts of this.
SHARE_UNITS = 1_000_000_000
#: Added to every count, so that absent terms have a share.
SMOOTHING = 2
#: Terms by source that a task holds before it passes its counts on.
TERMS_HELD = 500_000
#: Terms times sources in one tile, about.
TILE_CELLS = 500_000

COUNT_SCHEMA = "lang string, source string, term string, n bigint, documents bigint"
TILE_SCHEMA = "part string, lang string, source string, item string, value bigint"


def _term_rows(lang: str, source: str, uses: Counter, holders: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(uses), pa.string()),
        "source": pa.array([source] * len(uses), pa.string()),
        "term": pa.array(list(uses), pa.binary()).cast(pa.string()),
        "n": pa.array(uses.values(), pa.int64()),
        "documents": pa.array(map(holders.__getitem__, uses), pa.int64()),
    })


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term in each source, and the documents that hold it."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "body"))):
            terms = text.translate(TERM_BYTES).split()
            uses, holders = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(uses)
            uses.update(terms)
            holders.update(set(terms))
            held += len(uses)
            if held > TERMS_HELD:
                yield from (_term_rows(*group, *counts) for group, counts in groups.items())
                groups, held = {}, 0
    yield from (_term_rows(*group, *counts) for group, counts in groups.items())


def term_uses(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n) of the terms that at least MIN_DOCUMENTS documents of their language hold.

    ``texts`` are (lang, source, body), without nulls. Counts are dealt out by language and term, which
    serves both sums.
    """
    counts = texts.mapInArrow(_count_terms, COUNT_SCHEMA).repartition("lang", "term")
    uses = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    holders = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return uses.withColumn("documents", holders).where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "source", "term", "n")


def shares(counts: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """1 + floor(SHARE_UNITS * (count + SMOOTHING) / divisor), by long division, so no product outgrows 64 bits."""
    rest, whole = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // divisors
        rest = rest % divisors
    return whole + 1


def divergence(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (own - other) ** 2 // (own + other)


def _compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """Sums of divergences between sources over a tile's terms, and each source's foremost terms in it."""
    groups, cells = tile.filter(tile.column("term").is_null()), tile.filter(tile.column("term").is_valid())
    names = groups.column("source").to_pylist()
    place = {name: i for i, name in enumerate(names)}
    terms = cells.column("term").unique().sort()
    counts = np.zeros((len(names), len(terms)), dtype=np.int64)
    rows = np.array([place[s] for s in cells.column("source").to_pylist()], dtype=np.int64)
    counts[rows, pc.index_in(cells.column("term"), terms).to_numpy()] = cells.column("n").to_numpy()
    share = shares(counts, groups.column("divisor").to_numpy()[:, None])
    language = share[place[None]]
    found = []
    for i, source in enumerate(names):
        if source is None:
            continue
        later = [j for j in range(i + 1, len(names)) if names[j] is not None]
        for j, value in zip(later, divergence(share[i], share[later]).sum(axis=1).tolist()):
            found += [("pair", source, names[j], value), ("pair", names[j], source, value)]
        marked = np.flatnonzero((counts[i] > 0) & (share[i] > language))
        values = divergence(share[i, marked], language[marked])
        # Terms are in ascending order, which a stable sort keeps among equal values.
        for k in np.argsort(-values, kind="stable")[:TOP_TERMS].tolist():
            found.append(("term", source, terms[marked[k]].as_py(), int(values[k])))
    part, source, item, value = zip(*found) if found else ((), (), (), ())
    lang = [key[0].as_py()] * len(found)
    columns = [pa.array(x, pa.string()) for x in (part, lang, source, item)] + [pa.array(value, pa.int64())]
    return pa.Table.from_arrays(columns, ["part", "lang", "source", "item", "value"])


def compare_sources(documents: DataFrame) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source.

    A null text, language or source counts as an empty one; every row is a document, repeated rows too.
    Terms are runs of ASCII letters (lower-cased) and characters outside ASCII. Returns lang, source,
    part, item, value and rank (from 1, highest value first, then by item):

    - part ``pair``: every other source of the language, with the divergence of its term shares from
      those of ``source``, summed over all terms that at least MIN_DOCUMENTS documents of the language hold;
    - part ``term``: the TOP_TERMS terms that ``source`` uses more than its language does.

    A language without such terms has pairs of value 0. An empty table gives no rows.
    """
    groups = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    texts = documents.select(*groups, F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    uses = stored(term_uses(texts), "term-uses")
    # The language as a whole stands beside its sources, with a null for its name.
    kept = uses.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    uses = uses.unionByName(kept.withColumn("source", F.lit(None).cast("string")))

    names = documents.select(*groups).distinct()
    names = names.unionByName(names.select("lang", F.lit(None).cast("string").alias("source")).distinct())
    totals = uses.groupBy("lang", F.col("source").alias("own")).agg(F.sum("n").alias("total"))
    known = names.join(totals.withColumnRenamed("lang", "of"), (F.col("lang") == F.col("of")) & F.col("source").eqNullSafe(F.col("own")), "left")
    sizes = names.groupBy("lang").agg(F.count(F.lit(1)).alias("names")).join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    sizes = sizes.fillna(0).withColumn("tiles", F.greatest(F.lit(1), F.ceil(F.col("names") * F.col("terms") / TILE_CELLS)))
    divisor = F.coalesce("total", F.lit(0)) + SMOOTHING * F.greatest("terms", F.lit(1))
    heads = known.join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n"), divisor.alias("divisor"),
    )
    cells = uses.join(sizes.select("lang", "tiles"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "tiles").alias("tile"), "source", "term", "n", F.lit(0).cast("bigint").alias("divisor")
    )
    compared = stored(heads.unionByName(cells).groupBy("lang", "tile").applyInArrow(_compare_tile, TILE_SCHEMA), "term-tiles")
    pairs = compared.where("part = 'pair'").groupBy("part", "lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = compared.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """The comparison of all sources of the ``documents`` table."""
    return compare_sources(read_documents(spark, base))
