"""Statistics over whole corpora against plain versions that read one text after the other."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cellarbook.llm import common, phrase_mining, source_divergence
from tests.llm.conftest import SCHEMA


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(spark, rows):
    """Documents from (text, lang, source), with further columns of clashing names."""
    return spark.createDataFrame([(i, *row, "w", "b", "i", "c") for i, row in enumerate(rows)], SCHEMA)


def plain_divergence(rows):
    rows = [tuple(x or "" for x in row) for row in rows]
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    result = set()
    for lang in {row[1] for row in rows}:
        kept = sorted(t for t, d in holders[lang].items() if d >= 10)
        sources = sorted({row[2] for row in rows if row[1] == lang})

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum((uses[lang, s] for s in sources), Counter()))
        shares = {s: share(uses[lang, s]) for s in sources}
        for s, p in shares.items():
            def value(q, terms):
                return sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms)

            pairs = sorted((-value(q, kept), other) for other, q in shares.items() if other != s)
            marks = sorted((-value(whole, [t]), t) for t in kept if uses[lang, s][t] and p[t] > whole[t])[:10]
            result |= {(lang, s, part, item, -v, rank) for part, found in (("pair", pairs), ("term", marks)) for rank, (v, item) in enumerate(found, 1)}
    return result


def texts_with_sources(seed, count=400):
    rng = random.Random(seed)
    words = ["le", "Vin", "rouge,", "(vin)", "vin;blanc", "été", "x1y1x", "a-a", " b", "42", "𝒳", "fût."] + [f"r{i}q" for i in "abcdefghijkl"]
    weights = [9] * 12 + [0.4] * 12
    return [(rng.choice(" \t\n").join(rng.choices(words, weights, k=rng.randint(0, 12))), rng.choice(["fr", "de", None]), rng.choice(["web", "books", "Ä", None]))
            for _ in range(count)] + [(None, "fr", "empty"), ("", "xx", "one"), ("rare words", "xx", "two"), ("z" * 50_000, "fr", "web")]


def test_source_divergence_matches_a_plain_version(spark, monkeypatch):
    rows = texts_with_sources(1)
    got = source_divergence.compare_sources(corpus(spark, rows)).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_divergence(rows)
    # The same in many tiles, with every join shuffled.
    monkeypatch.setattr(source_divergence, "TILE_CELLS", 20)
    monkeypatch.setattr(common, "SENT_BYTES", 0)
    assert {tuple(r) for r in source_divergence.compare_sources(corpus(spark, rows)).collect()} == plain_divergence(rows)


def test_terms_spread_over_rare_chunks_are_counted_by_document(spark):
    # "vin" is in ten documents, in a different chunk each; "eau" in nine, twice in some.
    rows = [(f"vin{i} {'eau' if i else 'pain'}.{i} eau{i}" if i else "vin0", "fr", "ab"[i % 2]) for i in range(10)]
    got = source_divergence.compare_sources(corpus(spark, rows)).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows) and {r.item for r in got if r.part == "term"} <= {"vin"}


def test_numbers_and_marks_around_a_term_add_no_rows():
    texts = [f"Vin{i} (vin);{i}".encode() for i in range(50)] + [b"12 34"]
    batch = pa.record_batch({"lang": ["fr"] * 51, "source": ["web"] * 51, "body": texts})
    counts = pa.Table.from_batches(source_divergence._count_terms(iter([batch, batch]))).to_pylist()
    assert counts == [{"lang": "fr", "source": "web", "term": "vin", "n": 200, "documents": 100}]


def test_shares_stay_exact_for_huge_counts():
    counts, divisor = np.array([[0, 7, 123_456_789_012_345, 3 * 10**15]]), np.array([[5 * 10**15 + 3]])
    assert source_divergence.shares(counts, divisor).tolist() == [[1 + 10**9 * (c + 2) // (5 * 10**15 + 3) for c in counts[0].tolist()]]


def test_no_documents(spark):
    assert source_divergence.compare_sources(corpus(spark, [])).isEmpty()


def plain_collocations(rows, least, top):
    size, counts = Counter(), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = set()
    for (lang, words), a in candidates.items():
        parts = {words[i : i + k] for k in range(2, len(words)) for i in range(len(words) - k + 1)}
        covered |= {(lang, part) for part in parts if a >= candidates[lang, part]}
    found = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * size[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words), l, r))
    return {(lang, rank, phrase, -a, l, r, size[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)}


def texts_with_phrases(seed, count=500):
    rng = random.Random(seed)
    phrases = ["New York", "de la Côte d'Or", "a  b\tc d e f", "the\x0bend", "is", "of", "x.", "very very very", "so\nwhat", "\x00 odd", "𝒳 y"]
    return [(" ".join(rng.choices(phrases, k=rng.randint(0, 15))) + rng.choice("!? "), rng.choice(["en", "fr", None]), None) for _ in range(count)] + [
        (None, "en", None), ("", "de", None), ("only once here", "de", None), ("go " * 30_000, "en", None), ("w" * 50_000, None, None)]


def test_collocations_match_a_plain_version(spark, monkeypatch):
    rows = texts_with_phrases(2)
    want = plain_collocations(rows, 20, 30)
    got = phrase_mining.collocations(corpus(spark, rows), 20, 30).collect()
    assert len(got) == len(want) > 30 and {tuple(r) for r in got} == want
    # The same in many small blocks and slices, with every join shuffled.
    monkeypatch.setattr(common, "SENT_BYTES", 0)
    small = corpus(spark, rows).repartition(20)
    assert {tuple(r) for r in phrase_mining.collocations(small, 20, 30).collect()} == want


def test_words_are_marked_by_block_and_part(spark, monkeypatch):
    # Each part tells a block of its frequent words in one row, however many there are.
    monkeypatch.setattr(phrase_mining, "PART_BYTES", 4000)
    texts = [" ".join(f"w{i}" for i in range(300)) + " w1"] * 10
    table = pa.table({"lang": ["en", "fr"] * 5, "body": [text.encode() for text in texts]})
    parts = sum(map(len, texts)) // phrase_mining.PART_BYTES + 1
    frame = spark.createDataFrame(table.to_pandas(), "lang string, body binary").coalesce(1)
    words = frame.mapInArrow(phrase_mining._encode(parts), phrase_mining.WORD_SCHEMA).where("part is not null")
    counted = words.groupBy("part").applyInArrow(phrase_mining._add_up_words(5), phrase_mining.SUM_SCHEMA).collect()
    assert 1 < sum(row.marks is not None for row in counted) <= parts
    want = {(lang, f"w{i}", 10 if i == 1 else 5) for lang in ("en", "fr") for i in range(300)}
    assert {(row.lang, row.text, row.n) for row in counted if row.text} == want
    assert sum(row.n for row in counted if row.n and not row.text) == 3010


def test_pairs_in_full_and_thin_tiles():
    rng = np.random.default_rng(4)
    ranks = 3000
    first, second = (np.minimum(rng.geometric(0.002, 300_000), ranks) - 1 for _ in range(2))
    numbers, a, b, counts = phrase_mining.count_pairs(first, second, ranks)
    assert (a[numbers] == first).all() and (b[numbers] == second).all()
    assert Counter(zip(a.tolist(), b.tolist())).most_common(1)[0][1] == 1
    assert (np.bincount(numbers) == counts).all()


def test_no_texts_to_mine(spark):
    assert phrase_mining.collocations(corpus(spark, [])).isEmpty()
    assert phrase_mining.collocations(corpus(spark, [(None, None, None), ("rare", "en", None)])).isEmpty()
