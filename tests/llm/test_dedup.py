"""Exact and near deduplication against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from cellarbook.llm import exact_dedup, simhash_dedup
from tests.llm.conftest import prose, table


def equal_groups(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].add((doc_id, len(text or "")))
    expected = set()
    for plain, members in groups.items():
        keep = max(members, key=lambda m: (m[1], m[0] is not None, -(m[0] or 0)))[0]
        digest = hashlib.sha256(plain.encode()).hexdigest()
        expected |= {(doc_id, keep, len(members), doc_id == keep, digest) for doc_id, _ in members}
    return expected


def test_exact_groups_match_brute_force(spark, odd_rows):
    got = exact_dedup.equal_texts(table(spark, odd_rows)).collect()
    assert len(got) == len(set(odd_rows)) and {tuple(r) for r in got} == equal_groups(odd_rows)


def test_colliding_fingerprints_are_told_apart(spark):
    # At base 1 a fingerprint is the sum of the bytes, so anagrams collide until another base joins.
    rows = [(1, "abc"), (2, "cba"), (3, "a b c"), (4, "bca")]
    got = exact_dedup.equal_texts(table(spark, rows), bases=(1,)).collect()
    assert {tuple(r) for r in got} == equal_groups(rows)


def test_hashes_of_parts_compose():
    text = prose(1, 3000).encode()
    base, prime = exact_dedup.BASES[0], exact_dedup.PRIMES[0]
    whole, first, second = exact_dedup.polynomial_hashes([text, text[:5000], text[5000:]], base, prime).tolist()
    assert whole == exact_dedup.join_hashes(first, second, len(text) - 5000, base, prime)
    assert whole == sum(b * pow(base, len(text) - 1 - i, prime) for i, b in enumerate(text)) % prime


def test_dropping_copies_keeps_columns_and_one_row_each(spark, odd_rows):
    documents = table(spark, odd_rows)
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    ids = sorted(r.doc_id for r in left.collect() if r.doc_id is not None)
    assert ids == [1, 3, 6, 7, 8, 9, 10, 11, 12]
    assert {r.content for r in left.collect()} == {"c"}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_groups_match_brute_force(spark, odd_rows):
    near = [(100 + i, prose(50, 900) + f" extra{i}") for i in range(12)]
    rows = odd_rows + near
    got = simhash_dedup.near_duplicate_groups(table(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(d), f"{p:016x}") for d, p in prints)
    component = {r.fingerprint: r.component_id for r in got}
    reach = {p: {p} for _, p in prints}
    for _ in prints:
        for p in reach:
            reach[p] |= {q for r in list(reach[p]) for q in reach if (r ^ q).bit_count() <= 2}
    for p, others in reach.items():
        assert component[f"{p:016x}"] == min((d for d, q in prints if q in others and d is not None), default=None)


def test_tree_loses_no_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = centres[:1500] ^ (np.uint64(1) << rng.integers(0, 63, 1500, dtype=np.uint64))
    prints = np.unique(np.concatenate([centres, near]))
    nodes = simhash_dedup.build_tree(prints[::3], 8, 2)
    links = {frozenset(map(int, link)) for _, rows in simhash_dedup.route(nodes, prints, 2) for link in simhash_dedup.close_links(prints[rows], 2)}
    assert all(frozenset((int(a), int(b))) in links for a, b in zip(centres, near))
    assert all((a ^ b).bit_count() <= 2 for a, b in links)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_dedup.equal_texts(empty).isEmpty() and simhash_dedup.near_duplicate_groups(empty).isEmpty()
    assert simhash_dedup.drop_near_duplicates(empty).columns == empty.columns


def test_texts_that_share_an_id_stay(spark):
    rows = [(1, "é one"), (3, "é\none"), (3, "two"), (4, "three"), (4, "four"), (4, "four")]
    left = exact_dedup.drop_exact_duplicates(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, "é one"), (3, "two"), (4, "four"), (4, "three")]
