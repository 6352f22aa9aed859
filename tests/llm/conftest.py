"""Small documents that the tests of the text operators build, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "do", "ki", "lu", "me", "ra", "so", "ti", "vu", "ne"]
#: Column names that operators might use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, words string, bits string, id string, content string"


def prose(seed: int, words: int = 60) -> str:
    """Made-up words that depend on the seed only."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def table(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang), with further columns of clashing names."""
    return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else None, None, "w", "b", "i", "c") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, ties, copies and repeated rows."""
    long = prose(5, 40_000)
    return [
        (1, prose(1)), (2, prose(1).replace(" ", "\n")), (3, prose(2)), (3, prose(2)), (4, None), (5, ""), (6, " \t"),
        (7, long), (8, long + "x"), (None, prose(3)), (None, None), (9, "é ü ñ"), (10, "one"), (11, "7" * 30_000), (12, " " * 5000 + "end"),
    ]
