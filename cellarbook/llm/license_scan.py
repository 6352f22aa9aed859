"""Licence scans by a positional index of rare words, in DataFrame operations only.

The licences' notices are short templates. Their words are indexed by position: a posting says that
a licence's notice has this word at this place. Each notice is indexed by the rarer half of its words,
by inverse document frequency over the whole corpus, and all indexed words of a text are looked up.
Each rare word votes for every notice that holds it, shifted to where that notice would start in the
text; words of a real notice agree on the start, whatever surrounds them. Where enough rare words
agree, the licence is named if its mandatory key phrase stands at the expected place as well.

Beside these, fixed phrases are found exactly, word by word (see ``PHRASES``).

Words are runs of digits, letters a to z (after lower-casing A to Z) and characters beyond ASCII.
Everything happens within a text's own row, so no text is shuffled; only the document counts of the
notices' few words are.

Defined results for unusual input: a null text counts as an empty one, which has no words and no
labels; rows that repeat a doc_id are each scanned; null ids are returned as null; an empty table
gives an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents

#: Label of each phrase that is found exactly.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notice and mandatory key phrase of each licence that the index knows.
NOTICES = {
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "lgpl": ("licensed under the gnu lesser general public license", "lesser general public license"),
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "cc-by": ("licensed under cc by 4 0", "cc by 4 0"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "all-rights-reserved": ("all rights reserved", "all rights reserved"),
}
NOT_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Share of the inverse document frequency of a notice's rare words that must agree on a start.
MIN_AGREEMENT = 0.5


def _lowered() -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _notice_words() -> list[str]:
    return sorted({word for notice, _ in NOTICES.values() for word in notice.split()})


def _lit_words(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _all(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, columns)


def _settled(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with computed columns that later expressions read instead of computing them again.

    Generating one row from each keeps the optimizer from copying the expressions into lambdas,
    where they would run once per array element.
    """
    one = F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    kept = [c for c in rows.columns if c not in columns]
    return rows.select(*kept, F.inline(one))


def with_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``words``, all words of the whole text in order."""
    words = F.regexp_extract_all(_lowered(), F.lit(f"([^{NOT_WORD}]++)"), F.lit(1))
    return _settled(documents.select("doc_id", "text"), words=words).drop("text")


def document_frequencies(texts: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of texts, and of those that hold each word of the notices."""
    own = F.array_intersect("words", _lit_words(_notice_words()))
    counted = texts.select(F.explode(F.array_append(own, F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {row.word: row["count"] for row in counted}
    return counts.pop("", 0), counts


def _phrase_at(place: Column, phrase: str) -> Column:
    """Whether the phrase's words stand at ``place`` of ``words`` (from 0) and after it."""
    return _all([F.get("words", (place + i).cast("int")).eqNullSafe(word) for i, word in enumerate(phrase.split())])


def rare_postings(idf: dict[str, float]) -> dict[str, list[tuple[str, int]]]:
    """The index: for each word, the notices of whose rarest half it is part, and where it stands."""
    found = defaultdict(list)
    for label, (notice, _) in NOTICES.items():
        words = notice.split()
        rarest = sorted(set(words), key=lambda word: (-idf[word], word))
        for word in rarest[: (len(rarest) + 1) // 2]:
            found[word] += [(label, place) for place, other in enumerate(words) if other == word]
    return found


def with_hits(texts: DataFrame, index: dict[str, list[tuple[str, int]]]) -> DataFrame:
    """``texts`` with ``hits``: word and place of all index words and of the words that begin an
    exact phrase."""
    words = sorted({*index, *(phrase.split()[0] for phrase in PHRASES)})
    texts = _settled(texts, looked_up=F.array_intersect("words", _lit_words(words)))
    places = F.transform("words", lambda word, i: F.when(F.array_contains("looked_up", word), F.struct(word.alias("word"), i.alias("at"))))
    none = F.array().cast("array<struct<word:string,at:int>>")
    hits = F.when(F.size("looked_up") > 0, F.array_compact(places)).otherwise(none)
    return _settled(texts, hits=hits).drop("looked_up")


def _phrase_places(phrase: str) -> Column:
    """All places, from 0, where a phrase's words stand consecutively."""
    begun = F.filter("hits", lambda hit: (hit["word"] == phrase.split()[0]) & _phrase_at(hit["at"], phrase))
    return F.transform(begun, lambda hit: hit["at"])


def _notice_score(label: str, idf: dict[str, float], index: dict[str, list[tuple[str, int]]]) -> Column:
    """The notice's label and best agreement: of all starts that its rare words vote for and where
    its key phrase stands in place, the largest share of their weight."""
    notice, key = (part.split() for part in NOTICES[label])
    offset = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
    votes = {(word, place) for word, places in index.items() for own, place in places if own == label}
    total = sum(idf[word] for word, _ in votes)

    def starts_by(word: str, place: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["at"] - place)

    def agreement(start: Column) -> Column:
        agreed = [F.when(F.get("words", start + place) == word, idf[word] / total).otherwise(0.0) for word, place in sorted(votes)]
        return reduce(lambda a, b: a + b, agreed)

    starts = F.array_distinct(F.concat(*(starts_by(*vote) for vote in sorted(votes))))
    verified = F.filter(starts, lambda start: (start >= 0) & _phrase_at(start + offset, " ".join(key)))
    score = F.coalesce(F.array_max(F.transform(verified, agreement)), F.lit(0.0))
    return F.struct(F.lit(label).alias("label"), score.alias("score"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences of every document.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the number of places of all exact phrases, with
    the smallest and largest as ``first_word`` and ``last_word``; ``base_labels``, their labels;
    ``labels``, those and the notices'; and ``score``, 1 for an exact phrase, else the best notice's
    agreement.
    """
    texts = with_words(documents)
    total, counts = document_frequencies(texts)
    idf = {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 1e-6 for word in _notice_words()}
    index = rare_postings(idf)
    found = with_hits(texts, index)
    notices = F.filter(F.array(*(_notice_score(label, idf, index) for label in NOTICES)), lambda n: n["score"] >= MIN_AGREEMENT)
    none = F.array().cast("array<struct<label:string,score:double>>")
    base = F.array(*(F.struct(F.lit(label).alias("label"), _phrase_places(phrase).alias("places")) for phrase, label in PHRASES.items()))
    found = _settled(
        found.withColumn("n_words", F.size("words").cast("bigint")),
        notices=F.when(F.size("hits") > 0, notices).otherwise(none),
        base=F.filter(base, lambda b: F.size(b["places"]) > 0),
    )
    found = found.select("doc_id", "n_words", "notices", "base")
    places, labels = F.flatten(F.transform("base", lambda b: b["places"])), F.transform("base", lambda b: b["label"])
    every = F.array_union(labels, F.transform("notices", lambda n: n["label"]))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.least(best, F.lit(1.0))).alias("score"),
    )


def licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences of every document of ``documents``."""
    return scan_licenses(read_documents(spark, base))
