"""Personal data in texts: exact formats, and boosted trees over wider candidates.

E-mail addresses, IP addresses, card numbers and phone numbers in their exact formats always count
(the base spans). Beside them, generators of high recall propose wider spans, which may overlap:
anything with an at sign, grouped digits, digits with the punctuation of phone numbers. Gradient
boosted trees judge these by format and by the words before them. They are trained on labelled
candidates in forms that the exact patterns miss: addresses with letters outside ASCII, cards parted by
dots or with a mistyped digit, phone numbers without a country code; and on what looks like them: dates,
amounts, versions, order numbers. These come made up by rule with the module; pass reviewed ones of your
own to replace them. For each kind, the threshold is the lowest at which held-out candidates reach
``MIN_PRECISION``; without one, the kind adds nothing.

Everything is DataFrame operations and JVM-side learning. Spans are found within a text's own row
and no text is shuffled. Patterns are possessive, so that texts of any length and repetition are
matched without deep recursion.

Defined results for unusual input: a null text counts as an empty one, which has no spans; rows that
repeat a doc_id are each scanned; null ids are returned as null; an empty table gives an empty
result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import json
import random
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents
from cellarbook.session import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
#: Exact formats, with a cheap test that a text must pass to hold one.
BASE = {
    "email": (f"(?:\\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: Wider formats that propose candidates.
WIDE = {
    "email": (r"(?<![^\s,;<>()])[^\s@,;<>()]{1,64}+@[^\s@,;<>()]{2,255}+", "@"),
    "ip": (r"(?<![0-9])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}+", r"[0-9][.,:][0-9]"),
    "card": (r"(?<![0-9])[0-9]{4}(?:[\x20./-]?[0-9]{4}){2}(?:[\x20./-]?[0-9]{1,7})?+", r"[0-9]{4}[\x20./-]?[0-9]{4}"),
    "phone": (r"(?<![0-9+(])[+(]?[0-9][0-9\x20()./-]{7,20}[0-9]", r"[0-9][0-9\x20()./-]{7}"),
}
#: Tiles whose lengths are added up together.
BLOCK_PARTS = 64
CONTEXT_CHARS = 24
CONTEXT = r"(?i)(mail|phone|tel|call|mobile|fax|card|visa|account|pay|ip|host|server|address|contact)[^\n]*$"
#: Characters of text whose exact spans are kept together, to look up what a candidate overlaps.
NEAR_CHARS = 4096
MIN_PRECISION = 0.95
TREES, DEPTH = 6, 3

SPAN = "struct<start:int,kind:int,stop:int,found:string,before:string>"


def _settled(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with computed columns that later expressions read instead of computing them again."""
    one = F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    return rows.select(*(c for c in rows.columns if c not in columns), F.inline(one))


def _matches(pattern: str, gate: str) -> Column:
    """What each leftmost match and the text before it are, as (up to the end, match)."""
    tiled = F.lit(f"\\G(?s:.*?)({pattern})")
    parts = F.arrays_zip(
        F.regexp_extract_all("text", tiled, F.lit(0)).alias("tile"), F.regexp_extract_all("text", tiled, F.lit(1)).alias("found")
    )
    return F.when(F.col("text").rlike(gate), parts).otherwise(F.array().cast("array<struct<tile:string,found:string>>"))


def _block_starts(lengths: str) -> Column:
    """Where each run of BLOCK_PARTS tiles starts in the text."""
    count = F.size(lengths)
    blocks = F.when(count > 0, F.sequence(F.lit(0), F.expr(f"(size({lengths}) - 1) div {BLOCK_PARTS}"))).otherwise(F.array().cast("array<int>"))
    sums = F.transform(blocks, lambda block: F.aggregate(F.slice(lengths, block * BLOCK_PARTS + 1, BLOCK_PARTS), F.lit(0), lambda a, b: a + b))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    add = lambda state, size: F.struct((state["at"] + size).alias("at"), F.array_append(state["starts"], state["at"]).alias("starts"))
    return F.aggregate(sums, start, add, lambda state: state["starts"])


def _spans(kind: str, parts: str, lengths: str, starts: str) -> Column:
    """Matches with their places in the text, in code points; tiles cover the text without gaps.

    A tile ends where its run of tiles starts, plus the lengths within the run up to its own. That keeps
    the work for a text with many matches in proportion to them.
    """

    def span(part: Column, i: Column) -> Column:
        first = F.floor(i / BLOCK_PARTS).cast("int")
        stop = F.get(starts, first) + F.aggregate(F.slice(lengths, first * BLOCK_PARTS + 1, i % BLOCK_PARTS + 1), F.lit(0), lambda a, b: a + b)
        found = part["found"]
        before = F.right(F.left(part["tile"], F.length(part["tile"]) - F.length(found)), F.lit(CONTEXT_CHARS))
        return F.struct(
            (stop - F.length(found)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), found.alias("found"), before.alias("before")
        )

    return F.transform(parts, span).cast(f"array<{SPAN}>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(span: Column) -> Column:
    """The exact checks that a base match must pass."""
    digits = F.length(_digits(span["found"]))
    small_parts = span["found"].rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    checks = {
        "email": F.lit(True),
        "ip": small_parts,
        "card": digits.between(12, 19) & F.call_function("luhn_check", _digits(span["found"])),
        "phone": digits.between(9, 15),
    }
    return reduce(lambda rest, k: F.when(span["kind"] == KINDS.index(k), checks[k]).otherwise(rest), KINDS, F.lit(False))


def with_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``exact`` (the base spans) and ``wide`` (candidates, base spans among them)."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = {f"{name}_{kind}": _matches(*patterns[kind]) for name, patterns in (("base", BASE), ("wide", WIDE)) for kind in KINDS}
    texts = _settled(texts, **parts).drop("text")
    texts = _settled(texts, **{f"lengths_{name}": F.transform(name, lambda part: F.length(part["tile"])) for name in parts})
    texts = _settled(texts, **{f"starts_{name}": _block_starts(f"lengths_{name}") for name in parts})
    found = {name: _spans(name[5:], name, f"lengths_{name}", f"starts_{name}") for name in parts}
    spans = {side: F.concat(*(found[f"{side}_{kind}"] for kind in KINDS)) for side in ("base", "wide")}
    texts = _settled(texts, exact=F.filter(spans["base"], _valid), wide=spans["wide"])
    return texts.select("doc_id", "exact", "wide")


def _features(span: Column) -> list[Column]:
    found = span["found"]
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, "")).cast("double")
    return [
        span["kind"].cast("double"),
        F.length(found).cast("double"),
        count("[^0-9]"),
        count(r"[^\x20()/-]"),
        count("[^.]"),
        found.startswith("+").cast("double"),
        found.rlike(r"\.[A-Za-z]{2,}$").cast("double"),
        found.rlike(r"[^\x21-\x7E\x20]").cast("double"),
        span["before"].rlike(CONTEXT).cast("double"),
    ]


def _tree(node, features: list[Column]) -> Column:
    """A regression tree of the fitted model as an expression."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    below = features[split.featureIndex()] <= float(split.threshold())
    return F.when(below, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _margin(model: GBTClassificationModel, features: list[Column]) -> Column:
    trees = [_tree(tree._java_obj.rootNode(), features) * weight for tree, weight in zip(model.trees, model.treeWeights)]
    return reduce(lambda a, b: a + b, trees)


def made_up_candidates(count: int = 4000, seed: int = 0) -> list[tuple[int, str, str, int]]:
    """Labelled candidates (kind, found, before, personal), invented by rule; none is real."""
    rng = random.Random(seed)
    number = lambda low, high: "".join(rng.choices("0123456789", k=rng.randint(low, high)))
    name = lambda letters="abcdefghiklmnoprstu": "".join(rng.choices(letters, k=rng.randint(3, 9)))
    neutral = ["", "the ", "and ", "on ", "total ", "order ", "version ", "about ", "since ", "| ", "from page "]
    cards, phones = ["card ", "Visa: ", "pay with card no. ", "account "], ["phone ", "Tel. ", "call me at ", "mobile: ", "fax "]
    hosts, mails = ["host ", "server at ", "IP address ", "ip: "], [*neutral, "mail ", "contact: ", "write to "]
    rows = []
    for _ in range(count):
        kind, personal, sign = KINDS[rng.randrange(4)], rng.random() < 0.5, rng.choice(" ./-")
        if kind == "email":
            foreign = name("abcdeéèüöäñßøłç")
            found = rng.choice([f"{foreign}@{name()}.{rng.choice(['com', 'de', 'org'])}", f"{name()}.{name()}@{foreign}.{rng.choice(['fr', 'es', 'net'])}"])
            plain = rng.choice([f"{name()}@{name()}", f"{number(1, 3)}@{name()}", f"{foreign}@{name()}", f"{name()}@€{number(1, 2)}.{number(2, 2)}"])
            found, before = (found if personal else plain), rng.choice(mails)
        elif kind == "ip":
            found = rng.choice(".,:").join(number(1, 3) for _ in range(4))
            before = rng.choice(hosts if personal else neutral)
        elif kind == "card":
            found = sign.join(number(4, 4) for _ in range(4))
            before = rng.choice(cards if personal else neutral)
        else:
            area = rng.choice([f"({number(3, 4)}) ", f"{number(3, 4)}/", f"{number(3, 4)}-", f"{number(3, 3)} "])
            date = rng.choice([f"20{number(2, 2)}-{number(2, 2)}-{number(2, 2)}", f"{number(4, 4)}-{number(4, 4)}", f"{number(2, 2)}/{number(2, 2)}/{number(4, 4)}"])
            found = area + number(3, 4) + rng.choice(" -") + number(3, 4) if personal or rng.random() < 0.5 else date
            before = rng.choice(phones if personal else neutral)
        rows.append((KINDS.index(kind), found, before, int(personal)))
    return rows


def learn(spark: SparkSession, labelled: list[tuple[int, str, str, int]]) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees and each kind's threshold, from labelled candidates of both classes."""
    given = F.from_json(F.lit(json.dumps(labelled)), "array<array<string>>")
    columns = ("kind int", "found string", "before string", "personal int")
    rows = spark.range(1).select(F.explode(given).alias("row")).select(
        *[F.col("row")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(map(str.split, columns))]
    )
    span = F.struct("kind", "found", "before")
    rows = rows.select(F.array(*_features(span)).alias("f"), F.col("personal").cast("double").alias("label"), span.alias("span"))
    rows = stored(rows.withColumn("held_out", F.pmod(F.xxhash64("span"), F.lit(3)) == 0), "personal-data")
    booster = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model = booster.fit(rows.where(~F.col("held_out")).withColumn("features", array_to_vector("f")))
    judged = rows.where("held_out").select("label", "span.kind", _margin(model, _features(F.col("span"))).alias("margin"))
    levels = judged.select("kind", "label", "margin", F.explode(F.array(*(F.lit(x / 10) for x in range(0, 15)))).alias("level"))
    good = levels.where("margin >= level").groupBy("kind", "level").agg(F.avg("label").alias("precision"))
    best = good.where(F.col("precision") >= MIN_PRECISION).groupBy("kind").agg(F.min("level").alias("level")).collect()
    return model, {KINDS[row.kind]: row.level for row in best}


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["stop"])))
    ordered = F.transform(ordered, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["stop"].cast("string")))
    return F.array_join(ordered, ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the base spans of each
    kind; ``base``, their places as ``kind:start:end``; and ``spans``, with those the trees add.
    """
    found = stored(with_spans(documents), "personal-data")
    model, thresholds = learn(documents.sparkSession, made_up_candidates())

    def overlapping(start: Column, stop: Column):
        return lambda span: (span["start"] < stop) & (start < span["stop"])

    last = F.coalesce(F.array_max(F.transform("exact", lambda span: span["stop"])), F.lit(0))
    blocks = F.sequence(F.lit(0), F.floor(last / NEAR_CHARS).cast("int"))
    near = F.transform(blocks, lambda i: F.filter("exact", overlapping(i * NEAR_CHARS, (i + 1) * NEAR_CHARS)))
    found = _settled(found, near=near)

    def chosen(span: Column) -> Column:
        needed = reduce(lambda rest, k: F.when(span["kind"] == KINDS.index(k), thresholds[k]).otherwise(rest), thresholds, F.lit(float("inf")))
        # A candidate is shorter than a block, so its ends tell all blocks that it touches.
        ends = (span["start"], span["stop"] - 1)
        beside = [F.get("near", F.floor(end / NEAR_CHARS).cast("int")) for end in ends]
        inside = [F.coalesce(F.exists(spans, overlapping(span["start"], span["stop"])), F.lit(False)) for spans in beside]
        return ~inside[0] & ~inside[1] & (_margin(model, _features(span)) >= needed)

    added = F.filter("wide", chosen)
    counts = [F.size(_of_kind(number)).cast("bigint").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, _written(F.col("exact")).alias("base"), _written(F.concat("exact", added)).alias("spans"))


def _of_kind(number: int) -> Column:
    return F.filter("exact", lambda span: span["kind"] == number)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document of ``documents``, the base spans as a digest."""
    found = find_personal_data(read_documents(spark, base))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
