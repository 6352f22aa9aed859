"""Scans for secrets: candidate strings judged by a random forest.

Candidates are of two kinds. One is any value that follows a word such as ``password`` or ``token``,
whatever its length and characters: quoted, or unquoted as in .env files, URLs and command lines. The
other is, anywhere else, a long unbroken string of letters, digits and the signs that keys are written
with, with at least one digit. Most are harmless: hashes of commits, identifiers, file names, numbers,
variables, plain words. A random forest removes those false positives. It looks at a candidate's
length, how often its characters change between lower case, upper case, digits and signs, how much of
it dictionary words cover, whether it only refers to a value kept elsewhere, the path it comes from,
and the words before it.

Keys that services issue in a format of their own, signed web tokens, private key blocks and passwords in
addresses need no word before them: mixed letters and digits without order speak for themselves, while
hashes and identifiers, written in hexadecimal digits or in words, do not.

The forest is trained on labelled findings, rows of (path, before, value, secret). A set of made-up
ones comes with the module, written by rule; pass reviewed findings of your own to replace it.

Findings carry the place and a digest of the secret, not the secret itself.

Defined results for unusual input: null and empty texts have no findings; a null path is an empty
one; rows that repeat a doc_id are each scanned; null ids are returned as null; an empty table gives
an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents

#: Long strings; "=" is part of one only as padding at its end, so that "name=" may stand before it.
CANDIDATE = re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}={0,2}(?![\w+/=-])", re.ASCII)
SECRET = r"(?:secret|token|passw|passphrase|pwd|api.?key|access.?key|private|credential|auth(?!or(?!i))|bearer)"
SECRET_WORDS = re.compile(SECRET, re.I)
#: The rest of a name that holds a secret word, and what parts it from its value.
NAMED = re.compile(SECRET + r"""[\w.-]*+(?:[ ]key)?\\?["'`\]]*+(?:[ \t]*+(?::=|=>|==?|:)[ \t]*+|[ \t]++)(?:(?:bearer|basic)[ \t]++)?""", re.I)
#: A value in quotes (closed, or cut off by the text's end), which may hold spaces, or one that ends at white space, a quote or the next "&name=".
VALUE = re.compile(
    r"""(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\n]))++)(?:(?P=quote)|\Z)"""
    r"""|\\?["'`]?(?P<plain>(?:(?![&;,][\w.-]+=|[.,;:!?)\]}]*(?:\\?["'`]|\s|\Z))\S)++[!?]*)"""
)
#: A line of a settings file up to its value, which then runs to the next white space.
SETTING = re.compile(r"[ \t]*(?:(?:export|set)[ \t]+)?[\w.-]+=")
SETTING_VALUE = re.compile(r"""(?P<plain>(?!\S*[&;][\w.-]+=)[^\s"'`]\S*)""")
#: Values made of parts, such as addresses, calls and lists; their parts are looked at one by one.
COMPOSITE = re.compile(r"""\w+://|[A-Za-z_][\w.]*[(\[]|[\[{(]+["'\[{]""")
#: A private key from its first to its last line, a password in an address, and the rest of a signed web token.
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----.*?-----END \1-----", re.S)
LOGIN = re.compile(r"://[^\s/:@]*:(?P<password>[^\s/@]+)@")
AFTER_LOGIN = re.compile(r"://[^\s/:@]*:$")
WEB_TOKEN = re.compile(r"eyJ[\w-]+\.eyJ[\w-]+(?:\.[\w-]*)?", re.ASCII)
#: Prefixes of keys as services issue them.
KEY_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_\w+|github_pat_\w+|glpat-[\w-]+|xox[a-z]-[\w-]+|AIza[\w-]+|[a-z]{2}_live_\w+|eyJ.*|-----BEGIN.*", re.S)
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-f]+|[0-9A-F]+|[0-9/:-]+")
#: Words that identifiers and file names are made of.
DICTIONARY = (
    "account admin backup build class client code config count data date default error event file final handler image "
    "index item label list local model name number object order page part path product project record release report "
    "result sample server session start state status table test text time user value version "
    "argument bool bytes change empty env expired false field forgot get input invalid key login missing none null "
    "optional param password request required reset response self set str string token true type undefined your"
).split()
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
HARMLESS_WORDS = re.compile(r"commit|sha|md5|checksum|uuid|digest|revision|order|isbn|invoice|version|build|count|max|limit", re.I)
#: Variables, placeholders and masks that stand for a value kept elsewhere.
REFERENCE = re.compile(r"\$\{?[A-Za-z_]\w*\}?|\$\{.*|\$\(.*|<.*|\{+.*|%\(?\w+.*|[*.xX-]+|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+")
TRIAL_PATHS = re.compile(r"test|example|sample|fixture|mock|docs?/", re.I)
BEFORE_CHARS = 32
THRESHOLD = 0.5
TREES, DEPTH = 30, 6

FINDING = "doc_id bigint, start bigint, stop bigint, secret_sha256 string, features array<double>"


def _kind(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def features(path: str, before: str, value: str) -> list[float]:
    """The numbers that the forest sees of one candidate."""
    kinds, counts = [_kind(c) for c in value], Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    covered = sum(len(word) for word in WORDS.findall(value.lower()))
    named = [match.end() for match in SECRET_WORDS.finditer(before)]
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(value) - 1, 1),
        entropy,
        kinds.count(2) / len(value),
        covered / len(value),
        float(bool(named or AFTER_LOGIN.search(before))),
        float(bool(HARMLESS_WORDS.search(before, named[-1] if named else 0))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(bool(TRIAL_PATHS.search(path))),
        kinds.count(3) / len(value),
        float(bool(REFERENCE.fullmatch(value))),
        float(bool(KEY_FORMAT.fullmatch(value))),
        float(bool(IDENTIFIER.fullmatch(value))),
        min(kinds.count(0), kinds.count(1)) / len(value),
    ]


def _named_values(text: str) -> Iterator[tuple[int, int, int]]:
    at = 0
    while name := NAMED.search(text, at):
        at = name.end()
        line = text.rfind("\n", max(name.start() - 200, 0), name.start()) + 1
        value = SETTING.fullmatch(text, line, at) and SETTING_VALUE.match(text, at) or VALUE.match(text, at)
        if value and not COMPOSITE.match(text, value.start(value.lastgroup)):
            start, stop = value.span(value.lastgroup)
            yield start, stop, min(name.start(), max(start - BEFORE_CHARS, 0))
            at = stop


def _long_strings(text: str) -> Iterator[tuple[int, int, int]]:
    end = 0
    for match in CANDIDATE.finditer(text):
        if match.start() >= end:
            # A signed web token is three such strings with dots between them.
            token = match[0].startswith("eyJ") and WEB_TOKEN.match(text, match.start()) or match
            end = token.end()
            yield match.start(), end, max(match.start() - BEFORE_CHARS, 0)


def proposed(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of every candidate, and where the words before it begin.

    Where candidates of different kinds overlap, the first kind below stands.
    """
    blocks = [(*m.span(), max(m.start() - BEFORE_CHARS, 0)) for m in PRIVATE_KEY.finditer(text)] if "PRIVATE KEY-----" in text else []
    logins = [(*m.span("password"), m.start()) for m in LOGIN.finditer(text)] if "://" in text else []
    taken: list[tuple[int, int, int]] = []
    for kind in (blocks, _named_values(text), logins, _long_strings(text)):
        free, following = [], 0
        for found in kind:
            while following < len(taken) and taken[following][1] <= found[0]:
                following += 1
            if following == len(taken) or found[1] <= taken[following][0]:
                free.append(found)
        taken = sorted(taken + free)
    yield from taken


def made_up_findings(count: int = 3000, seed: int = 0) -> list[tuple[str, str, str, int]]:
    """Labelled findings (path, before, value, secret), invented by rule; none is a real secret."""
    rng = random.Random(seed)
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    hexadecimal, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    small, joined = letters[26:52], [" = \"", "=", ": ", "='", ": \"", "\": \""]
    findings = []
    for _ in range(count):
        path = rng.choice(["src/app.py", "deploy/prod.env", "notes/a.txt", "src7", "web", "", "test/fixture.json", "docs/example.md"])
        lead = rng.choice(["the ", "", "a set of ", "see ", "| ", "VERSION=2\n", "?order=7&"])
        word = rng.choice(["token", "password", "secret", "api_key", "access_key", "auth", "private key", "pwd", "PASSWORD", "API_KEY"])
        chance = rng.random()
        if chance < 0.2:
            # Keys that stand alone, with and without a service's prefix.
            issued = rng.choice(["AKIA" + pick(letters[:26] + "0123456789", 16, 16), f"ghp_{pick(letters, 36, 36)}", f"xoxb-{pick('0123456789', 10, 12)}-{pick(letters, 24, 24)}",
                                 f"sk_live_{pick(letters, 24, 32)}", f"eyJ{pick(letters, 17, 33)}.eyJ{pick(letters, 30, 80)}.{pick(letters + '-_', 43, 43)}"])
            before = rng.choice(["", "see ", "use ", "| ", "with ", "\n", "curl -u ", "https://a.example/", "key ", "id = "])
            findings.append((path, lead + before, rng.choice([issued, pick(letters, 24, 64), pick(letters + "+/", 32, 64)]), 1))
            continue
        if chance < 0.25:
            findings.append((path, f"{lead}{rng.choice(['https', 'postgres', 'amqp'])}://{pick(small, 3, 8)}:", pick(letters + "!$%*_-", 6, 24), 1))
            continue
        if chance < 0.55:
            key = rng.choice([pick(hexadecimal, 16, 64), pick(letters, 16, 48), pick(letters + "+/", 20, 64)])
            chosen = pick(small, 3, 9) + rng.choice(["", pick("0123456789", 1, 4)]) + rng.choice(["", pick("!@#$%^&*.?", 1, 3)])
            phrase = " ".join(pick(small, 3, 8) for _ in range(4))
            mixed = pick(letters + "!@#$%^&*.?-_", 6, 24)
            value, ends = rng.choice([(key, [*joined, " "]), (key, [*joined, " "]), (mixed, joined), (chosen, joined), (phrase, [" = \"", "='"])])
            findings.append((path, lead + word + rng.choice(ends), value, 1))
            continue
        identifier = "_".join(rng.choices(DICTIONARY, k=rng.randint(2, 4))) + f"_{rng.randint(1, 9999)}"
        plain = rng.choice(["_", ".", ""]).join(rng.choices(DICTIONARY, k=rng.randint(1, 3)))
        reference = rng.choice(["${%s}", "$%s", "<%s>", "{{%s}}", "self.%s", "%%(%s)s"]) % rng.choice(DICTIONARY).upper()
        value, before = rng.choice(
            [
                (pick(hexadecimal, 40, 40), rng.choice(["commit ", "sha1: ", "revision ", "checksum = "])),
                (pick(hexadecimal, 32, 32), rng.choice(["md5 ", "digest: ", "uuid = "])),
                (pick(hexadecimal, 12, 64), rng.choice(["", "see ", "use ", "key ", "id = ", "https://a.example/"])),
                ("-".join(pick(hexadecimal, n, n) for n in (8, 4, 4, 4, 12)), rng.choice(["", "id = ", "see ", "request "])),
                ("/".join(rng.choices(DICTIONARY, k=3)) + f"/{word.title().replace(' ', '')}{rng.randint(1, 99)}", rng.choice(["", "in ", "see "])),
                ("".join(w.title() for w in rng.choices(DICTIONARY, k=rng.randint(2, 5))) + str(rng.randint(1, 9999)), rng.choice(["", "class ", "call "])),
                (identifier, rng.choice(["", "token = ", "file ", "name = ", "call "])),
                (pick("0123456789", 12, 20), rng.choice(["", "order ", "number ", "invoice: ", "isbn "])),
                (pick("x*0", 6, 20).replace("*", "x") + "0000000", rng.choice(["password=", "key = "])),
                (plain, word + rng.choice([*joined, " "])),
                (reference, word + rng.choice(joined)),
                (pick(small, 1, 12), word + " "),
                (pick("0123456789", 1, 6), rng.choice(["max_tokens=", "token_count = ", "token limit: "])),
                (rng.choice("*xX") * rng.randint(3, 12), word + rng.choice(joined)),
            ]
        )
        findings.append((path, lead + before, value, 0))
    return findings


def train(spark: SparkSession, findings: list[tuple[str, str, str, int]]) -> RandomForestClassificationModel:
    """A random forest fitted on labelled findings."""
    rows = [(features(path, before, value), float(secret)) for path, before, value, secret in findings]
    table = spark.createDataFrame(rows, "f array<double>, label double").coalesce(1)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1)
    return forest.fit(table.select(array_to_vector("f").alias("features"), "label"))


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Place, digest and features of every candidate in the whole texts."""
    fields = ["doc_id", "start", "stop", "secret_sha256", "features"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, source in zip(*(batch.column(c) for c in ("doc_id", "text", "path"))):
                body = text.as_py()
                for start, stop, lead in proposed(body):
                    value = body[start:stop]
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    found.append((doc_id.as_py(), start, stop, digest, features(source.as_py(), body[lead:start], value)))
            columns = list(zip(*found)) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    texts = documents.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(F.col(path), F.lit("")).alias("path"))
    return texts.where(F.col("text").isNotNull()).mapInArrow(find, FINDING)


def find_secrets(documents: DataFrame, forest: RandomForestClassificationModel, path: str = "source") -> DataFrame:
    """Secrets in the documents: ``doc_id``, ``start``, ``stop``, ``secret_sha256`` and ``score``."""
    rows = candidates(documents, path).withColumn("features", array_to_vector("features"))
    scored = forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= THRESHOLD).select("doc_id", "start", "stop", "secret_sha256", "score")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every secret found in ``documents``."""
    return find_secrets(read_documents(spark, base), train(spark, made_up_findings()))
