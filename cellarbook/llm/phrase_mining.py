"""Phrases of up to five words that occur far more often than their parts would by chance.

Texts are encoded once, in blocks of a few million words, as numbers of the block's own dictionary.
Words that are frequent over the whole corpus then get ranks by frequency within each block, and pairs
of neighbours are counted in tiles of rank by rank: full tiles in a dense table addressed by both ranks,
the thin rest as sorted coordinates. Counts of all blocks add up by pair. Frequent pairs are ranked in
turn and paired again: two neighbouring phrases of k words overlap in all but one, and so make one of
k + 1. A phrase is frequent only if both are, so no count is lost.

Blocks have a fixed size. A block's words, and later its pairs, are dealt by hash into parts, whose number
grows with the corpus, and travel as packed arrays: each part adds up its own and tells each block which of
them are frequent. A word or pair is in a block at most once, so no common one gathers in one task.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.llm.common import read_documents
from cellarbook.session import stored

#: Occurrences of a phrase in its language, at least.
MIN_COUNT = 100
MAX_WORDS = 5
#: Phrases returned for each language.
TOP_PHRASES = 2000
#: A phrase is dropped if a longer one that holds it has at least this percentage of its occurrences.
COVERED_PERCENT = 100
#: Words in a block, about.
BLOCK_WORDS = 2_000_000
#: Bytes of text for each part that adds up words.
PART_BYTES = 24_000_000
#: Bytes of text that are split at a time; cuts are made between pieces only.
SLICE_BYTES = 4_000_000
#: Ranks on each side of a tile.
TILE_SIDE = 1024
#: Pairs that make a tile worth a dense table.
DENSE_PAIRS = TILE_SIDE * TILE_SIDE // 16
#: An odd number near 2**64 divided by the golden ratio, which spreads ids over the parts.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A to Z, turns tabs into spaces and every character that ends a piece into a line feed.
LETTERS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9
)
WORD_SCHEMA = "block bigint, part bigint, langs array<string>, texts binary, counts binary, codes binary"
SUM_SCHEMA = "block bigint, marks binary, id bigint, lang string, text string, n bigint"
PAIR_SCHEMA = "block bigint, part bigint, start bigint, pairs binary, codes binary"
COUNT_SCHEMA = "block bigint, marks binary, id bigint, first bigint, second bigint, n bigint"


def _arrow(**kinds: pa.DataType) -> pa.Schema:
    return pa.schema(list(kinds.items()))


WHOLE, BYTES = pa.int64(), pa.binary()
WORDS = _arrow(block=WHOLE, part=WHOLE, langs=pa.list_(pa.string()), texts=BYTES, counts=BYTES, codes=BYTES)
SUMS = _arrow(block=WHOLE, marks=BYTES, id=WHOLE, lang=pa.string(), text=pa.string(), n=WHOLE)
PAIRS = _arrow(block=WHOLE, part=WHOLE, start=WHOLE, pairs=BYTES, codes=BYTES)
COUNTS = _arrow(block=WHOLE, marks=BYTES, id=WHOLE, first=WHOLE, second=WHOLE, n=WHOLE)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed: bytes of equal weight lie together, so high ones cost nothing."""
    planes = np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """The columns of :func:`pack`, one a row."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes = planes.reshape(columns, 8, len(planes) // columns // 8).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view(np.int64)[:, :, 0]


def _unpack_all(packed: pa.ChunkedArray, columns: int) -> np.ndarray:
    return np.concatenate([np.empty((columns, 0), np.int64), *[unpack(own, columns) for own in packed.to_pylist()]], axis=1)


def _table(schema: pa.Schema, **columns) -> pa.Table:
    """A table with ``schema`` whose other columns are null."""
    length = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema)


def _slices(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _word_rows(number: int, codes: np.ndarray, words: dict[str, dict[bytes, int]], parts: int) -> Iterator[pa.RecordBatch]:
    """A block's words by the part that adds them up, and its text in their numbers.

    Frequent words have low numbers, which compress well. The first two entries of each language in
    ``words`` are no words.
    """
    langs = list(words)
    texts = [text for own in words.values() for text in itertools.islice(own, 2, None)]
    known = np.fromiter((code for own in words.values() for code in itertools.islice(own.values(), 2, None)), np.int64, len(texts)) - 2
    lang = np.repeat(np.arange(len(langs)), [len(own) - 2 for own in words.values()])
    codes = np.maximum(codes - 2, -1)
    uses = np.bincount(codes[codes >= 0], minlength=len(texts))
    # One place more, which code -1 stands for.
    rank = np.full(len(texts) + 1, -1)
    rank[np.argsort(-uses, kind="stable")] = np.arange(len(texts))
    uses, items = uses[known], rank[known]
    part = np.fromiter(map(zlib.crc32, texts), np.int64, len(texts)) % parts
    order = np.lexsort((items, part))
    own, starts = np.unique(part[order], return_index=True)
    dealt = [taken for _, taken in zip(own, np.split(order, starts[1:]))]
    yield from _table(
        WORDS, block=np.full(len(own), number), part=own, langs=[langs] * len(own),
        texts=[zstandard.compress(b" ".join([texts[i] for i in taken.tolist()]), 1) for taken in dealt],
        counts=[pack(np.diff(items[taken], prepend=0), lang[taken], uses[taken]) for taken in dealt],
    ).to_batches()
    yield from _table(WORDS, block=[number], codes=[pack(rank[codes])]).to_batches()


def _encode(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of word numbers, -1 between pieces, each with the words that its numbers stand for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.count(TaskContext.get().partitionId() << 24)
        codes, words, total, numbers = [], {}, 0, itertools.count(2)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("body").to_pylist()):
                for part in _slices(text.translate(LETTERS)):
                    # Splitting leaves empty texts between spaces, which are number 0; number 1 ends a piece.
                    own = words.setdefault(lang, defaultdict(numbers.__next__, {b"": 0, b"\n": 1}))
                    pieces = part.replace(b"\n", b" \n ").split(b" ")
                    found = np.fromiter(map(own.__getitem__, pieces), np.int64, len(pieces))
                    codes.append(np.append(found[found > 0], 1))
                    total += len(codes[-1])
                    if total >= BLOCK_WORDS:
                        yield from _word_rows(next(blocks), np.concatenate(codes), words, parts)
                        codes, words, total, numbers = [], {}, 0, itertools.count(2)
        if codes:
            yield from _word_rows(next(blocks), np.concatenate(codes), words, parts)

    return encode


def count_pairs(first: np.ndarray, second: np.ndarray, ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct pairs of ranks; returns each place's number, and each pair's ranks and count."""
    numbers = np.empty(len(first), dtype=np.int64)
    across = -(-ranks // TILE_SIDE)
    tile = first // TILE_SIDE * across + second // TILE_SIDE
    full = np.flatnonzero(np.bincount(tile) >= DENSE_PAIRS)
    thin = np.ones(len(first), dtype=bool)
    firsts, seconds, counts, known = [], [], [], 0
    for own in full.tolist():
        places = np.flatnonzero(tile == own)
        thin[places] = False
        cells = first[places] % TILE_SIDE * TILE_SIDE + second[places] % TILE_SIDE
        table = np.bincount(cells, minlength=TILE_SIDE * TILE_SIDE)
        taken = np.flatnonzero(table)
        firsts.append(own // across * TILE_SIDE + taken // TILE_SIDE)
        seconds.append(own % across * TILE_SIDE + taken % TILE_SIDE)
        counts.append(table[taken])
        table[taken] = np.arange(known, known + len(taken))
        numbers[places] = table[cells]
        known += len(taken)
    pairs, places, table = np.unique(first[thin] * ranks + second[thin], return_inverse=True, return_counts=True)
    numbers[thin] = places + known
    return numbers, np.concatenate([*firsts, pairs // max(1, ranks)]), np.concatenate([*seconds, pairs % max(1, ranks)]), np.concatenate([*counts, table])


def _pair_up(parts: int, last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts the neighbours among a block's frequent items and puts their pairs in the items' place.

    A block's pairs are numbered by the part that adds them up over all blocks, so each part's are together.
    There they are in order of their first item, of which only the steps are passed on.
    """
    def pair_up(block: pa.Table, marks: pa.Table) -> pa.Table:
        codes, (items, ids) = unpack(block.column("codes")[0].as_py(), 1)[0], _unpack_all(marks.column("marks"), 2)
        uses = np.bincount(codes[codes >= 0], minlength=items.max(initial=-1) + 1)
        order = np.lexsort((ids, -uses[items]))
        items, ids = items[order], ids[order]
        # One place more, which code -1 stands for.
        rank = np.full(len(uses) + 1, -1)
        rank[items] = np.arange(len(items))
        ranked = rank[codes]
        places = np.flatnonzero((ranked[:-1] >= 0) & (ranked[1:] >= 0))
        if not len(places):
            return PAIRS.empty_table()
        numbers, first, second, counts = count_pairs(ranked[places], ranked[places + 1], len(items))
        by_id = np.argsort(np.argsort(ids))[first]
        first, second = ids[first], ids[second]
        mixed = (first.astype(np.uint64) * HASH_FACTOR + second.astype(np.uint64)) * HASH_FACTOR
        part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part * len(ids) + by_id, kind="stable")
        own, starts = np.unique(part[order], return_index=True)
        number = block.column("block")[0].as_py()
        packed = [pack(np.diff(first[taken], prepend=0), second[taken], counts[taken]) for taken in np.split(order, starts[1:])]
        counted = _table(PAIRS, block=np.full(len(own), number), part=own, start=starts, pairs=packed)
        if last:
            return counted
        renumbered = np.empty(len(order), dtype=np.int64)
        renumbered[order] = np.arange(len(order))
        pairs = np.full(len(ranked), -1)
        pairs[places] = renumbered[numbers]
        # One gap is enough to part two runs.
        pairs = pairs[(pairs >= 0) | (np.append(0, pairs[:-1]) >= 0)]
        return pa.concat_tables([counted, _table(PAIRS, block=[number], codes=[pack(pairs)])])

    return pair_up


def _find_frequent(part: int, place: np.ndarray, n: np.ndarray, min_count: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adds up ``n`` by place. Returns the frequent places, the sums of all, and the id of each, -1 if not frequent."""
    totals = np.zeros(place.max(initial=-1) + 1, dtype=np.int64)
    np.add.at(totals, place, n)
    frequent = np.flatnonzero(totals >= min_count)
    ids = np.full(len(totals), -1)
    ids[frequent] = ((part << 32) + np.arange(len(frequent))) * 8 + words
    return frequent, totals, ids


def _mark(schema: pa.Schema, blocks: list[int], items: list[np.ndarray], ids: np.ndarray) -> pa.Table:
    """Tells each block which of its ``items`` are frequent; ``ids`` are those of all blocks' items, one after the other."""
    marked, marks = [], []
    for block, own, known in zip(blocks, items, np.split(ids, np.cumsum([len(own) for own in items])[:-1])):
        frequent = np.flatnonzero(known >= 0)
        if len(frequent):
            marked.append(block)
            marks.append(pack(own[frequent], known[frequent]))
    return _table(schema, block=marked, marks=marks)


def _add_up_words(min_count: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Adds up one part's words over all blocks; returns the frequent ones, marks them, and sums up each language.

    The sums of languages have neither text nor block.
    """
    def add_up(key: tuple, part: pa.Table) -> pa.Table:
        numbers = defaultdict(itertools.count().__next__)
        items, langs, counts, texts = [], [], [], []
        for names, packed, words in zip(*(part.column(c).to_pylist() for c in ("langs", "counts", "texts"))):
            steps, lang, n = unpack(packed, 3)
            items.append(np.cumsum(steps))
            langs.append(np.array([numbers[name] for name in names])[lang])
            counts.append(n)
            texts += zstandard.decompress(words).split(b" ")
        lang, n = np.concatenate(langs), np.concatenate(counts)
        words = pa.array(texts, pa.binary()).dictionary_encode()
        pairs, place = np.unique(words.indices.to_numpy().astype(np.int64) * len(numbers) + lang, return_inverse=True)
        frequent, totals, ids = _find_frequent(key[0].as_py(), place, n, min_count, 1)
        names = pa.array(list(numbers), pa.string())
        found = _table(
            SUMS, id=ids[frequent], lang=names.take(pa.array(pairs[frequent] % len(numbers))),
            text=words.dictionary.take(pa.array(pairs[frequent] // len(numbers))).cast(pa.string()), n=totals[frequent],
        )
        sizes = np.zeros(len(numbers), dtype=np.int64)
        np.add.at(sizes, lang, n)
        return pa.concat_tables([found, _table(SUMS, lang=names, n=sizes), _mark(SUMS, part.column("block").to_pylist(), items, ids[place])])

    return add_up


def _add_up(min_count: int, words: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Adds up one part's pairs over all blocks; returns the frequent ones and marks them for each block."""
    def add_up(key: tuple, part: pa.Table) -> pa.Table:
        chunks = [unpack(packed, 3) for packed in part.column("pairs").to_pylist()]
        _, second, n = np.concatenate(chunks, axis=1)
        first = np.concatenate([np.cumsum(chunk[0]) for chunk in chunks])
        firsts, first = np.unique(first, return_inverse=True)
        seconds, second = np.unique(second, return_inverse=True)
        pairs, place = np.unique(first * len(seconds) + second, return_inverse=True)
        frequent, totals, ids = _find_frequent(key[0].as_py(), place, n, min_count, words)
        found = _table(
            COUNTS, id=ids[frequent], first=firsts[pairs[frequent] // len(seconds)], second=seconds[pairs[frequent] % len(seconds)], n=totals[frequent]
        )
        if last:
            return found
        items = [start + np.arange(chunk.shape[1]) for start, chunk in zip(part.column("start").to_pylist(), chunks)]
        return pa.concat_tables([found, _mark(COUNTS, part.column("block").to_pylist(), items, ids[place])])

    return add_up


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to MAX_WORDS words that occur ``min_count`` times in their language, and its size.

    The phrases have id, lang, text, n, words, and the ids ``first`` and ``second`` of the phrases
    without their last and first word (null for single words). The sizes are (lang, size) in words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    parts = (texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // PART_BYTES + 1
    blocks = stored(texts.mapInArrow(_encode(parts), WORD_SCHEMA), "phrase-blocks")
    found = blocks.where("part is not null").drop("codes")
    counted = stored(found.groupBy("part").applyInArrow(_add_up_words(min_count), SUM_SCHEMA), "phrase-words")
    sizes = counted.where("block is null and text is null").groupBy("lang").agg(F.sum("n").alias("size"))
    none = F.lit(None).cast("bigint")
    level = stored(counted.where("text is not null").select(
        "lang", "text", F.col("text").alias("last"), "n", none.alias("first"), none.alias("second"), "id", F.lit(1).alias("words"),
    ), "phrases")
    phrases = level
    marks = counted.where("block is not null").select("block", "marks")
    # As many parts as full blocks, so that a part has no more pairs to add up than a block has words.
    parts = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS + 1
    for words in range(2, MAX_WORDS + 1):
        last = words == MAX_WORDS
        codes = blocks.where("codes is not null").select("block", "codes")
        blocks = stored(codes.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(_pair_up(parts, last), PAIR_SCHEMA), "phrase-blocks")
        pairs = blocks.where("pairs is not null").select("part", "block", "start", "pairs")
        counted = stored(pairs.groupBy("part").applyInArrow(_add_up(min_count, words, last), COUNT_SCHEMA), "phrase-pairs")
        marks = counted.where("marks is not null").select("block", "marks")
        start = level.select(F.col("id").alias("first"), "lang", F.col("text").alias("start"))
        end = level.select(F.col("id").alias("second"), "last")
        named = counted.where("id is not null").drop("block", "marks").join(start, "first").join(end, "second")
        level = stored(named.select("lang", F.concat_ws(" ", "start", "last").alias("text"), "last", "n", "first", "second", "id", F.lit(words).alias("words")), "phrases")
        phrases = phrases.unionByName(level)
    return phrases.drop("last"), sizes


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    Words are runs of characters other than space and tab, with A to Z lower-cased; a phrase never
    crosses a line break or one of ``.,;:!?``. A null language counts as ``und``, a null text as empty,
    and repeated rows count each time. A phrase of 2 to MAX_WORDS words that occurs ``a`` times, in a
    language of ``n`` words, scores ``floor(1000 * a * n / (l * r))`` at the cut where that is lowest (the
    first of equals), where its two parts occur ``l`` and ``r`` times. Phrases that a longer one covers
    are left out. Returns lang, rank (from 1), phrase, a, l, r, n and score; an empty table gives no rows.
    """
    phrases, sizes = frequent_phrases(documents, min_count)
    # A longer phrase that covers this one contains a phrase one word longer that covers it as well.
    longer = phrases.where("words > 2").select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("longer"))
    longer = longer.groupBy("id").agg(F.max("longer").alias("longer"))
    free = phrases.where("words > 1").join(longer, "id", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("n"))
    )
    words = F.split("text", " ")
    cuts = free.select("lang", "text", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice(words, 1, F.col("cut")), " "), "right": F.array_join(F.slice(words, F.col("cut") + 1, MAX_WORDS), " "),
    })
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("text").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals hold these products exactly; the quotient fits 64 bits again.
    score = F.expr("(cast(1000 * a as decimal(20)) * cast(size as decimal(17))) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    scored = cuts.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "text", "a", "size").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "text")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), F.col("text").alias("phrase"), "a", "best.l", "best.r", F.col("size").alias("n"), "best.score"
    )


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The collocations of every language in the ``documents`` table."""
    return collocations(read_documents(spark, base))
