"""Exact round trips of token encoding and of WARC bundles."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from cellarbook.llm import byte_bpe, warc_bundles
from tests.llm.conftest import prose, table


def test_encoding_equals_one_call_and_decodes_to_the_text(spark, odd_rows):
    ranks = byte_bpe.read_ranks()
    coder = byte_bpe.ByteBpe(ranks)
    rows = odd_rows + [(20, ("word  two\n\n three 's " * 9000) + "\n" * 900)]
    encoded = byte_bpe.encode_documents(table(spark, rows), ranks)
    for r in encoded.collect():
        texts = [t or "" for d, t in rows if d == r.doc_id]
        assert list(r.ids) in [coder.by_pattern.encode_ordinary(t) for t in texts]
    decoded = byte_bpe.decode_documents(encoded, ranks).collect()
    assert sorted(bytes(r.body) for r in decoded) == sorted((t or "").encode() for _, t in rows)


def test_very_long_white_space_and_words():
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    for text in (" " * 400_000 + "x", "a" * 300_000, "x" + "\n" * 5000 + " y", prose(1, 90_000)):
        assert coder.decode(coder.encode(text)) == text.encode()
    assert coder.encode("a" + " " * 5000 + "b") == coder.by_pattern.encode_ordinary("a" + " " * 5000 + "b")


def test_bundles_round_trip(spark, tmp_path):
    rows = [(i, f"http://a/{i}", f"<p>{i % 7}é</p>" * 50) for i in range(40)] + [(50, None, None), (51, "u\r\nX: y", ""), (None, "n", "<p>n</p>")]
    pages = spark.createDataFrame(rows + [(3, "again", "<p>3é</p>" * 50)], "page_id bigint, url string, html string")
    index = warc_bundles.write_bundles(pages, str(tmp_path / "bundles"))
    got = warc_bundles.read_bundles(index, str(tmp_path / "bundles")).collect()
    assert len(got) == len(rows) + 1
    last = {}
    for page_id, _, html in rows:
        if page_id is not None:
            last[html or ""] = max(page_id, last.get(html or "", -1))
    bodies = {page_id: html or "" for page_id, _, html in rows}
    for r in got:
        body = bodies[r.page_id]
        refers = last.get(body) if r.page_id is not None and last.get(body) != r.page_id else None
        digest = base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(body.encode()), digest, refers)
        assert r.record_type == ("response" if refers is None else "revisit")
        assert r.payload is None if refers is not None else bytes(r.payload) == body.encode()
    # One record is read by its place alone, and any decoder reads a bundle from start to end.
    one = index.where("page_id = 39")
    assert warc_bundles.read_bundles(one, str(tmp_path / "bundles")).first().page_id == 39
    for name in {r.bundle for r in index.collect()}:
        raw = (tmp_path / "bundles" / name).read_bytes()
        assert zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_empty_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc_bundles.read_bundles(warc_bundles.write_bundles(pages, str(tmp_path)), str(tmp_path)).isEmpty()
