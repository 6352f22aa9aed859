"""WARC archives as seekable Zstandard bundles.

Pages are written as WARC records. Records are gathered in frames that can be decompressed on their
own, and a bundle, one file, ends with a seek table that gives every frame's compressed and
decompressed size. An index maps each record's identifier to its bundle, its frame and its place
within the decompressed frame, so one record is read by decompressing one frame. Any Zstandard tool
reads a bundle as a plain WARC file, because the seek table is a frame that decoders skip.

Of records with equal payloads of at least ``min_bytes`` bytes, the one with the largest page_id is
written as a response and the others as revisits that refer to it and carry no payload.

Bundles go to a folder that all executors share, through the file system that the folder's URI
names. Every attempt of a task writes files of its own names, and only those that a successful
attempt reports enter the index, so a task that runs again leaves no doubt about what counts.

Defined results for unusual input:

- a null html is an empty payload; a null url is written as an empty target;
- a null page_id is written as a response of its own, refers to nothing and is never referred to;
- rows that repeat a page_id with equal payloads are all written alike;
- an empty table gives no bundle and an empty index; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.session import run_dir, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
WRITTEN_AT = "2000-01-01T00:00:00Z"

INDEX = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
READ = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit states the digest and size of the payload that it leaves out."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": WRITTEN_AT,
        # Line ends would end the header field.
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {
            "WARC-Refers-To": record_id(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "X-Payload-Length": str(len(payload)),
        }
        payload = b""
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields and block of the record that starts at ``at``, and where the next one starts."""
    head_end = data.index(b"\r\n\r\n", at)
    lines = data[at:head_end].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at byte {at}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = head_end + 4
    stop = start + int(fields["Content-Length"])
    return fields, data[start:stop], stop + 4


class BundleWriter:
    """Writes records to one bundle; ``places`` lists each record's frame, offset and length."""

    def __init__(self, stream):
        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=3)
        self.frame, self.sizes, self.places, self.written = bytearray(), [], [], 0

    def add(self, record: bytes) -> None:
        self.places.append((len(self.sizes), len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.compressor.compress(bytes(self.frame))
        self.stream.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table = entries + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.size()
        stream.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the bundle has no seek table")
        stream.seek(end - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", stream.read(8 * count)))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        packed, size = self.sizes[number]
        self.stream.seek(self.starts[number])
        return zstandard.ZstdDecompressor().decompress(self.stream.read(packed), max_output_size=size)


def _opened(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``body`` and ``refers_to``, the page whose response has the same payload.

    Only digests are grouped and joined, so a payload that a third of all pages share is no burden.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", body.alias("body"))
    digests = stored(rows.select("page_id", F.sha1("body").alias("digest"), F.length("body").alias("size")), "warc")
    large = digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    shared = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    shared = shared.where("least < refers_to").drop("least")
    revisits = large.join(shared, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    on = (rows["page_id"] == revisits["page_id"]) & (F.sha1(rows["body"]) == revisits["digest"])
    return rows.join(revisits, on, "left").select(rows["page_id"], "url", "body", "refers_to")


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write every page to bundles in ``folder``; returns the index, a row per record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _opened(folder)
        files.create_dir(base, recursive=True)
        writer, ids = None, []

        def closed() -> pa.RecordBatch:
            writer.close()
            frames, offsets, lengths = zip(*writer.places)
            columns = [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array(frames, pa.int32())]
            columns += [pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["page_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for page_id, url, body, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "body", "refers_to"))):
                if writer is None:
                    name, ids = f"{uuid.uuid4().hex}.warc.zst", []
                    writer = BundleWriter(files.open_output_stream(f"{base}/{name}", compression=None))
                writer.add(to_record(page_id.as_py(), url.as_py(), body.as_py(), refers_to.as_py()))
                ids.append(page_id.as_py())
                if writer.written >= BUNDLE_BYTES:
                    yield closed()
                    writer = None
        if writer is not None:
            yield closed()

    return stored(with_revisits(pages, min_bytes).mapInArrow(write, INDEX), "warc")


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from the bundles in ``folder``, frame by frame.

    ``payload`` is what the record itself holds: null for a revisit. Pass part of an index to read
    single records. Frames are dealt out over tasks; each is decompressed once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _opened(folder)
        name, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, reader = row["bundle"], BundleReader(files.open_input_file(f"{base}/{row['bundle']}"))
                data = reader.frame(row["frame"])
                yield pa.RecordBatch.from_pylist([_row(*parse_record(data, at)[:2]) for at in row["offsets"]], schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.mapInArrow(read, READ)


def _page_of(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _row(fields: dict[str, str], payload: bytes) -> dict:
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest != payload_digest(payload):
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")), "payload_digest": digest,
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload), "payload": None if revisit else payload,
    }


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``pages`` to bundles in the shared folder, read them back and describe each record."""
    folder = run_dir(spark, "warc-bundles")
    index = write_bundles(spark.read.parquet(f"{base}/pages.parquet"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_bundles(index, folder).select(columns)
