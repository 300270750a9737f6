"""Web archives as bundles of WARC records in seekable Zstandard files.

Records are grouped into frames that decompress on their own.  A table of the
frames' sizes closes the file (in a frame that plain decompressors skip), so a
reader finds any record by its frame and its offset there without unpacking
the rest.  Pages whose content was archived before are stored as short
``revisit`` records that refer to the first copy.

Spark writes the bundles as rows of a binary column, which gives safe retries
and works on any file system; each value is a complete ``.warc.zst`` file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.operators.materialize import materialize, write_shared

ship_by_value(__name__)

# Bytes of records per frame and per bundle, before compression.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 8 << 20
# Payloads below this size are always stored in full.
REVISIT_BYTES = 100
# Characters that an address may hold as they are, besides letters, digits and ``_.-~``; a percent sign starts an encoded one.
ADDRESS_CHARACTERS = "%:/?#[]@!$&'()*+,;="
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
BUNDLES = "bundle binary, record_index array<struct<page_id: bigint, frame: int, offset: int, size: int>>"
RECORDS = "page_id bigint, record_type string, url string, payload_bytes bigint, payload_digest string, refers_to bigint"


def record_id(page_id: int | None, digest: str) -> str:
    """Name of the record of a page with this content; contents that share a ``page_id`` have names of their own."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the headers of the page but not its content."""
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = headers.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=ADDRESS_CHARACTERS))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_id(refers_to, digest)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and plain size of every frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return (struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC))


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from the table at the end."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    places, start = [], 0
    for compressed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        places.append((start, compressed))
        start += compressed
    return places


def read_frame(bundle: bytes, frame: int) -> bytes:
    """Plain bytes of one frame."""
    start, size = frame_places(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + size])


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record in a frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        yield headers, frame[end + 4:end + 4 + size]
        at = end + 8 + size


class BundleWriter:
    """Collects records into frames and frames into one bundle."""

    def __init__(self):
        self.frames, self.sizes, self.index, self.open, self.open_bytes, self.bytes = [], [], [], [], 0, 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append({"page_id": page_id, "frame": len(self.frames), "offset": self.open_bytes, "size": len(record)})
        self.open.append(record)
        self.open_bytes += len(record)
        self.bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(b"".join(self.open))
        self.frames.append(frame)
        self.sizes.append((len(frame), self.open_bytes))
        self.open, self.open_bytes = [], 0

    def finish(self) -> dict:
        if self.open:
            self._close_frame()
        return {"bundle": b"".join(self.frames) + seek_table(self.sizes), "record_index": self.index}


def write_bundles(pages: DataFrame, captured: datetime) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html``; returns a stored table of bundles and their record indexes.

    ``captured``, which needs a time zone, is the date of all records.  Addresses
    are percent-encoded where they hold other characters than an address may.

    Of pages with equal content of at least 100 bytes, the one with the
    smallest ``page_id`` is stored and the others refer to it.  A null or
    empty page is a record with an empty payload.  Pages without an id are
    stored in full and never referred to.  A ``page_id`` may come with several
    contents; a revisit means the one that has its digest.
    """
    date = captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    pages = (pages.select("page_id", "url", payload.alias("payload"))
             .withColumn("digest", F.unhex(F.sha2("payload", 256))))
    digests = materialize(pages.where((F.length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
                          .select("page_id", "digest"))
    firsts = materialize(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    revisits = materialize(digests.join(firsts, "digest").where("page_id <> refers_to")
                           .select("page_id", "digest", "refers_to").distinct())

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bundle", pa.binary()), ("record_index", pa.list_(pa.struct(
            [("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()), ("size", pa.int32())])))])
        writer = BundleWriter()
        for batch in batches:
            for page_id, url, content, digest, refers_to in zip(*batch.columns):
                page_id = page_id.as_py()
                writer.add(page_id, record_bytes(page_id, url.as_py(), content.as_py(), digest.as_py().hex(),
                                                 refers_to.as_py(), date))
                if writer.bytes >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pylist([writer.finish()], schema)
                    writer = BundleWriter()
        if writer.bytes:
            yield pa.RecordBatch.from_pylist([writer.finish()], schema)

    return write_shared(pages.join(revisits, ["page_id", "digest"], "left")
                        .select("page_id", "url", "payload", "digest", "refers_to")
                        .mapInArrow(bundles, BUNDLES))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles, found through their record indexes and checked against its digest."""
    page = lambda name: int(name.split(":")[2]) if name and name.split(":")[2] else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for bundle, index in zip(*batch.columns):
                bundle, rows = bundle.as_py(), []
                for frame, entries in groupby(index.as_py(), lambda entry: entry["frame"]):
                    plain = read_frame(bundle, frame)
                    for entry in entries:
                        (headers, body), = parse_records(plain[entry["offset"]:entry["offset"] + entry["size"]])
                        http, _, payload = body.partition(b"\r\n\r\n")
                        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
                        rows.append({"page_id": page(headers["WARC-Record-ID"]), "record_type": kind,
                                     "url": headers.get("WARC-Target-URI"),
                                     "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                                     "payload_digest": digest, "refers_to": page(headers.get("WARC-Refers-To"))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return bundles.select("bundle", "record_index").mapInArrow(records, RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as captured now, then list the records found in the archive."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_bundles(write_bundles(pages, datetime.now(timezone.utc))).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                     "refers_to", "url")
