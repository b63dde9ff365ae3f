"""Web archives (WARC) compressed record by record with a dictionary of their own.

An archive begins with a skippable Zstandard frame that holds a dictionary, built
from the archive's first records. Each record follows as a frame of its own,
compressed with that dictionary, so that one record can be read without the others.
Pages with equal content are stored once: the others become revisit records.

Spark writes the archives, so they can lie in any store that it reaches, and
those of lost tasks are written again. Its text writer puts a separator behind each row;
here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import map_batches, quoted, saved, slices, small

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 2 << 20
DICTIONARY_FRAME, LEVEL = 0x184D2A5D, 6
EMPTY_FRAME = "P*M\x18\0\0\0\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:x-page:"
PRINTABLE = "".join(map(chr, range(33, 127)))


def record(page: str | None, url: str | None, payload: bytes, sha1: str, original: str | None, date: str) -> bytes:
    """A page as a WARC record: a response, or a revisit of the page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE}{quote(page or '')}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or 'about:blank', safe=PRINTABLE)}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if original is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{quote(original)}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the samples share; None if they are too few or too short to tell."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def archives(records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Packs records into archives that end once they hold ``archive_bytes``."""
    while True:
        first, size = [], 0
        while size < SAMPLE_BYTES and (item := next(records, None)) is not None:
            first.append(item)
            size += len(item)
        if not first:
            return
        shared, out = dictionary(first), bytearray()
        if shared is not None:
            out += struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared.as_bytes()
        compressor = zstandard.ZstdCompressor(LEVEL, dict_data=shared, write_checksum=True)
        for item in first:
            out += compressor.compress(item)
        while len(out) < archive_bytes and (item := next(records, None)) is not None:
            out += compressor.compress(item)
        yield bytes(out)


def read_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive: named fields, then the block."""
    if not content:
        return
    magic, size = struct.unpack_from("<II", content)
    shared = zstandard.ZstdCompressionDict(content[8:8 + size]) if magic == DICTIONARY_FRAME else None
    frames = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True)
    with io.BufferedReader(frames, 1 << 20) as stream:
        while stream.readline():
            lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
            fields = dict(line.split(": ", 1) for line in lines)
            yield fields, stream.read(int(fields["Content-Length"]))
            stream.read(4)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: datetime | None = None) -> None:
    """Writes every page as a record into archives in the new ``folder``.

    Of pages with equal content of at least ``revisit_from`` bytes, the one with the
    greatest id is the response (each row of that id), the others revisit it;
    shorter ones are all responses. A null page is empty. One without an id
    revisits others but is never revisited.
    """
    payload = F.coalesce(F.col(quoted(html)).cast("binary"), F.lit(b"").cast("binary"))
    rows = pages.select(payload.alias("payload"), F.col(quoted(page_id)).alias("id"), F.col(quoted(url)).alias("url"),
                        F.sha1(payload).alias("sha1"))
    # Only contents that several pages share are looked up, so a page's text moves only if those are very many.
    shared = saved(rows.where(F.octet_length("payload") >= revisit_from).groupBy(F.col("sha1").alias("of"))
                   .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 AND original IS NOT NULL"),
                   "shared-pages")
    original = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    linked = rows.join(small(shared), F.col("sha1") == F.col("of"), "left").select(
        "payload", F.col("id").cast("string").alias("id"), F.col("url").cast("string").alias("url"), "sha1",
        original.cast("string").alias("original"))
    written = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, url, payload, sha1, original, written) for batch in batches for part in slices(batch, "payload")
                   for payload, page, url, sha1, original in zip(*(c.to_pylist() for c in part.columns)))
        for archive in archives(records, archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])

    made = map_batches(linked, run, "archive binary").select(F.col("archive").cast("string"))
    made.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archives in ``folder``.

    Columns: ``page_id`` (as text; null if the page had none), ``payload_bytes`` and ``payload_digest`` of the full
    content, ``record_type``, ``refers_to`` (the page that a revisit record refers to) and ``intact``: whether
    a response's content has the digest that its record names.
    """
    schema = ("page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
              "intact boolean")

    def page(identifier: str | None) -> str | None:
        return unquote(identifier[len(PAGE) + 1:-1]) or None if identifier else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        head, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        intact = kind == "revisit" or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
        return (page(fields["WARC-Record-ID"]), int(head.rpartition(b" ")[2]), digest, kind,
                page(fields.get("WARC-Refers-To")), intact)

    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [row(*found) for found in read_archive(content.as_py())]
                if not rows:
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[f"c{i}" for i in range(len(kinds))])

    return map_batches(spark.read.format("binaryFile").load(folder).select("content"), run, schema)
