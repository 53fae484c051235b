"""Web pages as WARC files, compressed record by record with a shared Zstandard dictionary.

A dictionary learned from a sample of the records stands in a skippable frame at the head of every file, so
each file can be read on its own; every record is a frame of its own. Pages with the payload of an earlier
one become ``revisit`` records without a body.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that WARC readers look for a dictionary in
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame: what Spark's text writer puts after each record, and decoders pass over.
BETWEEN = "P*M\x18\0\0\0\0"
LEVEL = 9
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1500
SAMPLE_RECORD_BYTES = 1 << 15
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 1 << 23
ARCHIVED = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
            "payload_bytes long, payload binary")


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, n_bytes: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One record: headers, the HTTP header with the payload's length, and the payload, which revisits leave out."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block += (payload or b"") if refers_to is None else b""
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _records(batch: pa.RecordBatch, date: str) -> Iterator[bytes]:
    for page_id, url, payload, n_bytes, sha1, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
        digest = base64.b32encode(bytes.fromhex(sha1)).decode()
        yield warc_record(page_id, url, payload, n_bytes, digest, refers_to, date)


def learn_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records have in common; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record for each row of ``pages (page_id, url, html)`` as WARC files below the new ``folder``.

    A null html is an empty payload. Among equal payloads of at least ``min_revisit_bytes`` the smallest page_id
    is archived as ``response``, also where rows repeat it, and the others revisit it. Rows without a page_id are
    responses that nothing refers to. The dictionary is learned from about ``SAMPLE_RECORDS`` records of up to
    ``SAMPLE_RECORD_BYTES`` each, picked by a hash of the page_id; too few records go without one. Files are as
    large as the partitions of ``pages``; no page gives no file.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", body.alias("payload"), F.octet_length(body).alias("n_bytes"))

    payloads = rows.where(F.col("n_bytes") >= min_revisit_bytes).groupBy(F.sha2("payload", 256).alias("same"))
    repeated = payloads.agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = F.when((F.col("n_bytes") >= min_revisit_bytes) & (F.col("page_id") > F.col("first")), F.col("first"))
    linked = (rows.withColumn("same", F.sha2("payload", 256)).join(stored(repeated.select("same", "first"), "repeated_payloads"), "same", "left")
              .withColumn("refers_to", revisits)
              .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                      F.col("n_bytes").cast("long"), F.sha1("payload").alias("sha1"), "refers_to"))

    position = F.xxhash64("page_id") / F.lit(2.0**64) + 0.5
    sample = (rows.where((position < SAMPLE_RECORDS / max(rows.count(), 1)) & (F.col("n_bytes") <= SAMPLE_RECORD_BYTES))
              .select("page_id", "url", "payload", F.col("n_bytes").cast("long"), F.sha1("payload").alias("sha1"),
                      F.lit(None).cast("long").alias("refers_to")).limit(2 * SAMPLE_RECORDS).toArrow())
    dictionary = learn_dictionary([record for batch in sample.to_batches() for record in _records(batch, date)])
    shared = spark.sparkContext.broadcast(dictionary.as_bytes() if dictionary else b"")

    def compress(batches):
        started, known = False, zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=True)
        for batch in batches:
            frames = [compressor.compress(record) for record in _records(batch, date)]
            if frames and known and not started:
                packed = zstandard.ZstdCompressor(level=19).compress(shared.value)
                frames.insert(0, struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
            started = started or bool(frames)
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    (linked.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", BETWEEN).option("maxRecordsPerFile", 0).text(folder))


def _dictionary(content: pa.Buffer) -> zstandard.ZstdCompressionDict | None:
    """The dictionary at the head of a file, stored plainly or compressed."""
    if len(content) < 8:
        return None
    magic, size = struct.unpack("<II", content[:8])
    if magic != DICTIONARY_FRAME:
        return None
    packed = content[8:8 + size].to_pybytes()
    return zstandard.ZstdCompressionDict(
        zstandard.ZstdDecompressor().decompress(packed) if packed.startswith(ZSTD_FRAME) else packed)


def _headers(stream: io.BufferedReader, first: str) -> dict[str, str] | None:
    """The header fields up to an empty line, by lower-case name; None at the end of the stream."""
    line = stream.readline()
    if not line:
        return None
    if not line.startswith(first.encode()):
        raise ValueError(f"{first} expected, found {line[:40]!r}")
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_warc(content: pa.Buffer) -> Iterator[tuple]:
    """The records of one file, as rows of ``read_warc``, decompressed as they are read."""
    decoder = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
    stream = io.BufferedReader(decoder.stream_reader(pa.BufferReader(content), read_across_frames=True), 1 << 17)
    while (head := _headers(stream, "WARC/")) is not None:
        block = io.BytesIO(stream.read(int(head["content-length"])))
        stream.read(4)  # the empty lines that end a record
        http, revisit = _headers(block, "HTTP/"), head["warc-type"] == "revisit"
        payload, digest = None if revisit else block.read(), head["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['warc-record-id']} differs from its digest")
        yield (_page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
               _page(head.get("warc-refers-to")), digest, int(http["content-length"]) if revisit else len(payload), payload)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload)`` of all records in ``folder``.

    Length and digest are those of the full payload, for revisits too, whose own payload is null. A payload that
    differs from its digest is an error. ``payloads=False`` leaves the payload column null.
    """
    ship_package(spark)
    names = [field.split()[0] for field in ARCHIVED.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def rows(batches):
        held, size = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in parse_warc(content.as_buffer()):
                held.append(record if payloads else (*record[:-1], None))
                size += 200 + len(held[-1][-1] or b"")
                if size > BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        if held:
            yield batch_of(held)

    def batch_of(records):
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*records), types)], names)

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return files.load(folder).select("content").mapInArrow(rows, ARCHIVED)
