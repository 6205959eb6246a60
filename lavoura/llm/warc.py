"""Web archives: write pages as WARC records and read archives back, whole or in segments.

Payloads travel as HTTP responses with chunked transfer framing. A block above the segment
size is cut into a first record and continuation records, which name the first one and their
number; the last gives the total length. Reading puts the segments together again, checks
that length and takes the chunk framing off. Pages with a payload that an earlier page
already has are written as revisit records without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lavoura.llm.words import read
from lavoura.session import scratch_folder

SEGMENT_BYTES = 256 * 1024
CHUNK_BYTES = 16 * 1024
RECORDS_PER_FILE = 10_000
MIN_REVISIT_BYTES = 0
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, origin_id string, "
    "segment_number int, total_length long, declared_digest string, block binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _cuts(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about size bytes that don't split a UTF-8 character; archives are written as text."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def _record(fields: dict[str, object], block: bytes) -> bytes:
    fields |= {"Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(page_id: int, url: str | None, payload: bytes, first_id: int | None, written_at: str,
                 segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The WARC records of one page: a revisit of first_id if given, else its response."""
    name = f"urn:page:{page_id}"
    common = {
        "WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": written_at,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if first_id is not None:
        yield _record(common | {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                                "WARC-Refers-To": f"<urn:page:{first_id}>"}, head)
        return
    framed = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in _cuts(payload, chunk_bytes)]
    block = head + b"".join(framed) + b"0\r\n\r\n"
    parts = list(_cuts(block, segment_bytes))
    if len(parts) == 1:
        yield _record(common, block)
        return
    yield _record(common | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": written_at,
            "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archives(pages: DataFrame, folder: str, written_at: str = "2024-01-01T00:00:00Z",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages (page_id, url, html) into a new folder of gzip-compressed WARC files.

    Of pages with equal payloads of at least min_revisit_bytes, the one with the smallest
    page_id holds the payload and the others refer to it. A null html is an empty payload.
    Only repeated digests take part in the join that finds the first page.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies")
    )
    rows = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("first_id"))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                made = [record for page in batch.slice(start, 200).to_pylist() for record in page_records(
                    page["page_id"], page["url"], page["payload"], page["first_id"], written_at, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()).cast(pa.string())], ["value"])

    (rows.mapInArrow(records, "value string").write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_archive(content: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive, compressed as a whole, record by record or not at all."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {fields.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        plain = lambda name: fields[name].strip("<>") if name in fields else None
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "record_id": plain("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": plain("warc-target-uri"), "refers_to": plain("warc-refers-to"),
            "origin_id": plain("warc-segment-origin-id"), "segment_number": number("warc-segment-number"),
            "total_length": number("warc-segment-total-length"),
            "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, "block": block,
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's archives. A broken archive raises an error; none is skipped."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (field.split() for field in RECORD_FIELDS.split(", "))])
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return files.mapInArrow(records, RECORD_FIELDS)


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP message, with chunked transfer framing taken off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < end + 4 + size:
            raise ValueError("the last chunk is cut off")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


@F.arrow_udf(T.StructType([T.StructField("payload", T.BinaryType()), T.StructField("payload_digest", T.StringType())]))
def decoded(blocks: pa.Array) -> pa.Array:
    """Payload and SHA-1 of HTTP blocks; null for null."""
    rows = []
    for block in blocks:
        payload = None if block.as_py() is None else http_payload(block.as_py())
        rows.append({"payload": payload, "payload_digest": None if payload is None else payload_digest(payload)})
    return pa.array(rows, pa.struct([("payload", pa.binary()), ("payload_digest", pa.string())]))


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for a segmented record: its first segment's fields and the whole block, null if incomplete."""
    parts = parts.sort_values("segment_number").drop_duplicates("segment_number")
    block, first = b"".join(parts["block"]), parts.iloc[:1].copy()
    whole = (list(parts["segment_number"]) == list(range(1, len(parts) + 1))
             and parts["total_length"].iloc[-1] == len(block))
    first["block"] = [block if whole else None]
    return first


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit record with its decoded payload.

    Continuation records are grouped by the record they belong to and ordered by number; a
    segment stored twice counts once. complete is false, and the payload null, where a
    segment is missing or the lengths don't add up. Revisits have no payload of their own.
    """
    records = read_records(spark, folder)
    whole = records.where(F.col("segment_number").isNull())
    parts = records.where(F.col("segment_number").isNotNull())
    joined = parts.groupBy(F.coalesce("origin_id", "record_id")).applyInPandas(_joined, RECORD_FIELDS)
    rows = whole.unionByName(joined).where(F.col("record_type").isin("response", "revisit", "continuation"))
    body = F.when(F.col("record_type") == "response", F.col("block"))
    return rows.withColumn("body", decoded(body)).select(
        "record_id", "record_type", "target_uri", "refers_to", "declared_digest",
        F.col("block").isNotNull().alias("complete"), "body.payload", "body.payload_digest")


def page_number(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives under the shared folder, read them back and describe each page.

    A revisit's payload is that of the response it refers to, so its size is taken from there.
    """
    archive = scratch_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), archive)
    rows = read_payloads(spark, archive).select(
        page_number(F.col("record_id")).alias("page_id"), "record_type",
        page_number(F.col("refers_to")).alias("refers_to"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce("payload_digest", "declared_digest").alias("payload_digest"))
    revisits = rows.where("record_type = 'revisit'").drop("own_bytes")
    responses = rows.where("record_type = 'response'")
    named = responses.select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("payload_bytes"))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return responses.withColumnRenamed("own_bytes", "payload_bytes").select(*columns).unionByName(
        revisits.join(named, "refers_to", "left").select(*columns))
