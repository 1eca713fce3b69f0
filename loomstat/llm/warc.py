"""Web archives (WARC files) with segmented records and chunked transfer framing.

A payload longer than a segment is written as a first record and continuation records that name it
as their origin.  The reader groups those by origin, puts them in segment order, checks their total
length and removes the transfer framing.  Equal payloads are stored once; later ones are `revisit`
records that refer to the stored one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 18
FRAME_BYTES = 1 << 13
RECORDS_PER_FILE = 2_000
MIN_REVISIT_BYTES = 100

_END = "\r\n\r\n"
_HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
              b"Transfer-Encoding: chunked\r\n\r\n")
_PART = ("record_id string, page_id bigint, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, segment int, total bigint, block binary")
_ARROW_PART = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
_PAGE = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
         "refers_to bigint, payload binary")
_ARROW_PAGE = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def to_chunked(payload: bytes, frame: int = FRAME_BYTES) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i:i + frame] for i in range(0, len(payload), frame)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def from_chunked(body: bytes) -> bytes:
    """The payload of a chunked body; frame extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        parts.append(body[line + 2:at])
        if len(parts[-1]) != size or body[at:at + 2] != b"\r\n":
            raise ValueError("chunked body ends inside a frame")
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the blank lines that end it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}{_END}".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    name = f"<urn:uuid:{uuid.uuid4()}>"
    target = url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    common = {"WARC-Record-ID": name, "WARC-Target-URI": target,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}",
              "Payload-Length": len(payload), "Page-ID": page_id}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **common, "Refers-To-Page-ID": refers_to}, b"")
        return
    block = _HTTP_HEAD + to_chunked(payload)
    common = {"WARC-Type": "response", **common,
              "Content-Type": "application/http; msgtype=response"}
    if len(block) <= segment_bytes:
        yield _record(common, block)
        return
    yield _record(common | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                       "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": name,
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None},
                      block[at:at + segment_bytes])


def with_first_copy(pages: DataFrame, page_id: str = "page_id", html: str = "html",
                    min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """`page_id`, `url`, `payload`, its `digest`, and `refers_to`: the smallest page id with the
    same payload, or null for that page itself and for payloads under `min_bytes`."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), "url",
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    copied = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    other = F.col("page_id").isNull() | (F.col("page_id") > F.col("first"))
    return (rows.join(copied, "digest", "left")
            .withColumn("refers_to", F.when(other, F.col("first"))).drop("first"))


def write_warc(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
               records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes gzip-compressed archives into the new folder `path`.

    A null html is an empty payload.  Repeated rows with the smallest page id are all responses; a
    page without an id comes after all others.  A file holds at most `records_per_file` records of
    `segment_bytes` each, so that a reader can hold one.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                for record in page_records(*(v.as_py() for v in row), segment_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    rows = with_first_copy(pages).select("page_id", "url", "payload", "digest", "refers_to")
    (rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.mode("errorifexists").option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, plain or gzip-compressed."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    file = io.BytesIO(data)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]) or file.read(4) != _END.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def _part(fields: dict[str, str], block: bytes) -> dict:
    number = lambda key: int(fields[key]) if key in fields else None
    return {"record_id": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
            "page_id": number("page-id"), "record_type": fields["warc-type"],
            "refers_to": number("refers-to-page-id"), "payload_bytes": number("payload-length"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "segment": number("warc-segment-number"),
            "total": number("warc-segment-total-length"), "block": block}


def _page(part: dict) -> dict:
    """Decodes a whole record.  A response's length and digest are those of its own payload."""
    page = {k: part[k] for k in ("page_id", "record_type", "refers_to", "payload_bytes",
                                 "payload_digest")} | {"payload": None}
    if part["record_type"] == "response":
        payload = from_chunked(part["block"].partition(_END.encode())[2])
        digest = hashlib.sha256(payload).hexdigest()
        if digest != part["payload_digest"]:
            raise ValueError(f"payload of record {part['record_id']} does not match its digest")
        page |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
    return page


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`
    and `payload` (null for a revisit).  A missing segment or a wrong length raises an error."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                for fields, block in parse_records(archive.as_py()):
                    if "warc-segment-number" not in fields:
                        yield pa.RecordBatch.from_pylist([_page(_part(fields, block))],
                                                         schema=_ARROW_PAGE)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                for fields, block in parse_records(archive.as_py()):
                    if "warc-segment-number" in fields:
                        yield pa.RecordBatch.from_pylist([_part(fields, block)],
                                                         schema=_ARROW_PART)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = row["parts"]
                block = b"".join(p["block"] for p in parts)
                if ([p["segment"] for p in parts] != list(range(1, len(parts) + 1))
                        or parts[-1]["total"] != len(block)):
                    raise ValueError(f"record {row['record_id']} lacks a segment")
                yield pa.RecordBatch.from_pylist(
                    [_page(parts[0] | {"record_id": row["record_id"], "block": block})],
                    schema=_ARROW_PAGE)

    files = spark.read.format("binaryFile").load(path).select("content")
    columns = [c.split()[0] for c in _PART.split(", ")][1:]
    rest = ["segment", *[c for c in columns if c != "segment"]]
    cut = (files.mapInArrow(segments, _PART).groupBy("record_id")
           .agg(F.array_sort(F.collect_list(F.struct(*rest))).alias("parts")))
    return files.mapInArrow(whole, _PAGE).unionByName(cut.mapInArrow(joined, _PAGE))
