"""Token files: document ids in fixed-size chunks, stored as compressed byte or bit planes.

The bytes of one place in an id (or its bits) vary far less from id to id than whole ids do, so each
plane of a chunk compresses well by itself.  The files are a Parquet dataset with one row per chunk:
the planes, the chunk's place, and an index of the documents in it, so a reader can fetch any range
of tokens or documents by filtering on the index columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.llm.tokens import END_OF_DOCUMENT, ID_TYPE, encoder

CHUNK_IDS = 1 << 16
_ID_BITS = 8 * ID_TYPE.itemsize

_ENTRY = "struct<doc_id:bigint,first:bigint,n_tokens:bigint>"
CHUNK_SCHEMA = ("part int, chunk int, first bigint, n_ids bigint, plane_bits int, "
                f"planes array<binary>, documents array<{_ENTRY}>")
_ARROW_CHUNK = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary())),
    ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("first", pa.int64()),
                                      ("n_tokens", pa.int64())])))])
_PIECE_SCHEMA = ("part int, chunk int, doc_id bigint, first bigint, n_tokens bigint, ids binary")
_ARROW_PIECE = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()),
    ("n_tokens", pa.int64()), ("ids", pa.binary())])


def to_planes(ids: np.ndarray, plane_bits: int = 8, level: int = 3) -> list[bytes]:
    """The id block's byte planes (`plane_bits` 8) or bit planes (1), each compressed."""
    import zstandard

    by_id = np.ascontiguousarray(ids, dtype=ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize)
    if plane_bits == 1:
        by_id = np.unpackbits(by_id, axis=1, bitorder="little")
        planes = np.packbits(by_id.T, axis=1, bitorder="little")
    else:
        planes = by_id.T
    compress = zstandard.ZstdCompressor(level=level).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids that `to_planes` was given."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(p), dtype=np.uint8) for p in planes])
    if plane_bits == 1:
        bits = np.unpackbits(rows, axis=1, count=n_ids, bitorder="little")
        rows = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view(ID_TYPE).reshape(-1)


class _ChunkWriter:
    """Cuts one task's documents, as they come, into chunks of `size` ids."""

    def __init__(self, part: int, size: int, plane_bits: int) -> None:
        self.part, self.size, self.plane_bits = part, size, plane_bits
        self.buffer, self.entries = bytearray(), []
        self.first = self.chunk = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[dict]:
        width = ID_TYPE.itemsize
        entry = {"doc_id": doc_id, "first": self.first + len(self.buffer) // width,
                 "n_tokens": len(ids) // width}
        self.entries.append(entry)
        self.buffer += ids
        while len(self.buffer) >= self.size * width:
            yield self.cut(self.size)
            if self.buffer:
                self.entries.append(entry)

    def cut(self, n_ids: int) -> dict:
        end = n_ids * ID_TYPE.itemsize
        ids = np.frombuffer(bytes(self.buffer[:end]), dtype=ID_TYPE)
        row = {"part": self.part, "chunk": self.chunk, "first": self.first, "n_ids": n_ids,
               "plane_bits": self.plane_bits, "planes": to_planes(ids, self.plane_bits),
               "documents": self.entries}
        del self.buffer[:end]
        self.entries = []
        self.first, self.chunk = self.first + n_ids, self.chunk + 1
        return row

    def rest(self) -> Iterator[dict]:
        if self.buffer:
            yield self.cut(len(self.buffer) // ID_TYPE.itemsize)


def write_token_planes(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                       text: str = "text", chunk_ids: int = CHUNK_IDS,
                       plane_bits: int = 8) -> None:
    """Writes the token ids of every document, each ended by id 0, in ascending `doc_id`.

    A null text has only the end id; documents without an id come first; equal ids stay separate
    documents.  `path` must not exist yet.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], dtype=ID_TYPE).tobytes()
        writer = _ChunkWriter(TaskContext.get().partitionId(), chunk_ids, plane_bits)
        for batch in batches:
            for key, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                for row in writer.add(key, tokens.encode(words.as_py() or "") + end):
                    yield pa.RecordBatch.from_pylist([row], schema=_ARROW_CHUNK)
        for row in writer.rest():
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW_CHUNK)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange(F.col("key").asc_nulls_first())
               .sortWithinPartitions(F.col("key").asc_nulls_first()))
    (ordered.mapInArrow(chunks, CHUNK_SCHEMA)
     .write.mode("errorifexists").option("compression", "none").parquet(path))


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: `doc_id`, `start` (ids of all documents before it),
    `n_tokens` with the end id, and `ids` as little-endian unsigned 32-bit numbers."""
    def pieces(whole: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    last = row["first"] + row["n_ids"]
                    wanted = [d for d in row["documents"] if whole == (
                        d["first"] >= row["first"] and d["first"] + d["n_tokens"] <= last)]
                    if not wanted:
                        continue
                    ids = from_planes(row["planes"], row["n_ids"], row["plane_bits"])
                    yield pa.RecordBatch.from_pylist([
                        d | {"part": row["part"], "chunk": row["chunk"],
                             "ids": ids[max(d["first"] - row["first"], 0):
                                        d["first"] + d["n_tokens"] - row["first"]].tobytes()}
                        for d in wanted], schema=_ARROW_PIECE)
        return read

    files = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    whole = files.mapInArrow(pieces(True), _PIECE_SCHEMA).drop("chunk")
    # A document that a chunk's end cuts is put together from its pieces, in chunk order.
    joined = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))),
        lambda piece: piece["ids"].cast("string")), "").cast("binary")
    cut = (files.mapInArrow(pieces(False), _PIECE_SCHEMA)
           .groupBy("part", "doc_id", "first", "n_tokens").agg(joined.alias("ids")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    # One row per writing task: small enough to send to every executor.
    return (whole.unionByName(cut).join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"))
