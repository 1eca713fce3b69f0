"""Packing documents into training sequences of a fixed length.

Each piece goes where it leaves the squared counts of open sequences per remaining gap smallest (the
sum-of-squares rule).  That keeps gaps of every size in stock, so later pieces find a place that
they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.tokens import END_OF_DOCUMENT, ID_TYPE, encoder
from loomstat.session import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_TASK = 50_000
_TASK_SHIFT = 40

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_ARROW_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids_crc32", pa.int64())])


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each tokenised document, which an id 0 ends.

    Only documents longer than `capacity` are cut: into full pieces, after a first one that takes
    what is left over.  A null text is empty and has its end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(tokenizer), np.array([END_OF_DOCUMENT], dtype=ID_TYPE).tobytes()
        width = ID_TYPE.itemsize
        for batch in batches:
            rows = []
            for key, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(words.as_py() or "") + end
                total = len(ids) // width
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                if total <= capacity:
                    edges = [0, total]
                rows += [(key, i, a, b - a, zlib.crc32(ids[a * width:b * width]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_PIECES.types)]
                if rows else [pa.array([], t) for t in _ARROW_PIECES.types], schema=_ARROW_PIECES)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, _PIECES)


class SumOfSquaresPacker:
    """Places sizes one by one; `place` returns the bin's number and the offset in it."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, dtype=np.int64)  # open bins per remaining gap
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Moving a bin from gap g to g - size changes the sum of squares by
        2 * (open[g - size] - open[g]) + 2; a bin that is full or new drops one of the terms."""
        capacity = self.capacity
        before, after = self.open[size:], self.open[:capacity + 1 - size]
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]  # fills a bin, which then no longer counts
        change[before == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + size
        fresh = 2 * self.open[capacity - size] + 1 if size < capacity else 0
        if self.open[gap] and change[gap - size] <= fresh:
            number = self.bins[gap].pop()
            self.open[gap] -= 1
        else:
            gap, number, self.used = capacity, self.used, self.used + 1
        if gap > size:
            self.bins[gap - size].append(number)
            self.open[gap - size] += 1
        return number, capacity - gap


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every size.

    Sizes below a tenth of the capacity come last, largest first, to fill what the others leave.
    The bins that still have a gap then are emptied and filled again with their largest sizes
    first, each going to the tightest gap; that result stands where it takes fewer bins.
    """
    numbers, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    packer = SumOfSquaresPacker(capacity)
    small = sizes < capacity // 10
    late = np.flatnonzero(small)
    for i in [*np.flatnonzero(~small), *late[np.argsort(-sizes[late], kind="stable")]]:
        numbers[i], offsets[i] = packer.place(int(sizes[i]))

    fill = np.bincount(numbers, weights=sizes, minlength=packer.used)
    loose = np.flatnonzero(fill < capacity)
    again = np.flatnonzero(fill[numbers] < capacity)
    if not len(again):
        return numbers, offsets
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # refilled bins by remaining gap
    gaps = np.zeros(capacity + 1, dtype=bool)
    second, used = {}, 0
    for i in again[np.argsort(-sizes[again], kind="stable")]:
        size = int(sizes[i])
        gap = size + int(gaps[size:].argmax())
        if gaps[gap]:
            number = bins[gap].pop()
            gaps[gap] = bool(bins[gap])
        else:
            gap, number, used = capacity, used, used + 1
        second[i] = number, capacity - gap
        bins[gap - size].append(number)
        gaps[gap - size] = True
        gaps[0] = False
    if used < len(loose):
        for i, (number, offset) in second.items():
            numbers[i], offsets[i] = loose[number], offset
    return numbers, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, size: str = "length",
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds `sequence_id` and `offset` to every piece; sizes must lie in 1..`capacity`.

    Tasks pack about `pieces_per_task` pieces each and hold those rows in memory, so keep texts
    out of `pieces`.  Only a task's last few sequences stay open.  Reads `pieces` twice: pass a
    written table.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not rows:
            return
        numbers, offsets = pack_sizes(rows[size].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << _TASK_SHIFT
        yield from (rows.append_column("sequence_id", pa.array(numbers + first))
                    .append_column("offset", pa.array(offsets)).to_batches())

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(tasks, F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns]))
    return dealt.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenises, cuts and packs `docs`: one row per piece, with its sequence and offset."""
    return pack(materialize(document_pieces(docs, tokenizer, capacity), "pieces"), capacity)
