"""Order MinHash fingerprints: signatures that follow edit distance, not only shared words.

Each of `SIGNATURES` hash functions picks the smallest word k-mers of a text, numbered by occurrence
so that repeats count.  The picked k-mers are put back in text order and hashed together, so two
texts agree in a place only if they share the k-mers and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.shingles import mix, ngram_hashes, word_hashes
from loomstat.llm.text import text_or_empty
from loomstat.session import materialize

KMER_WORDS = 3
SIGNATURES = 64
PICKED = 2
OPENING_CHARS = 32
_SEEDS = mix(np.arange(1, 2 * SIGNATURES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _OFFSETS = (_SEEDS[:SIGNATURES, None] | np.uint64(1)), _SEEDS[SIGNATURES:, None]
_BLOCK = 1 << 13
_MAX = np.iinfo(np.uint64).max


def fingerprint(text: str | None) -> np.ndarray:
    """`SIGNATURES` 32-bit numbers.  Texts without words have all zeros; equal texts are equal."""
    kmers = ngram_hashes(word_hashes(text), KMER_WORDS)
    if not len(kmers):
        return np.zeros(SIGNATURES, np.uint32)
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = np.arange(len(kmers)) - np.repeat(first, np.diff(np.r_[first, len(kmers)]))
    numbered = mix(kmers + occurrence * np.uint64(0xD1B54A32D192ED03))

    rows = np.arange(SIGNATURES)
    values, places = [], []
    for at in range(0, len(numbered), _BLOCK):  # bounds memory for very long texts
        hashed = numbered[None, at:at + _BLOCK] * _FACTORS + _OFFSETS
        for _ in range(min(PICKED, hashed.shape[1])):
            best = hashed.argmin(axis=1)
            values.append(hashed[rows, best])
            places.append(best + at)
            hashed[rows, best] = _MAX
    values, places = np.stack(values, 1), np.stack(places, 1)
    picked = np.argsort(values, axis=1, kind="stable")[:, :PICKED]
    in_order = np.sort(np.take_along_axis(places, picked, 1), axis=1)
    signature = np.zeros(SIGNATURES, np.uint64)
    for column in in_order.T:
        signature = mix(signature * np.uint64(3) + kmers[column])
    return (signature >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of places in which two fingerprints agree, from 0 to 1."""
    return float((a == b).mean())


def replace_tail(text: str, other: str) -> str:
    """`text` with its last quarter replaced by as many first characters of `other`."""
    n = len(text) // 4
    return text[:len(text) - n] + other[:n]


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])
_COLUMNS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, "
            "edited_fingerprint binary, near_edited double, near_next double")
_EDGE = pa.schema([("run", pa.int32()), ("edge", pa.string()), ("text", pa.string())])


def _compared(key: int | None, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    edited = replace_tail(text, following)
    changed = fingerprint(edited)
    return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.astype(">u4").tobytes(),
            changed.astype(">u4").tobytes(), likeness(own, changed), likeness(own, after))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)],
                                      schema=schema)


def _compare_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares every row with the one after it.  The run's first and last text are passed on as its
    edges, because the last one is followed by the first of another run."""
    run, last = TaskContext.get().partitionId(), None
    schema = pa.schema([*_COMPARED, *_EDGE])
    for batch in batches:
        out = []
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = fingerprint(text)
            if last:
                out.append((*_compared(*last, text, own), None, None, None))
            else:
                out.append((key, *[None] * 6, run, "first", text))
            last = key, text, own
        if out:
            yield _batch(out, schema)
    if last:
        yield _batch([(last[0], *[None] * 6, run, "last", last[1])], schema)


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _batch([_compared(key, text, fingerprint(text), following, fingerprint(following))
                          for key, text, following in zip(*(c.to_pylist() for c in batch.columns))],
                         _COMPARED)


def compare_with_edits(docs: DataFrame, parts: int, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its last quarter taken from the next
    document, and how alike they are.  A null text is empty; a lone document follows itself.

    Documents are compared in `parts` ranges of ids.  Those without an id come first; rows that share an id
    follow their text, whose first characters also spread them over ranges.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    by_id = F.col("doc_id").asc_nulls_first()
    runs = rows.repartitionByRange(parts, by_id, F.left("text", F.lit(OPENING_CHARS)).asc()
                                   ).sortWithinPartitions(by_id, "text")
    compared = materialize(runs.mapInArrow(
        _compare_run, f"{_COLUMNS}, run int, edge string, text string"), "compared-runs")

    # One short row per run tells which run follows it; the texts at the edges are joined, not collected.
    in_order = Window.orderBy("run")
    last = compared.where("edge = 'last'").select("doc_id", "run", "text")
    turns = last.select("run").select("run", F.coalesce(
        F.lead("run").over(in_order), F.first("run").over(in_order)).alias("next"))
    first = compared.where("edge = 'first'").select(F.col("run").alias("next"),
                                                    F.col("text").alias("following"))
    edges = last.join(turns, "run").join(first, "next").select("doc_id", "text", "following")
    whole = compared.where("edge IS NULL").select(*_COMPARED.names).union(
        edges.mapInArrow(_compare_edges, _COLUMNS))
    return whole.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
