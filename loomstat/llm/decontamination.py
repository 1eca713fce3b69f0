"""Benchmark passages in training documents, found by winnowed fingerprints.

A text's fingerprints are the smallest 5-gram hash of every window of 10 words, so two texts that share
10 words in a row share the fingerprint of that window.  Fingerprints of the documents are joined to
those of the benchmark, and every hit is extended to the whole windows around it, which must be equal.
A benchmark item of fewer words is one shorter window, with fingerprints for its length.

The benchmark is the small side: it is indexed in blocks of bounded size, and every block is compared
with all documents where they lie, so no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.byte_words import WordHasher, Words, slices
from loomstat.llm.shingles import mix, ngram_hashes
from loomstat.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
BLOCK_BYTES = 32 << 20  # text of the benchmark items that are compared at a time

# Words are runs of ASCII digits, letters and anything beyond ASCII.
_WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_ADDED = {"n_words": "bigint", "hits": "array<struct<first:int,last:int>>", "items": "array<string>"}
_HITS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class WindowIndex(NamedTuple):
    """Windows of one length in a block of the benchmark."""
    length: int
    grams: np.ndarray    # hashes of the fingerprints, sorted
    windows: np.ndarray  # hashes of the windows, sorted
    group: np.ndarray    # for each window, the group of items that hold it
    first: np.ndarray    # for each group, where its items start in `items`
    items: np.ndarray


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    return ngram_hashes(words, n) if len(words) >= n else words[:0]


def fingerprints(words: np.ndarray, length: int, gram: int = GRAM_WORDS
                 ) -> tuple[np.ndarray, np.ndarray]:
    """All gram hashes, and for every window of `length` words the place of its smallest one."""
    grams = _grams(words, min(gram, length))
    span = length - min(gram, length) + 1
    if len(grams) < span:
        return grams, np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, span)
    return grams, windows.argmin(axis=1) + np.arange(len(windows))


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first[i] to first[i] + counts[i] - 1, for every i in a row."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _held(values: np.ndarray, sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted ones, and where."""
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values, at


def index_windows(words: Words, window: int, gram: int) -> list[WindowIndex]:
    """One index per window length that the items (one text each) need."""
    found = []
    sizes = np.minimum(words.counts, window)
    for length in np.unique(sizes[sizes > 0]).tolist():
        items = np.flatnonzero(sizes == length)
        per_item = words.counts[items] - length + 1
        starts = _ranges(words.ends[items] - words.counts[items], per_item)
        grams, smallest = fingerprints(words.hashes, length, gram)
        pairs = np.unique(np.stack([_grams(words.hashes, length)[starts],
                                    np.repeat(items, per_item).astype(np.uint64)]), axis=1)
        windows, first, counts = np.unique(pairs[0], return_index=True, return_counts=True)
        # Windows of the same items form one group, so a long shared passage lists its items once.
        marks = np.add.reduceat(mix(pairs[1] + np.uint64(1)), first)
        _, chosen, group = np.unique(marks, return_index=True, return_inverse=True)
        found.append(WindowIndex(
            length, np.unique(grams[smallest[starts]]), windows, group,
            np.append(0, np.cumsum(counts[chosen])),
            pairs[1][_ranges(first[chosen], counts[chosen])].astype(np.int64)))
    return found


def shared_windows(words: Words, index: WindowIndex, gram: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of the benchmark start in the texts, and the (text, item) pairs they make."""
    grams, smallest = fingerprints(words.hashes, index.length, gram)
    smallest = np.unique(smallest)
    hits = smallest[_held(grams[smallest], index.grams)[0]]
    starts = np.unique(hits[:, None] - np.arange(index.length - min(gram, index.length) + 1))
    text = np.searchsorted(words.ends, starts, "right")
    inside = (starts >= 0) & (text < len(words.ends))
    starts, text = starts[inside], text[inside]
    inside = starts + index.length <= words.ends[text]
    starts, text = starts[inside], text[inside]
    equal, at = _held(_grams(words.hashes, index.length)[starts], index.windows)
    starts, text = starts[equal], text[equal]
    text, group = np.unique(np.stack([text, index.group[at[equal]]]), axis=1)
    counts = index.first[group + 1] - index.first[group]
    return starts, np.repeat(text, counts), index.items[_ranges(index.first[group], counts)]


def _lists(values: pa.Array, text: np.ndarray, texts: int, kind: pa.DataType) -> pa.Array:
    """One list per text of the values that belong to it, which are in the order of texts."""
    offsets = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values).cast(kind)


def _compare(words: Words, earlier: pa.Array, indexes: list[WindowIndex], names: pa.Array,
             gram: int) -> list[pa.Array]:
    """The new columns of some texts; `earlier` holds the hits of other blocks."""
    changes = np.zeros(len(words.hashes) + 1, np.int64)

    def mark(starts: np.ndarray, stops: np.ndarray) -> None:
        np.add.at(changes, starts, 1)
        np.add.at(changes, stops, -1)

    begins = words.ends - words.counts
    known, owner = earlier.flatten(), np.repeat(begins, earlier.value_lengths().to_numpy())
    mark(owner + known.field(0).to_numpy(), owner + known.field(1).to_numpy() + 1)
    pairs = [np.zeros((2, 0), np.int64)]
    for index in indexes:
        starts, text, item = shared_windows(words, index, gram)
        mark(starts, starts + index.length)
        pairs.append(np.stack([text, item]))
    text, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
    hit = np.append(np.cumsum(changes[:-1]) > 0, False)
    opens, closes = hit[:-1].copy(), hit[:-1] & ~hit[1:]
    opens[1:] &= ~hit[:-2]
    filled = words.counts > 0
    opens[begins[filled]] = hit[begins[filled]]
    closes[words.ends[filled] - 1] = hit[words.ends[filled] - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    owner = np.searchsorted(words.ends, first, "right")
    runs = pa.StructArray.from_arrays(
        [pa.array(v - begins[owner], pa.int32()) for v in (first, last)], ["first", "last"])
    return [pa.array(words.counts), _lists(runs, owner, len(begins), _HITS),
            _lists(names.take(pa.array(item)), text, len(begins), pa.list_(pa.string()))]


def _blocks(benchmark: DataFrame, item_id: str, text: str, size: int) -> Iterator[pa.Table]:
    """The benchmark's rows, about `size` bytes of text at a time."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")
                            ).where("text != ''").distinct()
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = total // size + 1
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                   gram: int = GRAM_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs` with `n_words`, `hits` (runs of words, first and last counted from 0, that lie in a window
    of the benchmark) and `items` (ids of the items that these windows belong to, in no order).

    A null text has no words, and an item without words matches nothing.  An item without an id marks
    words but is not listed; rows that share an id count as one item.  Columns of `docs` with the names
    of the new ones are replaced.
    """
    spark = docs.sparkSession
    marked = docs.drop(*_ADDED).withColumns({
        "hits": F.array().cast(_ADDED["hits"]), "items": F.array().cast(_ADDED["items"])})
    columns = [c for c in docs.columns if c not in _ADDED]
    blocks = 0
    for table in _blocks(benchmark, item_id, item_text, block_bytes):
        if blocks:  # one index in memory at a time
            marked = materialize(marked, "compared-with-benchmark")
        blocks += 1
        hasher = WordHasher(_WORD_BYTES, lower=True)
        items = hasher(table["text"].combine_chunks())
        index = spark.sparkContext.broadcast(
            (index_windows(items, window, gram), table["item"].combine_chunks()))

        def compare(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher(_WORD_BYTES, lower=True)
            for batch in batches:
                for first, rows in slices(batch[text]):
                    part = batch.slice(first, rows)
                    new = _compare(hasher(part[text]), part["hits"], *index.value, gram)
                    yield pa.RecordBatch.from_arrays(
                        [part[c] for c in [*columns, "items"]] + new,
                        [*columns, "earlier", *_ADDED])

        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema]
        schema = ", ".join([*fields, f"earlier {_ADDED['items']}",
                            *[f"{n} {t}" for n, t in _ADDED.items()]])
        marked = marked.select(*columns, "hits", "items").mapInArrow(compare, schema).withColumn(
            "items", F.array_distinct(F.array_compact(F.concat("earlier", "items")))).drop("earlier")
    return marked
