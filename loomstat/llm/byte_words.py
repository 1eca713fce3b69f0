"""Words of many texts at once, found and hashed from the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loomstat.llm.shingles import mix
from loomstat.llm.text import BLANKS

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Hashes of all words in a row; those of text i are `hashes[ends[i] - counts[i]:ends[i]]`."""
    hashes: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each one starts, with the end of the last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, rows) of consecutive runs of texts that hold about `size` bytes, or one long text."""
    _, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        stop = max(int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1, first + 1)
        yield first, stop - first
        first = stop


class WordHasher:
    """Hashes the words that the bytes `word_bytes` make up, in lower case where `lower` says so.

    Bytes of a word are numbered from its start, and each counts with a power of its number, so equal
    words have equal hashes wherever they stand.
    """

    def __init__(self, word_bytes: np.ndarray, lower: bool) -> None:
        letters = np.arange(256, dtype=np.uint64)
        if lower:
            letters[ord("A"):ord("Z") + 1] += np.uint64(32)
        self._inside = word_bytes
        self._value = mix((letters + np.uint64(1)) * np.uint64(_BASE))
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            steps = np.full(max(size, SLICE_BYTES), _BASE, np.uint64), np.full(
                max(size, SLICE_BYTES), _INVERSE, np.uint64)
            for step in steps:
                step[0] = 1
            self._powers, self._inverses = (np.multiply.accumulate(s) for s in steps)

    def __call__(self, texts: pa.Array) -> Words:
        return self.split(*utf8(texts))

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of texts that `utf8` has put in a row."""
        if not len(data):
            none = np.zeros(len(offsets) - 1, np.int64)
            return Words(np.zeros(0, np.uint64), none, none)
        inside = self._inside[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = np.empty(len(starts), np.uint64)
        cuts = np.searchsorted(starts, np.arange(0, len(data) + SLICE_BYTES, SLICE_BYTES))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                low = starts[a]
                size = stops[b - 1] - low
                self._grow(size)
                total = np.zeros(size + 1, np.uint64)
                np.cumsum(self._value[data[low:low + size]] * self._powers[:size], out=total[1:])
                hashes[a:b] = ((total[stops[a:b] - low] - total[starts[a:b] - low])
                               * self._inverses[starts[a:b] - low])
        ends = np.searchsorted(starts, offsets[1:])
        return Words(mix(hashes), np.diff(ends, prepend=0), ends)


_hasher = WordHasher(~np.isin(np.arange(256), list(BLANKS.encode())), lower=False)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word between blanks, without a dictionary that grows with the words seen."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return _hasher.split(data, np.array([0, len(data)])).hashes
