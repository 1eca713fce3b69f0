"""Hashed words and word n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from loomstat.llm.text import WORD

_FIND_WORDS = re.compile(WORD).findall
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


class _WordHashes(dict):
    """64-bit hash of each word, kept for the next time; forgotten beyond a million words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(text: str | None) -> np.ndarray:
    words = _FIND_WORDS(text or "")
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of `n` words; a shorter text counts as a single run, an empty one as none."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * _STEP + words[i:len(words) - n + 1 + i]
    return mix(total)
