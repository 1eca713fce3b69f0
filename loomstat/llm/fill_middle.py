"""Fill-in-the-middle training examples: a text cut in three, with its middle moved to the end.

Cuts are drawn in code points, but texts are cut as UTF-8 bytes.  Only characters of several bytes are
recorded, with the bytes they have in excess; everything between them is plain arithmetic, so a text of
ASCII letters needs no index at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.byte_words import slices, utf8
from loomstat.llm.text import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that start with the suffix
_CUT = {"n": "bigint", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "string"}


class CharacterIndex:
    """Converts between code points and bytes of UTF-8 `data`."""

    def __init__(self, data: np.ndarray) -> None:
        self._bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self._bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self._before = np.append(0, np.cumsum(excess))
        self._chars = self._bytes - self._before[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self._before[np.searchsorted(self._chars, chars)]

    def to_chars(self, at: np.ndarray) -> np.ndarray:
        return at - self._before[np.searchsorted(self._bytes, at)]


def _draws(key: Column, seed: int) -> list[Column]:
    """Four repeatable 32-bit numbers per row."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _fields(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """`docs` with `n` (code points), `form`, `prefix_chars`, `middle_chars` and `output`.

    The form `psm` writes prefix, suffix and middle, `spm` the suffix first, each part after its mark.
    `plain` keeps the text: an empty one, one that holds a mark, and a tenth of the others.  A null text
    is empty.  Rows that share a key, or have none, get the same draws.  Columns of `docs` with the names
    of the new ones are replaced.
    """
    docs = docs.drop("form", *_CUT)
    h1, h2, h3, h4 = _draws(F.col(key), seed)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text_or_empty(text), F.lit(mark))
    form = (F.when((text_or_empty(text) == "") | marked | (h3 % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(h4 % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    drawn = docs.withColumns({"form": form, "__h1": h1, "__h2": h2})
    columns = [*docs.columns, "form"]
    prefix, suffix, middle = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, rows in slices(whole[text]):
                batch = whole.slice(first, rows)
                data, offsets = utf8(batch[text])
                index = CharacterIndex(data)
                starts = index.to_chars(offsets)
                n = np.diff(starts)
                cuts = np.sort([batch[h].to_numpy() % (n + 1) for h in ("__h1", "__h2")], axis=0)
                at = index.to_bytes(starts[:-1] + cuts)
                outputs, raw = [], data.tobytes()
                for form, a, b, c, d in zip(batch["form"].to_pylist(), offsets[:-1].tolist(),
                                            *at.tolist(), offsets[1:].tolist()):
                    if form == "plain":
                        outputs.append(raw[a:d])
                    elif form == "psm":
                        outputs.append(b"".join((prefix, raw[a:b], suffix, raw[c:d], middle, raw[b:c])))
                    else:
                        outputs.append(b"".join((suffix, raw[c:d], prefix, raw[a:b], middle, raw[b:c])))
                plain = np.array([f == "plain" for f in batch["form"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c] for c in columns], pa.array(n), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(outputs, pa.string())],
                    [*columns, *_CUT])

    return drawn.mapInArrow(cut, _fields(drawn.select(*columns), *[f"{n} {t}" for n, t in _CUT.items()]))


def restore_text(examples: DataFrame, output: str = "output", form: str = "form",
                 restored: str = "restored") -> DataFrame:
    """`examples` with the text that each one was made from, as column `restored`.

    Reads only `output` and `form`: a cut text holds no mark, so the first of each kind is the one that
    was added.
    """
    out = F.col(output)
    after_first = F.substring(out, len(PREFIX) + 1, F.char_length(out))
    second = F.when(F.col(form) == "psm", SUFFIX).otherwise(PREFIX)
    at, end = F.instr(after_first, second), F.instr(after_first, F.lit(MIDDLE))
    opening = F.substring(after_first, F.lit(1), at - 1)
    closing = F.substring(after_first, at + len(PREFIX), end - at - len(PREFIX))
    moved = F.substring(after_first, end + len(MIDDLE), F.char_length(out))
    return examples.withColumn(restored, F.when(F.col(form) == "plain", out).when(
        F.col(form) == "psm", F.concat(opening, moved, closing)).otherwise(
            F.concat(closing, moved, opening)))
