"""Column expressions for whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column = "text") -> Column:
    """Words are runs of anything but the six ASCII blanks; a null text has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def row_hash(*columns: str, seed: int = 0) -> Column:
    """A repeatable 64-bit number per row; nulls in different columns differ."""
    marked = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(F.lit(seed), *marked)
