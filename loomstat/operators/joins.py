"""Joins to sides that are small by nature but have no guaranteed size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.session import materialize

# Largest side, in rows, that is shipped to every executor instead of shuffling both sides.
# The sides checked here are narrow (keys plus a few numbers), so this stays in the tens of MB.
BROADCAST_MAX_ROWS = 1_000_000


def sized_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               written: bool = False) -> DataFrame:
    """Write `small` once, count it, and mark it for broadcast only when within the bound.

    The side is an already-aggregated table, so writing it is cheap; the count then comes from
    the written copy, which also survives a lost executor and pins no executor memory.  Beyond
    the bound the join stays a shuffle join (which adaptive execution may still convert).
    Pass `written=True` when `small` is already a cheap projection of a written table.
    """
    if not written:
        small = materialize(small, "join-side")
    rows = small.count()
    return F.broadcast(small) if rows <= max_rows else small


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on `keys` treating nulls as equal; the result keeps the left copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
