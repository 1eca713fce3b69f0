"""A keyed table kept as a compacted version plus the deltas written after it.

Each micro-batch writes only its own rows, as a delta version numbered by the batch, so the
cost of a batch does not grow with the table and a replayed batch rewrites the same delta.
Every `compact_every` deltas, the table is merged into a new compacted version numbered like
the last delta it covers; readers merge that version with the deltas after it.  The merge
function must be associative and commutative (as the documents merge is), so the result does
not depend on when compaction happened.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loomstat.sources import versioned as V

Merge = Callable[[DataFrame], DataFrame]


def _dirs(table_dir: str) -> tuple[str, str]:
    return os.path.join(table_dir, "compacted"), os.path.join(table_dir, "deltas")


def _pieces(spark: SparkSession, table_dir: str) -> tuple[list[DataFrame], int]:
    compacted, deltas = _dirs(table_dir)
    base = V.latest_version(spark, compacted)
    pieces = [] if base is None else [V.read_version(spark, compacted, base)]
    pending = [v for v in V.committed_versions(spark, deltas) if base is None or v > base]
    pieces += [V.read_version(spark, deltas, v) for v in pending]
    return pieces, len(pending)


def read_merged(spark: SparkSession, table_dir: str, merge: Merge) -> DataFrame | None:
    """The table as of the newest delta: compacted rows and later deltas, merged."""
    pieces, _ = _pieces(spark, table_dir)
    if not pieces:
        return None
    return merge(reduce(lambda a, b: a.unionByName(b), pieces))


def append_delta(delta: DataFrame, table_dir: str, number: int, merge: Merge,
                 compact_every: int = 8, partition_by: tuple[str, ...] = ()) -> None:
    """Write delta `number` (a no-op if it already committed), then compact when enough
    deltas have accumulated since the last compacted version."""
    spark = delta.sparkSession
    compacted, deltas = _dirs(table_dir)
    V.write_version(delta, deltas, number, partition_by=partition_by)
    pieces, pending = _pieces(spark, table_dir)
    if pending >= compact_every and not V.has_version(spark, compacted, number):
        merged = merge(reduce(lambda a, b: a.unionByName(b), pieces))
        V.write_version(merged, compacted, number, partition_by=partition_by)
