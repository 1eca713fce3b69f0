"""Positions in a total order, without sending all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import materialize

_ROW_BITS = 33


def sorted_runs(df: DataFrame, *keys) -> DataFrame:
    """`df` range-partitioned and sorted by `keys`, written once, with two more columns: `run`,
    the partition's number in key order, and `at`, the row's place in it from 0.

    A key that many rows share stays in one run, so add a column that tells such rows apart.
    """
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("at", F.monotonically_increasing_id()))
    written = materialize(placed, "sorted-runs")
    return written.withColumns({"run": F.shiftright("at", _ROW_BITS).cast("int"),
                                "at": F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)})


def ranked(df: DataFrame, *keys, rank: str = "rank") -> DataFrame:
    """Adds each row's 0-based position in the order of `keys`."""
    runs = sorted_runs(df, *keys)
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("rows"))
              .select("run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    # One row per partition, so the broadcast side is as small as the number of tasks.
    return (runs.join(F.broadcast(starts), "run")
            .withColumn(rank, F.col("start") + F.col("at")).drop("run", "at", "start"))


def running_total(df: DataFrame, keys: list, amount: str, total: str = "before") -> DataFrame:
    """Adds the sum of `amount` over all earlier rows in the order of `keys`."""
    runs = sorted_runs(df, *keys)
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.groupBy("run").agg(F.sum(amount).alias("in_run"))
              .select("run", F.coalesce(F.sum("in_run").over(earlier), F.lit(0)).alias("start")))
    in_run = Window.partitionBy("run").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("so_far", F.coalesce(F.sum(amount).over(in_run), F.lit(0)))
            .join(F.broadcast(starts), "run")
            .withColumn(total, F.col("start") + F.col("so_far"))
            .drop("run", "at", "start", "so_far"))
