"""Row numbers over a whole table without one task that holds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import materialize

_ROW_BITS = 33  # of a monotonically increasing id; the bits above number the task


def numbered(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Adds each row's number from 0 in this order, which should tell all rows apart."""
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__id", F.monotonically_increasing_id()), "ordered").withColumn("__task", F.shiftright("__id", _ROW_BITS))
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("rows")).select(
        "__task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__start"))  # one row per task
    return placed.join(F.broadcast(starts), "__task").withColumn(
        name, F.col("__start") + F.col("__id").bitwiseAND((1 << _ROW_BITS) - 1)).drop("__task", "__start", "__id")
