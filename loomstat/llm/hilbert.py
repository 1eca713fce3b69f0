"""Shards cut from a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column, so each shard covers a small box of
the metadata space and a filter on any of the columns skips most shards by their minima and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loomstat.llm.ordering import ranked
from loomstat.operators.joins import join_null_safe, sized_side


def hilbert_index(cells: Column, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of a cell, given as an array of `dimensions` integers below
    2**`bits`.

    The cell's bits are first turned into the curve's own frame, from the coarsest to the finest
    (undoing the swaps and reflections of each level), then Gray-decoded and interleaved.
    """
    def level(cell: Column, step: Column) -> Column:
        axis, bit = step["axis"], step["bit"]
        low = bit - 1
        own, first = F.get(cell, axis), F.get(cell, F.lit(0))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        return F.when(
            own.bitwiseAND(bit) != 0,
            F.transform(cell, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)),
        ).otherwise(F.transform(cell, lambda v, i: F.when(
            (i == 0) | (i == axis), v.bitwiseXOR(F.when(axis == 0, F.lit(0)).otherwise(swap)))
            .otherwise(v)))

    steps = F.array(*[F.struct(F.lit(axis).alias("axis"), F.lit(1 << b).alias("bit"))
                      for b in range(bits - 1, 0, -1) for axis in range(dimensions)])
    turned = F.aggregate(steps, cells, level) if bits > 1 else cells
    # Gray decoding along the axes: each one takes the exclusive or of all before it.
    gray = F.aggregate(turned, F.array().cast("array<int>"), lambda done, v: F.concat(
        done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)).bitwiseXOR(v))))

    def finish(axes: Column) -> Column:
        last = F.element_at(axes, -1)
        flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
                            lambda t, bit: F.when(last.bitwiseAND(bit) != 0,
                                                  t.bitwiseXOR(bit - 1)).otherwise(t))
        places = F.array(*[F.struct(F.lit(axis).alias("axis"), F.lit(1 << b).alias("bit"))
                           for b in range(bits - 1, -1, -1) for axis in range(dimensions)])
        return F.aggregate(places, F.lit(0).cast("long"), lambda index, p: index * 2 + F.when(
            F.get(axes, p["axis"]).bitwiseXOR(flips).bitwiseAND(p["bit"]) != 0, 1).otherwise(0))

    # A one-element array stands for "let axes = gray in ...", so gray is computed once.
    return F.element_at(F.transform(F.array(gray), finish), 1)


def with_cell(df: DataFrame, column: str, bits: int, cell: str) -> DataFrame:
    """Adds `cell`, the column's value quantised to 2**`bits` steps in the column's own order.

    Numbers are cut at approximate quantiles; strings by the rank of the distinct value.  A null
    falls in the lowest cell.
    """
    n = 1 << bits
    if not isinstance(df.schema[column].dataType, StringType):
        cuts = df.agg(F.percentile_approx(column, [i / n for i in range(1, n)], 10_000)).first()[0]
        edges = F.array(*[F.lit(c) for c in sorted(set(cuts or []))])
        below = F.size(F.filter(edges, lambda edge: edge < F.col(column))) if cuts else F.lit(0)
        return df.withColumn(cell, F.when(F.col(column).isNull(), 0).otherwise(below).cast("int"))
    values = ranked(df.select(column).distinct(), F.col(column).asc_nulls_first())
    total = max(values.count(), 1)
    cells = values.select(column, F.floor(F.col("rank") * n / total).cast("int").alias(cell))
    return join_null_safe(df, sized_side(cells), [column])


def hilbert_shards(rows: DataFrame, dimensions: list[str], tie_breakers: list[str],
                   shards: int = 16, bits: int = 5) -> DataFrame:
    """Adds `curve` (the Hilbert index), `shard` from 0 and `slot`, the gapless place in the shard.

    Shard row counts differ by at most one.  Rows with one curve index follow `tie_breakers`; name
    columns there that tell rows apart, so that a crowded cell spreads over tasks.  An empty table
    gives an empty result.  Reads `rows` several times: pass a written, narrow table.
    """
    placed = rows
    for i, column in enumerate(dimensions):
        placed = with_cell(placed, column, bits, f"cell_{i}")
    cells = [f"cell_{i}" for i in range(len(dimensions))]
    placed = placed.withColumn("curve", hilbert_index(F.array(*cells), len(cells), bits))
    total = rows.count()
    out = ranked(placed.drop(*cells), "curve", *tie_breakers)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (out.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first)
            .drop("rank"))
