"""Exact order statistics per group with bounded memory per task.

An exact per-group quantile normally needs the whole group in one place.  Here a mergeable
sketch (`percentile_approx`, rank error at most n/accuracy) first brackets each wanted rank
inside a narrow value band; a second pass counts, per group, the rows below the band and
aggregates the distinct values inside it.  Only the band, about 0.4% of a large group's
values (the whole group below 1,500 values), is ever ordered, so a group holding a third of
all rows is still split across tasks by partial aggregation.  If a bracket were ever missed,
the job stops with an error.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.joins import join_null_safe, sized_side
from loomstat.session import materialize

SKETCH_ACCURACY = 10_000
# Bracket half-width, in sketch error units.
SLACK = 20

RankFn = Callable[[Column], Column]


def ceil_rank(p: float) -> RankFn:
    """Rank ceil(p*n): the discrete quantile (value at position ceil(p*n), 1-based)."""
    return lambda n: F.greatest(F.lit(1), F.ceil(F.lit(p) * n))


def rank_statistics(df: DataFrame, keys: list[str], value: str,
                    targets: dict[str, tuple[float, RankFn]],
                    extra: dict[str, Callable[[Column], Column]] | None = None,
                    accuracy: int = SKETCH_ACCURACY, slack: int = SLACK) -> DataFrame:
    """Per group of `keys`: n (non-null values), one column per target holding the value at
    the target's 1-based ascending rank (null when n = 0), and any `extra` aggregates.

    A target is (p, rank_fn): p is the approximate fraction the rank lies at, rank_fn(n) the
    exact rank wanted.
    """
    extra = extra or {}
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    delta = slack / accuracy
    small_n = math.ceil(3 / delta)
    grid = sorted({round(max(0.0, p - delta), 9) for p, _ in targets.values()}
                  | {round(min(1.0, p + delta), 9) for p, _ in targets.values()})
    summary = materialize(base.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", grid, accuracy).alias("_approx"),
        *[fn(F.col("_v")).alias(name) for name, fn in extra.items()],
    ), "group-summary")
    names = list(targets)
    whole = F.col("n") < small_n
    bound_cols = [whole.alias("_whole")]
    for i, name in enumerate(names):
        p, rank_fn = targets[name]
        lo_idx = grid.index(round(max(0.0, p - delta), 9))
        hi_idx = grid.index(round(min(1.0, p + delta), 9))
        bound_cols += [
            F.col("_approx")[lo_idx].alias(f"_lo{i}"),
            F.col("_approx")[hi_idx].alias(f"_hi{i}"),
            rank_fn(F.col("n")).cast("long").alias(f"_k{i}"),
        ]
    bounds = sized_side(summary.select(*keys, "n", *bound_cols).where(F.col("n") > 0),
                        written=True)

    # A small group is ranked whole, each row emitted once (t = -1).  In a large group a row
    # is emitted once per bracket it falls in, or as a null "below the bracket" marker.
    band = join_null_safe(base.where(F.col("_v").isNotNull()), bounds, keys)
    v = F.col("_v")
    per_target = F.filter(F.array(*[
        F.struct(F.lit(i).alias("t"), F.when(v >= F.col(f"_lo{i}"), v).alias("v"),
                 (v <= F.col(f"_hi{i}")).alias("keep"))
        for i in range(len(names))]), lambda e: e["keep"])
    entries = F.when(F.col("_whole"), F.array(F.struct(
        F.lit(-1).alias("t"), v.alias("v"), F.lit(True).alias("keep")))).otherwise(per_target)
    ranks = [f"_k{i}" for i in range(len(names))]
    kept = band.select(*keys, *ranks, F.explode(entries).alias("_e"))
    counted = (kept.groupBy(*keys, *ranks, F.col("_e.t").alias("_t"),
                            F.col("_e.v").alias("_val"))
               .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*keys, "_t").orderBy(F.col("_val").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("_cum", F.sum("_c").over(w)).where(F.col("_val").isNotNull())

    def located(i: int) -> Column:
        k = F.col(f"_k{i}")
        return (F.col("_t").isin(i, -1) & (F.col("_cum") >= k)
                & (F.col("_cum") - F.col("_c") < k))

    picked = ranked.groupBy(*keys).agg(
        *[F.max(F.when(located(i), F.col("_val"))).alias(name) for i, name in enumerate(names)])
    result = join_null_safe(summary.select(*keys, "n", *extra.keys()), picked, keys, "left")

    def found(name: str) -> Column:
        missed = F.raise_error(F.lit(f"no value found at the rank of {name}")).cast("double")
        return F.when((F.col("n") > 0) & F.col(name).isNull(), missed).otherwise(F.col(name))

    return result.select(*keys, "n", *[found(name).alias(name) for name in names], *extra.keys())


def interpolated_quantiles(df: DataFrame, keys: list[str], value: str,
                           probs: dict[str, float],
                           extra: dict[str, Callable[[Column], Column]] | None = None
                           ) -> DataFrame:
    """Linearly interpolated quantiles at position p*(n-1) (0-based) per group."""
    targets = {}
    for name, p in probs.items():
        pos = lambda n, p=p: F.lit(p) * (n - 1)
        targets[f"_{name}_lo"] = (p, lambda n, pos=pos: F.floor(pos(n)) + 1)
        targets[f"_{name}_hi"] = (p, lambda n, pos=pos: F.ceil(pos(n)) + 1)
    stats = rank_statistics(df, keys, value, targets, extra)
    out = []
    for name, p in probs.items():
        frac = F.lit(p) * (F.col("n") - 1) - F.floor(F.lit(p) * (F.col("n") - 1))
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return stats.select(*keys, "n", *out, *(extra or {}).keys())
