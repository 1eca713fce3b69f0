"""Principal components of the indicators: the few directions in which they vary together."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.schemas import INDICATORS


def indicator_components(docs: DataFrame, share: float = 0.99) -> DataFrame:
    """The leading components that together explain `share` of all variance, one row per component and
    indicator.

    Indicators are standardised, so units don't matter; those with a single value are left out, as are
    documents that lack an indicator.  The table is read by two aggregates, one for means and spreads and
    one for the correlations.  Only the small matrix of correlations reaches the driver.
    """
    spark = docs.sparkSession
    flat = docs.select(*[F.col("impacts").getField(c).alias(c) for c in INDICATORS]).na.drop()
    spread = flat.agg(*[f(c).alias(f"{c}_{n}") for c in INDICATORS for n, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    used = [c for c in INDICATORS if spread[f"{c}_sd"] and spread[f"{c}_min"] < spread[f"{c}_max"]]
    schema = "component int, impact_type string, variance_share double, loading double"
    if not used:
        return spark.createDataFrame([], schema)
    standard = {c: (F.col(c) - spread[f"{c}_mean"]) / spread[f"{c}_sd"] for c in used}
    pairs = list(combinations_with_replacement(range(len(used)), 2))
    products = flat.select(*[v.alias(c) for c, v in standard.items()]).agg(
        *[F.avg(F.col(used[i]) * F.col(used[j])) for i, j in pairs]).first()
    matrix = np.zeros((len(used), len(used)))
    for (i, j), value in zip(pairs, products):
        matrix[i, j] = matrix[j, i] = value
    values, vectors = np.linalg.eigh(matrix)
    parts, vectors = values[::-1] / values.sum(), vectors[:, ::-1]
    count = int(np.searchsorted(np.cumsum(parts), share)) + 1
    rows = []
    for number in range(min(count, len(used))):
        weights = vectors[:, number]
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        rows += [(number + 1, c, float(parts[number]), float(w)) for c, w in zip(used, weights)]
    return spark.createDataFrame(rows, schema)
