"""Garments grouped by the make-up of their indicators, whatever their size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.schemas import INDICATORS, OVERALL_SCORE
from loomstat.session import materialize

CLUSTERS = 8
MAX_MOVED = 0.0005  # share of documents that may still be nearer to another cluster


def impact_profiles(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """(`md5_id`, `profile`) of every document with all indicators and a score above 0, and the indicators
    that the profile lists.

    Each indicator is divided by the document's overall score and then by the average of that quotient, so
    neither a garment's size nor an indicator's unit matters.  Indicators that are 0 on average are left out.
    """
    quotients = materialize(docs.select("md5_id", *[F.col("impacts").getField(c).alias(c) for c in INDICATORS])
                            .na.drop(subset=list(INDICATORS)).where(F.col(OVERALL_SCORE) > 0)
                            .select("md5_id", *[(F.col(c) / F.col(OVERALL_SCORE)).alias(c) for c in INDICATORS]),
                            "quotients")
    means = quotients.agg(*[F.avg(c).alias(c) for c in INDICATORS]).first()
    used = [c for c in INDICATORS if means[c]]
    return quotients.select("md5_id", F.array(*[F.col(c) / means[c] for c in used]).cast("array<double>")
                            .alias("profile")), used


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(profiles: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every profile to every center."""
    return np.stack([((profiles - center) ** 2).sum(axis=1) for center in centers], axis=1)


def first_centers(profiles: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """Up to `clusters` different profiles that lie apart: each is drawn with a chance in proportion to its
    squared distance from those before.

    The draw hashes the key, so it does not depend on how the table is partitioned.
    """
    centers: list[list[float]] = []
    while len(centers) < clusters:
        chosen = np.array(centers)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = _matrix(batch["profile"])
                    far = _distances(found, chosen).min(axis=1) if len(chosen) else np.ones(len(found))
                    drawn = np.divide(-np.log(batch["draw"].to_numpy()), far, where=far > 0,
                                      out=np.full(len(far), np.inf))
                    at = drawn.argmin()
                    if far[at] > 0:
                        yield pa.RecordBatch.from_pydict({"drawn": [drawn[at]], "profile": [found[at]]})

        draw = (F.pmod(F.xxhash64("md5_id", F.lit(len(centers))), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
        picked = profiles.select("profile", draw.alias("draw")).mapInArrow(
            weigh, "drawn double, profile array<double>").agg(F.min_by("profile", F.struct("drawn", "profile"))).first()[0]
        if picked is None:
            break
        centers.append(picked)
    return np.array(centers)


def _clustered(profiles: DataFrame, before: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents and profile sums of each cluster around `centers`, and how many documents were nearest to
    another one of the centers `before`."""
    count, size = centers.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size + 2))
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch["profile"])
                now = _distances(found, centers).argmin(axis=1)
                moved = now != _distances(found, before).argmin(axis=1)
                np.add.at(totals, now, np.column_stack([np.ones(len(found)), moved, found]))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(count), pa.int32()),
                                          "totals": totals.tolist()})

    rows = profiles.select("profile").mapInArrow(add, "cluster int, totals array<double>").groupBy("cluster").agg(
        *[F.sum(F.get("totals", F.lit(i))) for i in range(size + 2)]).orderBy("cluster").collect()  # one per cluster
    totals = np.array([r[1:] for r in rows])
    return totals[:, 0], totals[:, 2:], int(totals[:, 1].sum())


def cluster_profiles(profiles: DataFrame, clusters: int = CLUSTERS) -> tuple[DataFrame, np.ndarray]:
    """`md5_id`, `cluster` (1 for the one with most documents, ties by smallest key) and `distance` to the
    cluster's mean profile; and these means, in the order of their numbers.

    Means and clusters are computed in turn until at most `MAX_MOVED` of the documents change theirs.  There
    are fewer clusters only if there are fewer different profiles.  Only sums per cluster reach the driver.
    """
    schema = "md5_id string, cluster int, distance double"
    before = first_centers(profiles, clusters)
    if not len(before):
        return profiles.sparkSession.createDataFrame([], schema), before
    counts, sums, _ = _clustered(profiles, before, before)
    while True:
        centers = sums / np.maximum(counts, 1)[:, None]
        empty = counts == 0
        if empty.any():  # a cluster that lost all its documents starts again at one far from the others
            centers[empty] = _farthest(profiles, centers[~empty], int(empty.sum()))
        next_counts, sums, moved = _clustered(profiles, before, centers)
        if moved <= MAX_MOVED * counts.sum() and not empty.any():
            break
        before, counts = centers, next_counts

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch["profile"])
                nearest = _distances(found, before).argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["md5_id"], pa.array(nearest, pa.int32()),
                     pa.array(np.sqrt(((found - centers[nearest]) ** 2).sum(axis=1)))],
                    ["md5_id", "cluster", "distance"])

    assigned = materialize(profiles.select("md5_id", "profile").mapInArrow(assign, schema), "assigned-profiles")
    order = [r["cluster"] for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("documents"), F.min("md5_id").alias("first")).orderBy(
            F.desc("documents"), "first").collect()]  # one per cluster
    number = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("cluster")).cast("int")
    return assigned.withColumn("cluster", number), centers[order]


def _farthest(profiles: DataFrame, centers: np.ndarray, count: int) -> np.ndarray:
    """The `count` different profiles with the greatest distance from all `centers`."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _distances(_matrix(batch["profile"]), centers).min(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(far), batch["profile"]], ["far", "profile"])

    rows = profiles.select("profile").distinct().mapInArrow(measure, "far double, profile array<double>").orderBy(
        F.desc("far"), "profile").limit(count).collect()
    return np.array([r["profile"] for r in rows])
