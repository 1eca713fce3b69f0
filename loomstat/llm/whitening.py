"""Embeddings projected on their leading principal components, each scaled to unit variance.

Vectors are first rounded to whole numbers, so that equal ones are recognised and every vector counts once
in the mean and the covariance.  These are added up where the vectors lie: tasks pass on one small matrix
each, and these are summed in a tree.  The components of the covariance come from `spectrum`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.spectrum import leading_eigenpairs
from loomstat.session import materialize

COMPONENTS = 16
STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
FAN_IN = 16  # matrices that one task adds up
_OUTPUT = ("component int, n bigint, deviation bigint, whitened double, explained double, "
           "identity_error double")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def whole_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """Adds `x`, the vector in whole steps; rows without a vector, or with entries that are null or no
    finite number, go."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return embeddings.where(finite).withColumn("x", F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + ORIGIN))


def sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of `measure` over all batches of the vectors `x`; None without vectors."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(measure(_matrix(b["x"])) for b in batches if b.num_rows)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(v.as_py(), kind.as_py()).reshape(shape.as_py())
                     for b in batches for v, kind, shape in zip(*b.columns))

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for part in parts:
            result = part if result is None else result + part
        if result is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([result.tobytes()]), pa.array([str(result.dtype)]),
                 pa.array([list(result.shape)], pa.list_(pa.int64()))], ["total", "kind", "shape"])

    schema = "total binary, kind string, shape array<bigint>"
    parts, tasks = vectors.select("x").mapInArrow(measured, schema), vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInArrow(added, schema)
    rows = parts.collect()  # at most FAN_IN matrices
    return sum(np.frombuffer(r.total, r.kind).reshape(r["shape"]) for r in rows) if rows else None


def whiten(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: `whitened`, the centred vector along the component in standard
    deviations, and `explained`, the component's share of all variance.

    `n` is the number of distinct vectors, `deviation` the squared distance of `n` times the vector from
    their sum (null beyond a 64-bit number), `identity_error` how far the covariance of `whitened` over
    the distinct vectors is from the identity.  Vectors that are null or hold entries that are null or not
    finite have no rows, nor have those of another length than most.  Components without variance are
    left out, so equal vectors alone give no rows.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings, vector).select(F.col(key).alias("key"), "x")
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).count()
    common = sizes.where("size > 0").orderBy(F.desc("count"), "size").first()
    named = f"{key_field(embeddings, key)}, {_OUTPUT}"
    if common is None:
        return spark.createDataFrame([], named)
    usual = F.size("x") == common["size"]
    fitted, n = distinct.where(usual), common["count"]
    sums = sum_over(fitted, lambda x: x.sum(axis=0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    spread = sum_over(fitted, lambda x: centred(x).T @ centred(x)) / n
    values, vectors = leading_eigenpairs((spread + spread.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], named)
    scaled, share = vectors / np.sqrt(values), values / np.trace(spread)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return np.vstack([z.sum(axis=0), z.T @ z])

    means, *products = sum_over(fitted, moments) / n
    error = float(np.abs(np.array(products) - np.outer(means, means) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(1, len(values) + 1, dtype=np.int32)
        for batch in batches:
            x = _matrix(batch["x"]) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            apart = n * x - sums
            too_far = (apart.astype(np.float64) ** 2).sum(axis=1) >= 2.0 ** 63
            each = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays([
                batch["key"].take(pa.array(each)), pa.array(np.tile(numbers, len(x))),
                pa.array(np.full(len(each), n)),
                pa.array((apart ** 2).sum(axis=1)[each], mask=too_far[each]),
                pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(each), error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(usual).mapInArrow(project, named)


def key_field(df: DataFrame, key: str) -> str:
    return f"`{key}` {df.schema[key].dataType.simpleString()}"
