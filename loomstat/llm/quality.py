"""Quality rules: fixed limits, then robust outliers per language and source.

Each document becomes a short vector of transformed text statistics.  Every group's centre and
covariance are minimum-covariance-determinant estimates: starting from all rows, the closest
three quarters are kept and measured again, over all data, several times.  Documents whose
Mahalanobis distance is far beyond their group's spread are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.byte_words import word_hashes
from loomstat.llm.shingles import ngram_hashes
from loomstat.llm.text import WORD
from loomstat.operators.joins import join_null_safe, sized_side
from loomstat.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
KEPT_SHARE = 0.75
LEAST_GROUP = 20  # documents from which a group has estimates of its own
STEPS = 3
CUTOFF = 60.0  # squared distance; a normal vector exceeds 26 once in 10,000 cases
MEDIAN_CHI2 = 4.351  # median squared length of a normal vector with five parts

FEATURES = ("symbols", "capitals", "marks", "word_length", "repeated_lines")
# Spread that a feature always has, so a group of near-identical texts rejects no usual one.
_LEAST_SPREAD = np.array([0.25, 0.25, 0.25, 0.15, 0.5])

_FIND_WORDS = re.compile(WORD).findall
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_CAPITALS = re.compile(r"[A-ZÀ-Þ]")
_MARKS = re.compile(r"[!-/:-@\[-`{-~]")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None) -> tuple[list[int], list[float]]:
    """The counts that the fixed limits use, and the feature vector."""
    text = text or ""
    words = _FIND_WORDS(text)
    chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if _FIND_WORDS(line)]
    windows = ngram_hashes(word_hashes(text), WINDOW_WORDS) if len(words) > WINDOW_WORDS else []
    repeated = 0
    if len(windows):
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[which] > 1)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW_WORDS, -1)
        repeated = int((change.cumsum() > 0).sum())
    symbols, doubled = len(_SYMBOLS.findall(text)), len(lines) - len(set(lines))

    def share(count: int, total: int, usual: float, weight: int) -> float:
        """Log share, drawn towards the usual one where the text is short."""
        return float(np.log((count + usual * weight) / (total + weight)))

    vector = [share(symbols, chars, 0.01, 100), share(len(_CAPITALS.findall(text)), chars, 0.03, 100),
              share(len(_MARKS.findall(text)), chars, 0.04, 100), share(chars, len(words), 5.0, 20),
              share(doubled, len(lines), 0.05, 20)]
    return [len(words), chars, symbols, doubled, repeated], vector


def document_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """`keys`, the counts and the features `f0`, `f1`, ... of every whole text."""
    fields = [f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys]
    fields += [f"{c} bigint" for c in _COUNTS] + [f"f{i} double" for i in range(len(FEATURES))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*keys, *_COUNTS, *[f"f{i}" for i in range(len(FEATURES))]]
        for batch in batches:
            rows = [text_counts(t.as_py()) for t in batch.column(len(keys))]
            counts = [pa.array([r[0][i] for r in rows], pa.int64()) for i in range(len(_COUNTS))]
            values = [pa.array([r[1][i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keys))] + counts + values, names)

    return docs.select(*[F.col(k) for k in keys], F.col(text)).mapInArrow(count, ", ".join(fields))


_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def _estimates(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Centre `c` and inverse covariance `p` (upper triangle) of the features in every group."""
    moments = rows.groupBy(*groups).agg(
        F.array(*[F.avg(f"f{i}") for i in range(len(FEATURES))]).alias("c"),
        F.array(*[F.covar_pop(f"f{i}", f"f{j}") for i, j in _PAIRS]).alias("p"))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(FEATURES)
        for batch in batches:
            inverses = []
            for upper in batch.column(len(groups) + 1).to_pylist():
                cov = np.zeros((size, size))
                for (i, j), value in zip(_PAIRS, upper):
                    cov[i, j] = cov[j, i] = value
                inverse = np.linalg.inv(cov + np.diag(_LEAST_SPREAD ** 2))
                inverses.append([float(inverse[i, j]) for i, j in _PAIRS])
            yield batch.set_column(len(groups) + 1, "p", pa.array(inverses, pa.list_(pa.float64())))

    fields = [f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in groups]
    return moments.mapInArrow(invert, ", ".join([*fields, "c array<double>", "p array<double>"]))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its group's estimates."""
    gap = [F.col(f"f{i}") - F.get("c", F.lit(i)) for i in range(len(FEATURES))]
    terms = [gap[i] * gap[j] * F.get("p", F.lit(k)) * (1 if i == j else 2)
             for k, (i, j) in enumerate(_PAIRS)]
    return sum(terms[1:], terms[0])


def robust_distances(rows: DataFrame, groups: list[str], steps: int = STEPS,
                     kept_share: float = KEPT_SHARE) -> DataFrame:
    """Adds `distance`: squared, and scaled so that its median in a group is at most that of a
    normal vector.  `rows` is read several times: pass a written, narrow table."""
    kept = rows
    for step in range(steps + 1):
        measured = join_null_safe(rows, sized_side(_estimates(kept, groups)), groups).withColumn(
            "distance", _distance()).drop("c", "p")
        share = kept_share if step < steps else 0.5
        limits = sized_side(measured.groupBy(*groups).agg(
            F.percentile_approx("distance", share, 1000).alias("limit")))
        measured = join_null_safe(measured, limits, groups)
        kept = measured.where("distance <= limit").drop("distance", "limit")
    scale = F.greatest(F.col("limit") / MEDIAN_CHI2, F.lit(1.0))
    return measured.withColumn("distance", F.col("distance") / scale).drop("limit")


def _distances_by_size(rows: DataFrame, groups: list[str]) -> DataFrame:
    """`robust_distances` of each row in its group; in a small one, by the estimates of all rows that
    share the first of `groups`, or of all rows where those are few too."""
    pools = [groups, groups[:1], ["everyone"]]
    sized = rows.withColumn("everyone", F.lit(True))
    for i, pool in enumerate(pools[:2]):
        sizes = sized_side(rows.groupBy(*pool).agg(F.count(F.lit(1)).alias(f"size{i}")))
        sized = join_null_safe(sized, sizes, pool)
    level = F.when(F.col("size0") >= LEAST_GROUP, 0).when(F.col("size1") >= LEAST_GROUP, 1).otherwise(2)
    sized = materialize(sized.withColumn("level", level).drop("size0", "size1"), "sized-groups")
    used = sorted(r["level"] for r in sized.select("level").distinct().collect())  # three at most
    measured = [robust_distances(sized if i else sized.where("level = 0"), pools[i]).where(
        F.col("level") == i) for i in used or [0]]
    return reduce(DataFrame.unionByName, measured).drop("everyone", "level")


def judge_documents(docs: DataFrame, keys: list[str], text: str = "text",
                    groups: tuple[str, str] = ("lang", "source"),
                    cutoff: float = CUTOFF) -> DataFrame:
    """`keys`, the counts, `base_failed`, `distance` and `kept` for every row of `docs`.

    Texts under 20 words or with over 30% of their words in repeated 8-word windows fail the fixed
    limits and stay out of the estimates.  A null text has no words; a null language or source is a
    group of its own.  A group with few texts left is judged by the estimates of its language, or of all.
    """
    groups = list(groups)
    counted = materialize(document_counts(docs, list(dict.fromkeys([*keys, *groups])), text)
                          .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
                              100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))),
                          "text-counts")
    passed = _distances_by_size(counted.where(~F.col("base_failed")), groups)
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (passed.unionByName(failed)
            .withColumn("kept", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
            .drop(*[f"f{i}" for i in range(len(FEATURES))], *[g for g in groups if g not in keys]))
