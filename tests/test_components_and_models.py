"""Indicator components, what the model relies on, and the model in production."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.operators.components import indicator_components
from loomstat.operators.numbering import numbered
from loomstat.plans import model_review, models, statistics
from loomstat.schemas import INDICATORS


def test_components_match_plain_correlations_and_ignore_units(spark, sf_dir):
    docs = statistics._docs(spark, sf_dir, "impacts")
    rows = indicator_components(docs).collect()
    data = np.array([[r.impacts[c] for c in INDICATORS] for r in docs.collect()], dtype=object)
    data = np.array([r for r in data.tolist() if None not in r], float)
    used = [i for i in range(len(INDICATORS)) if data[:, i].min() < data[:, i].max()]
    values, vectors = np.linalg.eigh(np.corrcoef(data[:, used].T))
    parts = values[::-1] / values.sum()
    count = int((np.cumsum(parts) < 0.99).sum()) + 1
    loadings = {(r.component, r.impact_type): r.loading for r in rows}
    assert len(rows) == count * len(used)
    for k in range(count):
        got = np.array([loadings[k + 1, INDICATORS[i]] for i in used])
        assert abs(abs(got @ vectors[:, -1 - k]) - 1) < 1e-8 and got[np.abs(got).argmax()] > 0
        assert abs(next(r.variance_share for r in rows if r.component == k + 1) - parts[k]) < 1e-9
    scaled = docs.withColumn("impacts", F.col("impacts").withField("acd", F.col("impacts.acd") * 1000))
    other = {(r.component, r.impact_type): r.loading for r in indicator_components(scaled).collect()}
    assert other.keys() == loadings.keys() and all(abs(other[k] - loadings[k]) < 1e-7 for k in loadings)
    assert indicator_components(docs.where("false")).collect() == []


def test_rows_are_numbered_without_gaps(spark):
    rows = numbered(spark.range(1000).repartition(7), F.xxhash64("id"), F.col("id")).collect()
    assert sorted(r.position for r in rows) == list(range(1000))
    assert [r.position for r in sorted(rows, key=lambda r: r.id)] != list(range(1000))


@pytest.mark.parametrize("rows", [1, 2, 12, 997, 30030])
def test_every_shuffle_is_a_permutation(rows):
    for factor, shift in model_review._shuffles(rows):
        assert len({(p * factor + shift) % rows for p in range(rows)}) == rows


def test_scrambling_and_promotion(spark, small_dir, tmp_path):
    result = {r.model: r for r in model_review.promote_model(spark, small_dir, str(tmp_path)).collect()}
    current, candidate = result["current"], result["candidate"]
    assert current.train_rows < candidate.train_rows and current.test_rows == candidate.test_rows > 0
    assert candidate.in_production == (candidate.rmse < current.rmse) != current.in_production
    used = str(tmp_path / ("candidate" if candidate.in_production else "current"))
    assert sorted(map(str, model_review.predict_in_production(spark, small_dir, str(tmp_path)).collect())) == sorted(
        map(str, models.predict_impacts(spark, small_dir, used).collect()))

    test = models.one_hot_rows(spark, small_dir).where("split = 'test'").withColumn("Mass", F.lit(0.3))
    errors = {r.feature: r for r in model_review.scrambled_errors(test, str(tmp_path / "candidate")).collect()}
    assert set(errors) == set(model_review.FEATURES)
    assert errors["Mass"].scrambled_rmse == errors["Mass"].rmse
    assert max(r.scrambled_rmse for r in errors.values()) > errors["Mass"].rmse
    ranked = model_review.explain_impact_model(spark, small_dir, str(tmp_path / "candidate")).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 12))
    assert all(abs(r.rmse - candidate.rmse) < 1e-9 * candidate.rmse for r in ranked)


def test_an_equal_error_keeps_the_current_model(spark, tmp_path):
    for step, (current, candidate, chosen) in enumerate([
            ((5, 3, 1.0), (9, 3, 1.0), "current"), ((5, 3, 1.0), (9, 3, 0.9), "candidate"),
            ((0, 3, None), (9, 3, 7.0), "candidate")]):
        home = os.path.join(tmp_path, str(step))
        rows = model_review._promote(spark, home, {"current": current, "candidate": candidate}).collect()
        assert [r.model for r in rows if r.in_production] == [chosen]
