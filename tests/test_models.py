"""Preprocessing stages, recipes and prediction."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loomstat.ml import recipes as RC
from loomstat.ml import stages as ST
from loomstat.plans import models as md
from tests.conftest import assert_rows_close, assert_same_rows

CASES = [
    (md.mode_impute_strings, md.MODE_IMPUTE_STRINGS_SQL),
    (md.median_impute_numbers, md.MEDIAN_IMPUTE_NUMBERS_SQL),
    (md.robust_scale_params, md.ROBUST_SCALE_PARAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_mode_hand_case(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    model = ST.ModeImputer(inputCols=["s"]).fit(df)
    assert sorted(r["s"] for r in model.transform(df).collect()) == ["a", "a", "a", "b", "b"]


def test_rare_one_hot_hand_case(spark, tmp_path):
    rows = [("a",)] * 60 + [("b",)] * 36 + [("c",)] * 3 + [("d",)]
    df = spark.createDataFrame(rows, "s string")
    table = {r["level"]: (r["rare"], r["slot"])
             for r in ST.rare_level_table(df, ["s"]).collect()}
    assert table == {"a": (False, None), "b": (False, 0), "c": (True, 1), "d": (True, 1)}
    model = ST.RareOneHot(inputCols=["s"]).fit(df)
    path = str(tmp_path / "oh")
    model.write().overwrite().save(path)
    loaded = ST.RareOneHotModel.load(path)
    probe = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "s string")
    got = {r["s"]: (r["oh_s_0"], r["oh_s_1"]) for r in loaded.transform(probe).collect()}
    assert got == {"a": (0.0, 0.0), "b": (1.0, 0.0), "c": (0.0, 1.0), "z": (0.0, 0.0)}


def test_median_and_robust_scale_hand_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    med = {r["column_name"]: r["median"] for r in ST.median_table(df, ["x"]).collect()}
    assert med == {"x": 2.5}
    scale = ST.RobustScale(inputCols=["x"]).fit(df)
    assert scale.transform(df).agg(F.max("x")).collect()[0][0] == 1.0
    flat = spark.createDataFrame([(0.0,)] * 5 + [(9.0,)], "x double")
    row = ST.robust_scale_table(flat, ["x"]).collect()[0]
    assert (row["iqr"], row["scale"]) == (0.0, 1.0)
    assert ST.RobustScale(inputCols=["x"]).fit(flat).transform(flat).agg(
        F.max("x")).collect()[0][0] == 9.0


def test_exact_quantiles_on_large_group(spark):
    # one group well beyond the whole-group threshold, so the sketch bracket is exercised
    n = 20_011
    df = spark.range(n).select(F.lit("g").alias("k"),
                               ((F.col("id") * 7919) % n).cast("double").alias("v"))
    got = ST.interpolated_quantiles(df, ["k"], "v", {"q1": 0.25, "m": 0.5}).collect()[0]
    values = np.arange(n, dtype=float)
    assert got["q1"] == np.quantile(values, 0.25) and got["m"] == np.quantile(values, 0.5)


def test_category_indices_agree_with_indexer(spark, sf_dir):
    table = md.category_indices(spark, sf_dir).collect()
    rows = md._indexed(spark, sf_dir)
    prep = RC.indexed_preprocessing().fit(md._train(rows))
    labels = dict(zip(prep.stages[0].getInputCols(), prep.stages[0].labelsArray))
    for r in table:
        assert labels[r["column_name"]][r["index"]] == r["level"]


def test_linear_fit_is_least_squares(spark, sf_dir):
    terms = dict((r["term"], r["coefficient"]) for r in md.fit_linear(spark, sf_dir).collect())
    vectors = md.assemble_indexed_features(spark, sf_dir).where(F.col("split") == "train")
    data = [(r["features"], r["label"]) for r in vectors.collect()
            if all(x is not None for x in r["features"])]
    x = np.array([[1.0] + f for f, _ in data])
    y = np.array([label for _, label in data])
    beta = np.array([terms["intercept"]] + [terms[c] for c in RC.INDEXED_SLOTS])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.sum((x @ beta - y) ** 2) <= np.sum((x @ best - y) ** 2) * (1 + 1e-6)


def test_indexed_models_beat_exact_baseline(spark, sf_dir):
    from loomstat.plans import features as fe
    from tests.conftest import duck_rows
    got = {r["model"]: r for r in md.compare_indexed_models(spark, sf_dir).collect()}
    assert got["random_forest"]["rmse"] < got["mean_baseline"]["rmse"]
    assert got["linear"]["rmse"] < got["mean_baseline"]["rmse"]
    sql = f"""{fe._DOCS}, filled AS ({fe._FILLED}),
    split AS ({fe._split_sql(222, 0.30, 'filled')})
    SELECT sqrt(avg((ImpactScore - (SELECT avg(ImpactScore) FROM split WHERE split = 'train'))
                    ^ 2)), count(*)
    FROM split WHERE split = 'test'"""
    rmse, rows = duck_rows(sf_dir, sql)[0]
    assert math.isclose(got["mean_baseline"]["rmse"], rmse, rel_tol=1e-9)
    assert got["mean_baseline"]["test_rows"] == rows


def test_forest_model_round_trip_and_laws(spark, sf_dir, tmp_path):
    model_dir = str(tmp_path / "impact_model")
    metrics = {r["model"]: r for r in md.train_impact_model(spark, sf_dir, model_dir).collect()}
    assert metrics["random_forest"]["rmse"] < metrics["mean_baseline"]["rmse"]
    baseline = {r["model"]: r for r in
                __import__("loomstat.plans.features", fromlist=["x"]).evaluate_baseline(
                    spark, sf_dir).collect()}["mean_baseline"]
    assert_rows_close([(metrics["mean_baseline"]["rmse"], metrics["mean_baseline"]["test_rows"])],
                      [(baseline["rmse"], baseline["test_rows"])])
    preds = md.predict_impacts(spark, sf_dir, model_dir)
    rows = preds.collect()
    assert all((r["prediction_impact"] is None) == (not r["parsed"]) for r in rows)
    labels = md.one_hot_rows(spark, sf_dir).where(F.col("split") == "train").agg(
        F.min("ImpactScore"), F.max("ImpactScore")).collect()[0]
    assert all(labels[0] <= r["prediction_impact"] <= labels[1] for r in rows if r["parsed"])
    again = {r["request_id"]: r["prediction_impact"]
             for r in md.predict_impacts(spark, sf_dir, model_dir).collect()}
    assert again == {r["request_id"]: r["prediction_impact"] for r in rows}
    assert isinstance(PipelineModel.load(model_dir), PipelineModel)


def test_forest_does_not_depend_on_how_its_rows_are_dealt(spark, small_dir, tmp_path):
    rows = md.one_hot_rows(spark, small_dir)
    errors = []
    for parts in (2, 5):
        metrics = RC.train_forest(rows.repartition(parts, "Mass"), str(tmp_path / str(parts)), trees=3, depth=4)
        errors.append(metrics.where("model = 'random_forest'").first()["rmse"])
    assert math.isclose(*errors, rel_tol=1e-9)


def test_training_rows_lie_in_feature_order(spark, small_dir):
    rows = md.one_hot_rows(spark, small_dir)
    placed = RC.placed_alike(rows)
    assert sorted(map(str, placed.collect())) == sorted(map(str, rows.collect()))
    key = lambda r: tuple((v is not None, v or 0) for v in (r.MaterialId_1_share, r.MaterialId_2_share, r.Mass))
    for part in placed.rdd.glom().collect():
        assert [key(r) for r in part] == sorted(map(key, part))


def test_like_rows_are_trained_as_few_weighted_rows(spark):
    df = spark.range(1000).select((F.col("id") % 10 == 0).cast("double").alias("x"),
                                  F.col("id").cast("double").alias("ImpactScore"))
    merged = RC.merged_alike(df, ["x"], pieces=20).collect()
    assert len(merged) == 20 and max(r.weight for r in merged) <= 1000 / 20
    for x, rows, mean in ((0.0, 900, 500.0), (1.0, 100, 495.0)):
        assert math.isclose(sum(r.weight for r in merged if r.x == x), rows)
        assert all(math.isclose(r.ImpactScore, mean) for r in merged if r.x == x)
    single = RC.merged_alike(df, ["x"], pieces=1000).collect()
    assert len(single) == 1000 and {r.weight for r in single} == {1.0}


def test_bins_part_few_values_one_by_one_and_many_evenly():
    assert RC.bin_edges([3.0, 1.0, 1.0, None, math.nan, 2.0]) == [1.5, 2.5]
    assert RC.bin_edges([float(v) for v in range(100)], bins=4) == [24.5, 49.5, 74.5]
    assert RC.bin_edges([7.0] * 5) == [] == RC.bin_edges([])
    skewed = [0.0] * 900 + [float(v) for v in range(1, 101)]
    assert RC.bin_edges(skewed, bins=10) == [0.5]


def test_a_number_that_never_changes_has_a_bin(spark):
    df = spark.createDataFrame([("a", 7.0, 1.0), ("b", 7.0, 2.0)], "md5_id string, x double, y double")
    got = RC.fit_bins(df, ["x", "y"]).transform(df).orderBy("md5_id").select("bin_x", "bin_y").collect()
    assert [tuple(r) for r in got] == [(1.0, 0.0), (1.0, 1.0)]


def test_forest_of_merged_rows_is_repeatable_and_beats_the_baseline(spark, small_dir, tmp_path):
    rows = md.one_hot_rows(spark, small_dir)
    errors = []
    for parts in (2, 5):
        path = str(tmp_path / str(parts))
        metrics = {r.model: r.rmse for r in RC.train_forest(
            rows.repartition(parts, "Mass"), path, trees=3, depth=4, pieces=50).collect()}
        assert metrics["random_forest"] < metrics["mean_baseline"]
        errors.append(metrics["random_forest"])
    assert math.isclose(*errors, rel_tol=1e-9)
    scored = RC.predict(path, rows.where("split = 'test'")).select(F.col("ImpactScore").alias("label"), "prediction")
    assert math.isclose(RC.regression_metrics(scored, "saved").first().rmse, errors[-1], rel_tol=1e-9)
