"""Feature-row jobs against their reference SQL, and split/sample laws."""

import pytest
from pyspark.sql import functions as F

from loomstat.operators import features as X
from loomstat.plans import features as fe
from tests.conftest import assert_same_rows

CASES = [
    (fe.flatten_features, fe.FLATTEN_FEATURES_SQL),
    (fe.fill_second_material, fe.FILL_SECOND_MATERIAL_SQL),
    (fe.null_counts, fe.NULL_COUNTS_SQL),
    (fe.describe_features, fe.DESCRIBE_FEATURES_SQL),
    (fe.train_test_split, fe.TRAIN_TEST_SPLIT_SQL),
    (fe.sample_documents, fe.SAMPLE_DOCUMENTS_SQL),
    (fe.label_moments, fe.LABEL_MOMENTS_SQL),
    (fe.mean_baseline, fe.MEAN_BASELINE_SQL),
    (fe.evaluate_baseline, fe.EVALUATE_BASELINE_SQL),
    (fe.export_feature_csv, fe.EXPORT_FEATURE_CSV_SQL),
    (fe.read_feature_csv, fe.READ_FEATURE_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_split_does_not_depend_on_partitioning(spark, sf_dir):
    rows = fe.feature_rows(spark, sf_dir).where(F.col("ImpactScore").isNotNull())
    a = X.with_split(rows.repartition(1)).select("md5_id", "split")
    b = X.with_split(rows.repartition(7)).select("md5_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == rows.count()


def test_baseline_metrics_hand_case(spark):
    # train labels 1, 3; test labels 2, 4: prediction 2, rmse sqrt(2), r2 -1
    rows = spark.createDataFrame(
        [("a", 1.0, "train"), ("b", 3.0, "train"), ("c", 2.0, "test"), ("d", 4.0, "test")],
        "md5_id string, ImpactScore double, split string")
    preds = X.mean_baseline(rows)
    assert {r["prediction"] for r in preds.collect()} == {2.0}
    m = X.regression_metrics(preds, "mean_baseline").collect()[0]
    assert m["test_rows"] == 2 and abs(m["rmse"] - 2 ** 0.5) < 1e-12 and m["r2"] == -1.0


def test_flatten_material_slots(spark):
    docs = spark.createDataFrame(
        [("k0", []), ("k1", [(("m1",), 1.0)]), ("k2", [(("m1",), 0.6), (("m2",), 0.4)]),
         ("k3", [(("m1",), 0.5), (("m2",), 0.3), (("m3",), 0.2)])],
        "md5_id string, materials array<struct<material: struct<id: string>, share: double>>")
    docs = docs.select("md5_id", F.struct(F.col("materials")).alias("inputs"),
                       F.struct(F.lit(1.0).alias("ecs")).alias("impacts"))
    got = {r["md5_id"]: r for r in X.flatten_features(
        docs.select("md5_id", "impacts", F.struct(
            "inputs.materials", F.lit(None).cast("struct<id:string>").alias("product"),
            F.lit(None).cast("struct<code:string>").alias("countryDyeing"),
            F.lit(None).cast("struct<code:string>").alias("countryFabric"),
            F.lit(None).cast("struct<code:string>").alias("countryMaking"),
            F.lit(None).cast("string").alias("fabricProcess"),
            F.lit(None).cast("double").alias("mass"),
            F.lit(None).cast("double").alias("airTransportRatio")).alias("inputs"))).collect()}
    assert got["k0"]["MaterialId_1"] is None and got["k0"]["MaterialId_2"] is None
    assert got["k1"]["MaterialId_1"] == "m1" and got["k1"]["MaterialId_2_share"] is None
    assert (got["k3"]["MaterialId_2"], got["k3"]["MaterialId_2_share"]) == ("m2", 0.3)
