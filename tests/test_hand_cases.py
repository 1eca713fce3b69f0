"""Small hand-computed cases for the statistics operators."""

from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators import stats as S
from loomstat.schemas import INDICATOR_CODES, INDICATORS


def _impacts(spark, rows, codes=INDICATOR_CODES):
    """Documents (md5_id, product_id, impacts) with every indicator set from a dict."""
    struct = ", ".join(f"`{c}` double" for c in codes)
    data = [(k, p, tuple(vals.get(c) for c in codes)) for k, p, vals in rows]
    df = spark.createDataFrame(data, f"md5_id string, product_id string, impacts struct<{struct}>")
    return df.withColumn("impacts", D.normalized_impacts())


def test_indicators_are_renamed_by_name(spark):
    shuffled = tuple(reversed(INDICATOR_CODES))
    docs = _impacts(spark, [("k", "p", {"etf": 1.9, "etf-c": 2.5, "ecs": 7.0})], shuffled)
    row = docs.select("impacts.*").collect()[0]
    assert (row["etf"], row["etf_c"], row["ecs"]) == (1.9, 2.5, 7.0)
    assert list(row.asDict()) == list(INDICATORS)


def _long(spark, groups):
    rows = [(f"{p}-{i}", p, "ecs", float(v)) for p, vals in groups.items()
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "md5_id string, product_id string, impact_type string, "
                                       "value double")


def test_distribution_and_fences(spark):
    stats = S.impact_stats(_long(spark, {"p": [1, 2, 3, 4, 100]})).collect()[0]
    assert (stats["q1"], stats["median"], stats["q3"], stats["mean"]) == (2, 3, 4, 22)
    assert (stats["lower_fence"], stats["upper_fence"]) == (-1, 7)


def _outliers(spark, groups, inclusive):
    long = _long(spark, groups)
    for name in ("mass", "fabric_process", "country_fabric", "country_making"):
        long = long.withColumn(name, F.lit(None).cast("string"))
    long = long.withColumn("mass", F.col("mass").cast("double"))
    return S.impact_outliers(long, S.impact_stats(long), inclusive).collect()


def test_outliers_cover_every_product_type(spark):
    got = _outliers(spark, {"a": [1, 2, 3, 4, 100], "b": [1, 2, 3, 4, 100]}, True)
    assert sorted((r["product_id"], r["value"]) for r in got) == [("a", 100), ("b", 100)]


def test_inclusive_and_strict_fences(spark):
    assert [r["value"] for r in _outliers(spark, {"a": [1, 2, 3, 4, 7]}, True)] == [7]
    assert _outliers(spark, {"a": [1, 2, 3, 4, 7]}, False) == []
    assert len(_outliers(spark, {"a": [5, 5, 5]}, True)) == 3
    assert _outliers(spark, {"a": [5, 5, 5]}, False) == []


def test_country_roles_inner_and_full(spark):
    docs = spark.createDataFrame(
        [("k1", "p", ("A",), ("A",)), ("k2", "p", ("A",), ("B",)), ("k3", "p", ("C",), ("A",))],
        "md5_id string, product_id string, fabric struct<name: string>, "
        "making struct<name: string>")
    docs = docs.select("md5_id", "product_id", F.struct(
        F.col("fabric").alias("countryFabric"), F.col("making").alias("countryMaking"))
        .alias("inputs"))
    inner = [tuple(r)[1:] for r in S.country_role_stats(docs, "inner").collect()]
    assert inner == [("A", 2, 2, 3)]
    full = sorted(tuple(r)[1:] for r in S.country_role_stats(docs, "full").collect())
    assert full == [("A", 2, 2, 3), ("B", 0, 1, 3), ("C", 1, 0, 3)]


def test_ranking_of_twelve_garments(spark):
    docs = _impacts(spark, [(f"k{i:02d}", "p", {"ecs": float(i)}) for i in range(12)])
    docs = docs.withColumn("inputs", F.struct(F.struct(
        F.col("product_id").alias("id"), F.lit("P").alias("name")).alias("product")))
    ranking = S.impact_ranking(docs).collect()
    assert len(ranking) == 22
    both = {r["md5_id"] for r in ranking if r["ranking"] == "highest_impact"} & \
        {r["md5_id"] for r in ranking if r["ranking"] == "lowest_impact"}
    assert len(both) == 10
    top = [r for r in ranking if r["ranking"] == "highest_impact" and r["position"] == 1][0]
    assert top["ecs"] == 11.0


def test_row_mean_skips_nulls(spark):
    docs = _impacts(spark, [("k1", "p", {"acd": 2.0, "cch": None, "ecs": 4.0}),
                            ("k2", "p", {})])
    got = {r["md5_id"]: (r["non_null"], r["row_mean"]) for r in S.row_mean(docs).collect()}
    assert got == {"k1": (2, 3.0), "k2": (0, None)}


def test_all_null_indicator_group_still_has_a_row(spark):
    long = spark.createDataFrame([("k1", "p", "etf_c", None), ("k2", "p", "etf_c", None)],
                                 "md5_id string, product_id string, impact_type string, "
                                 "value double")
    row = S.impact_stats(long).collect()
    assert len(row) == 1 and row[0]["q1"] is None and row[0]["upper_fence"] is None
