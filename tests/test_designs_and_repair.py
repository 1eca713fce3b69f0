"""Designs across countries, low-cost variants, content keys, and repaired request names."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F
from loomstat.operators import repair
from loomstat.plans import designs
from loomstat.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_designs_match_reference_sql(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(designs.sourcing_savings(spark, tables), tables, designs.SOURCING_SAVINGS_SQL)
    assert_same_rows(designs.low_cost_effect(spark, tables), tables, designs.LOW_COST_EFFECT_SQL)


def garments(spark, small_dir, folder, rows):
    """A landing table of copies of one garment with other keys, countries, scores and steps."""
    one = read_table(spark, small_dir, "garment_scores").where("inputs.product IS NOT NULL").first().asDict(True)
    made = []
    for key, country, ecs, steps, materials in rows:
        copy = json.loads(json.dumps(one, default=str)) | {"md5_id": key, "scored_at": one["scored_at"]}
        copy["impacts"]["ecs"], copy["inputs"]["disabledSteps"] = float(ecs), steps
        for role in designs.ROLES:
            copy["inputs"][role]["code"] = country
        copy["inputs"]["materials"] = [
            {"material": {"id": m, "name": m}, "share": 0.5, "country": None} for m in materials]
        made.append(copy)
    schema = read_table(spark, small_dir, "garment_scores").schema
    spark.createDataFrame(made, schema).write.parquet(f"{folder}/garment_scores.parquet")
    return str(folder)


def test_savings_and_low_cost_effect_by_hand(spark, small_dir, tmp_path):
    tables = garments(spark, small_dir, tmp_path, [
        ("a", "X", 100, None, "pq"), ("b", "Y", 200, None, "qp"), ("c", "Y", 150, [], "pq"), ("d", "X", 100, [], "qp"),
        ("e", "Z", 150, None, "pq"), ("f", "X", 80, ["use"], "pq"), ("g", "Z", 120, ["use"], "pq")])
    rows = {r.low_cost: r for r in designs.sourcing_savings(spark, tables).collect()}
    assert tuple(rows[False])[4:9] == (3, "X", 100, "Y", 150) and rows[False].best_md5_id == "a"
    assert tuple(rows[True])[4:9] == (2, "X", 80, "Z", 120) and abs(rows[True].saving - 1 / 3) < 1e-12
    effect = designs.low_cost_effect(spark, tables).first()
    assert tuple(effect)[1:4] == (2, 125, 100) and abs(effect.mean_change + 0.2) < 1e-12


def test_names_are_repaired_or_reported(spark):
    members = spark.createDataFrame([
        ("product", "écharpe"), ("product", "Coat"), ("product", "coat"), ("process", "weaving"),
        ("country", "FR"), ("fibre", "Wool")], "dimension string, member string").selectExpr(
            "dimension", "member").groupBy("dimension", repair.folded(F.col("member")).alias("name")).agg(
                {"member": "collect_list"}).withColumnRenamed("collect_list(member)", "members")
    members = members.selectExpr("dimension", "name", "array_sort(members) AS members")

    def body(product, fibre="Wool", country="FR"):
        return json.dumps({"product": product, "fabricProcess": " WEAVING", "mass": 1, "note": None,
                           "countrySpinning": country, "countryFabric": "FR", "countryDyeing": "FR",
                           "countryMaking": "fr ", "materials": [{"id": fibre, "share": 1, "country": None}]})

    bodies = [body(" ÉCHARPE "), body("coat"), body("COAT"), body("Coat"), body("hat", "wool", "DE"),
              body("coat").replace('[{"id": "Wool", "share": 1, "country": null}]', "[]")]
    asked = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    rows = {r.request_id: r for r in repair.repair(asked, members).collect()}
    assert [rows[i].repaired for i in range(6)] == [3, 2, 3, 2, 3, 2]
    assert [json.loads(rows[i].body)["product"] for i in range(4)] == ["écharpe", "coat", "Coat", "Coat"]
    assert rows[4].unknown_names == ["hat", "DE"] and rows[4].md5_id is None
    assert rows[2].md5_id == rows[3].md5_id != rows[1].md5_id
    again = repair.repair(spark.createDataFrame([(i, r.body) for i, r in rows.items()], asked.schema), members)
    assert all(r.repaired == 0 and r.md5_id == rows[r.request_id].md5_id for r in again.collect())
