"""Jobs that compare scored garments of one design: across countries, with their low-cost variants, and
under one key."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.hashing import request_hash
from loomstat.operators import documents as D
from loomstat.plans.maintenance import write_documents
from loomstat.session import run_dir
from loomstat.sources import versioned as V
from loomstat.sources.tables import GARMENT_SCORES, read_table

ROLES = ("countrySpinning", "countryFabric", "countryDyeing", "countryMaking")


def _codes() -> list[Column]:
    return [F.col(f"inputs.{role}.code").alias(role) for role in ROLES]


def _scored(spark: SparkSession, tables: str) -> DataFrame:
    """Current documents with a product and an overall score, as flat design columns."""
    narrow = D.inputs_subset("mass", "materials", "fabricProcess", "disabledSteps", *ROLES)
    docs = D.documents(read_table(spark, tables, GARMENT_SCORES), ["impacts", "inputs"], narrow)
    blend = F.transform("inputs.materials", lambda m: F.struct(m["material"]["id"].alias("id"), m["share"].alias("share")))
    return docs.select("md5_id", "product_id", F.col("impacts.ecs").alias("ecs"), "inputs.mass",
                       "inputs.fabricProcess", blend.alias("blend"), "inputs.disabledSteps", *_codes()
                       ).where("product_id IS NOT NULL AND ecs IS NOT NULL")


def sourcing_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Per garment design scored in several countries: the best and the worst, and what moving saves.

    A design ignores the order of its materials.  Only garments made in one country from fibre to seam
    count.  Both steps are aggregates that combine in every task, so no design is gathered.
    """
    one_country = F.lit(True)
    for role in ROLES[1:]:
        one_country &= F.col(role) == F.col(ROLES[0])
    design = ["product_id", "mass", "fabricProcess", "blend", "low_cost"]
    countries = (_scored(spark, tables).where(one_country).withColumns({
        "blend": F.array_sort("blend"),
        "low_cost": F.coalesce(F.array_contains("disabledSteps", "use"), F.lit(False))})
        .groupBy(*design, F.col(ROLES[0]).alias("country"))
        .agg(F.min(F.struct("ecs", "md5_id")).alias("lowest")))
    compared = countries.groupBy(*design).agg(
        F.count(F.lit(1)).alias("countries"),
        F.min(F.struct("lowest.ecs", "lowest.md5_id", "country")).alias("best"),
        F.min(F.struct((-F.col("lowest.ecs")).alias("below"), "lowest.md5_id", "country", "lowest.ecs")).alias("worst"))
    return compared.where("countries >= 2").select(
        F.col("best.md5_id").alias("best_md5_id"), "product_id", "mass", "low_cost", "countries",
        F.col("best.country").alias("best_country"), F.col("best.ecs").alias("best_ecs"),
        F.col("worst.country").alias("worst_country"), F.col("worst.ecs").alias("worst_ecs"),
        (1 - F.try_divide("best.ecs", "worst.ecs")).alias("saving"))


def low_cost_effect(spark: SparkSession, tables: str) -> DataFrame:
    """How the low-cost variant of a garment scores against its baseline, per product type.

    The two have different request hashes, so they are paired by what they are made of and where.
    """
    steps = F.col("disabledSteps")
    baseline = F.when(F.coalesce(F.size(steps), F.lit(0)) <= 0, F.col("ecs"))
    variant = F.when(steps == F.array(F.lit("use")), F.col("ecs"))
    pairs = (_scored(spark, tables).groupBy("product_id", "mass", "fabricProcess", "blend", *ROLES)
             .agg(F.avg(baseline).alias("baseline"), F.avg(variant).alias("variant"))
             .where("baseline IS NOT NULL AND variant IS NOT NULL"))
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("garments"), F.avg("baseline").alias("baseline_ecs"),
        F.avg("variant").alias("low_cost_ecs"),
        F.avg(F.try_divide("variant", "baseline") - 1).alias("mean_change"))


def request_of(inputs: Column) -> Column:
    """The scoring request that a document's inputs answer."""
    steps = inputs["disabledSteps"]
    return F.struct(
        inputs["mass"].alias("mass"),
        F.transform(inputs["materials"], lambda m: F.named_struct(
            F.lit("id"), m["material"]["id"], F.lit("share"), m["share"], F.lit("country"), m["country"])
            ).alias("materials"),
        inputs["product"]["id"].alias("product"), *[inputs[role]["code"].alias(role) for role in ROLES],
        inputs["fabricProcess"].alias("fabricProcess"), inputs["airTransportRatio"].alias("airTransportRatio"),
        F.when(F.size(steps) > 0, steps).alias("disabledSteps"))


def _falling(text: Column) -> Column:
    """A text that sorts the other way round than `text` does."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def with_content_keys(docs: DataFrame) -> DataFrame:
    """`docs` keyed by the hash of the request that their inputs answer, one row per key.

    Of several documents the latest delivered stays, at equal times the one with the smallest old key:
    `previous_md5_id`.  `merged` tells how many there were.  A document without a product keeps its key.
    """
    key = F.when(D.product_id_of().isNull(), F.col("md5_id")).otherwise(request_hash(F.to_json("request")))
    columns = [c for c in docs.columns if c not in ("md5_id", "delivered_rows", "previous_md5_id", "merged")]
    row = F.struct(F.col("md5_id").alias("previous_md5_id"), *columns)
    latest = F.struct("source_file", "scored_at", _falling(F.col("md5_id")))
    merged = docs.withColumn("request", request_of(F.col("inputs"))).withColumn("key", key).groupBy("key").agg(
        F.max_by(row, latest).alias("row"), F.sum("delivered_rows").alias("delivered_rows"),
        F.count(F.lit(1)).alias("merged"))
    return merged.select(F.col("key").alias("md5_id"), "row.*", "delivered_rows", "merged")


def rekey_documents(spark: SparkSession, tables: str, table_dir: str | None = None) -> DataFrame:
    """Writes the documents table under keys computed from each garment's own content.

    Older loads hashed requests another way, so one garment could be stored, and counted, twice.
    """
    table_dir = table_dir or os.path.join(run_dir(spark, "rekeyed"), "documents")
    write_documents(with_content_keys(D.documents(read_table(spark, tables, GARMENT_SCORES))), table_dir)
    return V.read_current(spark, table_dir).select(
        "md5_id", F.col("merged").alias("documents"), "previous_md5_id", F.col("impacts.ecs").alias("ecs"))


# Reference SQL (DuckDB dialect).
_SCORED = """
WITH documents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT g.*, row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST)
           AS _rn FROM garment_scores g)
  WHERE _rn = 1),
scored AS (
  SELECT md5_id, inputs.product.id AS product_id, impacts.ecs AS ecs, inputs.mass AS mass,
         inputs.fabricProcess AS process, inputs.disabledSteps AS steps,
         list_transform(inputs.materials, lambda m: {'id': m.material.id, 'share': m.share}) AS blend,
         inputs.countrySpinning.code AS spinning, inputs.countryFabric.code AS fabric,
         inputs.countryDyeing.code AS dyeing, inputs.countryMaking.code AS making
  FROM documents WHERE inputs.product.id IS NOT NULL AND impacts.ecs IS NOT NULL)"""

SOURCING_SAVINGS_SQL = f"""{_SCORED},
designs AS (
  SELECT product_id, mass, process, list_sort(blend) AS blend,
         coalesce(list_contains(steps, 'use'), false) AS low_cost, spinning AS country, ecs, md5_id
  FROM scored WHERE spinning = fabric AND fabric = dyeing AND dyeing = making),
lowest AS (
  SELECT * FROM designs QUALIFY row_number() OVER (
    PARTITION BY product_id, mass, process, blend, low_cost, country ORDER BY ecs, md5_id) = 1),
placed AS (
  SELECT *, row_number() OVER (best ROWS UNBOUNDED PRECEDING) AS b,
         row_number() OVER (worst ROWS UNBOUNDED PRECEDING) AS w
  FROM lowest WINDOW
    best AS (PARTITION BY product_id, mass, process, blend, low_cost ORDER BY ecs, md5_id),
    worst AS (PARTITION BY product_id, mass, process, blend, low_cost ORDER BY ecs DESC, md5_id))
SELECT max(md5_id) FILTER (b = 1) AS best_md5_id, product_id, mass, low_cost, count(*) AS countries,
       max(country) FILTER (b = 1) AS best_country, max(ecs) FILTER (b = 1) AS best_ecs,
       max(country) FILTER (w = 1) AS worst_country, max(ecs) FILTER (w = 1) AS worst_ecs,
       1 - max(ecs) FILTER (b = 1) / nullif(max(ecs) FILTER (w = 1), 0) AS saving
FROM placed GROUP BY product_id, mass, process, blend, low_cost HAVING count(*) >= 2"""

LOW_COST_EFFECT_SQL = f"""{_SCORED},
pairs AS (
  SELECT product_id, avg(ecs) FILTER (steps IS NULL OR len(steps) = 0) AS baseline,
         avg(ecs) FILTER (steps = ['use']) AS variant
  FROM scored GROUP BY product_id, mass, process, blend, spinning, fabric, dyeing, making
  HAVING baseline IS NOT NULL AND variant IS NOT NULL)
SELECT product_id, count(*) AS garments, avg(baseline) AS baseline_ecs, avg(variant) AS low_cost_ecs,
       avg(variant / nullif(baseline, 0) - 1) AS mean_change
FROM pairs GROUP BY product_id"""
