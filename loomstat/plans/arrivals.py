"""Merging one newly arrived result file into the stored documents and their statistics.

A file concerns few product types.  Only its own documents are written to the documents table, and only
the product types that it touches are computed anew in the statistics tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators.joins import join_null_safe
from loomstat.plans.maintenance import (change_documents, load_documents, rows_of, write_documents,
                                        write_statistics)
from loomstat.schemas import OVERALL_SCORE
from loomstat.session import materialize, run_dir
from loomstat.sources import versioned as V
from loomstat.sources.tables import GARMENT_SCORES, read_table


def merge_file(arrived: DataFrame, root: str, load: str) -> DataFrame:
    """Merges the delivered rows `arrived` into `root`/documents and `root`/statistics.

    Returns one row per product type held before or after: its `documents`, how many of them were
    `added` or `replaced`, their median overall score, and whether the file `touched` it.

    `load` identifies the file; merging it again changes nothing and returns the same report.  Which keys
    were stored before is written first and the report last, so a merge that failed half-way is completed
    by calling it again.  A missing table starts empty.
    """
    spark = arrived.sparkSession
    table, statistics = os.path.join(root, "documents"), os.path.join(root, "statistics")
    own = os.path.join(root, "merges", hashlib.sha256(load.encode()).hexdigest())
    keys, report = os.path.join(own, "keys"), os.path.join(own, "report")
    if V.latest_version(spark, report) is None:
        batch = materialize(D.documents(arrived), "arrived")
        if V.latest_version(spark, table) is None:
            write_documents(batch.where("false"), table, [])
        before = rows_of(V.read_current(spark, table), batch)
        merged = materialize(D.merge_documents(before, batch), "merged")
        if V.latest_version(spark, keys) is None:
            V.write_version(_compare(before, merged), keys)
        if load not in V.applied_loads(spark, table):
            change_documents(merged, table, loads=[load])
        changes = _changes_by_type(V.read_current(spark, keys))
        docs = V.read_current(spark, table)
        write_statistics(docs, statistics, changes.select("product_id"))
        V.write_version(_report(docs, changes, V.read_current(
            spark, os.path.join(statistics, "stats_impacts"))), report)
    return V.read_current(spark, report)


def _compare(before: DataFrame, merged: DataFrame) -> DataFrame:
    """Each key of the file with its product type, whether it was stored, and its type then."""
    held = before.select("md5_id", F.col("product_id").alias("type_before"), F.lit(True).alias("held"))
    return join_null_safe(merged.select("md5_id", "product_id"), held, ["md5_id"], "left").select(
        "md5_id", "product_id", "type_before", F.coalesce("held", F.lit(False)).alias("stored"))


def _changes_by_type(keys: DataFrame) -> DataFrame:
    now = keys.select("product_id", (~F.col("stored")).alias("added"), F.col("stored").alias("replaced"))
    then = keys.where("stored").select("type_before", F.lit(False), F.lit(False))
    return now.union(then).groupBy("product_id").agg(
        F.count_if("added").alias("added"), F.count_if("replaced").alias("replaced"))


def _report(docs: DataFrame, changes: DataFrame, stats: DataFrame) -> DataFrame:
    """The three tables joined by product type; a null type is a group like any other."""
    none, unknown = F.lit(0).cast("long"), F.lit(None).cast("double")
    held = docs.groupBy("product_id").agg(F.count(F.lit(1)).alias("documents")).select(
        "product_id", "documents", none.alias("added"), none.alias("replaced"),
        unknown.alias("ecs_median"), F.lit(False).alias("touched"))
    changed = changes.select("product_id", none, "added", "replaced", unknown, F.lit(True))
    medians = stats.where(F.col("impact_type") == OVERALL_SCORE).select(
        "product_id", none, none, none, "median", F.lit(False))
    return held.union(changed).union(medians).groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("documents", "added", "replaced")],
        F.max("ecs_median").alias("ecs_median"), F.bool_or("touched").alias("touched"))


def merge_result_file(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Merges the newest result file into what all others delivered.

    The newest file has the greatest name.  A kept `root` takes only files that it lacks: the others are
    loaded, with their statistics, where it has no documents yet.
    """
    root = root or run_dir(spark, "merge-file")
    raw = read_table(spark, tables, GARMENT_SCORES)
    newest = raw.agg(F.max("source_file")).first()[0]
    arrives = F.col("source_file").eqNullSafe(F.lit(newest)) & F.col("source_file").isNotNull()
    table = os.path.join(root, "documents")
    if V.latest_version(spark, table) is None:
        load_documents(raw.where(~arrives), table, f"before {newest}")
    if V.latest_version(spark, os.path.join(root, "statistics", "stats_ranking")) is None:
        write_statistics(V.read_current(spark, table), os.path.join(root, "statistics"))
    return merge_file(raw.where(arrives), root, newest or "")


# Reference SQL (DuckDB dialect).
MERGE_RESULT_FILE_SQL = """
WITH newest AS (SELECT max(source_file) AS name FROM garment_scores),
delivered AS (SELECT g.*, g.inputs.product.id AS product_id,
                     coalesce(source_file = (SELECT name FROM newest), false) AS arrives
              FROM garment_scores g),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC NULLS LAST,
             scored_at DESC NULLS LAST, daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS place,
         row_number() OVER (PARTITION BY md5_id, arrives ORDER BY source_file DESC NULLS LAST,
             scored_at DESC NULLS LAST, daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS own_place,
         bool_or(arrives) OVER (PARTITION BY md5_id) AS in_file,
         bool_or(NOT arrives) OVER (PARTITION BY md5_id) AS stored
  FROM delivered),
rows_by_type AS (
  SELECT product_id, 1 AS documents, impacts.ecs AS ecs, in_file AND NOT stored AS added,
         in_file AND stored AS replaced, in_file AS touched FROM ranked WHERE place = 1
  UNION ALL
  SELECT product_id, 0, NULL, false, false, in_file FROM ranked WHERE NOT arrives AND own_place = 1)
SELECT product_id, CAST(sum(documents) AS BIGINT) AS documents, count(*) FILTER (added) AS added,
       count(*) FILTER (replaced) AS replaced, quantile_disc(ecs, 0.5) AS ecs_median,
       bool_or(touched) AS touched
FROM rows_by_type GROUP BY product_id"""
