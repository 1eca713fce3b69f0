"""Newly scored garments beside those of their product type that were scored so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators import requests as R
from loomstat.operators.joins import sized_side
from loomstat.operators.maintenance import documents_from_responses
from loomstat.operators.stats import impacts_long
from loomstat.plans.intake import document_schema
from loomstat.session import materialize
from loomstat.sources.tables import GARMENT_SCORES, SCORE_REQUESTS, SCORE_RESPONSES, read_table

_GROUP = ("product_id", "impact_type")
_BEFORE, _PEER, _AFTER = 0, 1, 2  # places among rows of equal value


def counts_below(values: DataFrame, points: DataFrame) -> DataFrame:
    """`points` (`product_id`, `impact_type`, `value`) with `lower` and `up_to`, the `values` of their group
    that are smaller, and smaller or equal, and `all`, those there are.

    Values and points are sorted together over the whole table and counted from its start, so a group of any
    size spreads over many tasks.  Equal values are counted before they are sorted.
    """
    peers = values.groupBy(*_GROUP, "value").agg(F.count(F.lit(1)).alias("n"))
    marks = points.select(*_GROUP, "value").distinct().select(
        "*", F.lit(0).cast("long").alias("n"), F.explode(F.array(F.lit(_BEFORE), F.lit(_AFTER))).alias("place"))
    order = (*_GROUP, "value", "place")
    placed = materialize(
        peers.withColumn("place", F.lit(_PEER)).unionByName(marks).repartitionByRange(*order)
        .sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "sorted-values"
        ).withColumn("task", F.shiftright("id", 33))
    # One row per task and group: how many values of a group lie in earlier tasks.
    parts = placed.groupBy("task", *_GROUP).agg(F.sum("n").alias("part"))
    earlier = Window.partitionBy(*_GROUP).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("task", *_GROUP, F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("start"),
                          F.sum("part").over(Window.partitionBy(*_GROUP)).alias("all"))
    in_task = Window.partitionBy("task", *_GROUP).orderBy("id")
    counted = placed.withColumn("so_far", F.sum("n").over(in_task)).where(F.col("place") != _PEER)
    below = counted.join(sized_side(starts), ["task", *_GROUP]).groupBy(*_GROUP, "value").agg(
        F.min(F.col("start") + F.col("so_far")).alias("lower"),
        F.max(F.col("start") + F.col("so_far")).alias("up_to"), F.first("all").alias("all"))
    return points.join(sized_side(below), [*_GROUP, "value"])


def compare_with_peers(spark: SparkSession, tables: str) -> DataFrame:
    """For each newly scored garment and indicator, how many garments of its product type score lower and
    how many higher.  A garment stored under the request's own hash is no peer."""
    raw = read_table(spark, tables, GARMENT_SCORES)
    answers = read_table(spark, tables, SCORE_RESPONSES).where("status = 200").select("request_id", "document")
    asked = R.valid_with_hash(read_table(spark, tables, SCORE_REQUESTS)).select("request_id", "md5_id")
    new = materialize(documents_from_responses(asked.join(answers, "request_id"), document_schema(raw)).select(
        "request_id", "md5_id", "product_id", "impacts").where("product_id IS NOT NULL"), "new-garments")
    points = impacts_long(new, ("request_id", "md5_id", "product_id")).where("value IS NOT NULL")

    docs = materialize(D.documents(raw, ["impacts"]).join(
        sized_side(new.select("product_id").distinct()), "product_id", "left_semi"), "peers")
    values = impacts_long(docs).where("value IS NOT NULL")
    own = sized_side(impacts_long(docs.join(sized_side(new.select("md5_id").distinct()), "md5_id", "left_semi"))
                     .where("value IS NOT NULL").withColumnRenamed("value", "own"))
    found = counts_below(values, points).join(own, ["md5_id", *_GROUP], "left")

    def without_own(count, counts_own):
        return count - F.when(counts_own, 1).otherwise(0)

    # A product type without documents has no peers, but its points are counted all the same.
    return found.select(
        "request_id", "impact_type", "product_id", "value",
        without_own(F.col("all"), F.col("own").isNotNull()).alias("peers"),
        without_own(F.col("lower"), F.col("own") < F.col("value")).alias("lower"),
        without_own(F.col("all") - F.col("up_to"), F.col("own") > F.col("value")).alias("higher")
    ).withColumn("share_lower", F.try_divide(F.col("lower"), F.col("peers")))
