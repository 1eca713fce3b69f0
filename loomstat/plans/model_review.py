"""Jobs around the trained overall-score model: what it relies on, and which model is in production."""

from __future__ import annotations

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.ml import recipes as RC
from loomstat.operators.numbering import numbered
from loomstat.plans import models
from loomstat.plans.maintenance import DECEMBER
from loomstat.schemas import LABEL, NUMERIC_FEATURES, STRING_FEATURES
from loomstat.session import materialize, run_dir
from loomstat.sources import versioned as V
from loomstat.sources.tables import GARMENT_SCORES, read_table

FEATURES = STRING_FEATURES + NUMERIC_FEATURES
CURRENT, CANDIDATE = "current", "candidate"


def _shuffles(rows: int) -> list[tuple[int, int]]:
    """For each feature a multiplier and a shift that permute the numbers below `rows`."""
    found = []
    for number in range(1, len(FEATURES) + 1):
        factor = 0x9E3779B1 * number % min(max(rows, 1), 1 << 30) or 1
        while math.gcd(factor, rows) > 1:
            factor += 1
        found.append((factor, 0x85EBCA6B * number % max(rows, 1)))
    return found


def scrambled_errors(test: DataFrame, model_dir: str) -> DataFrame:
    """The saved model's error on `test` rows, and its error with each feature's values permuted.

    Rows are numbered in random order once, and each feature takes its value from another number, so the
    permutation is the same on every run and needs one join for all features.  Errors are summed as
    decimals, which add up alike in any order: a feature that matters not at all keeps the exact error.
    """
    placed = materialize(numbered(test.select("md5_id", LABEL, *FEATURES),
                                  F.xxhash64(F.lit("scramble"), "md5_id"), F.col("md5_id")), "test-rows")
    rows, largest = placed.agg(F.count(F.lit(1)), F.max(F.abs(LABEL))).first()
    unit = float(largest or 1.0) ** 2
    sources = [F.struct(F.lit(None).cast("string").alias("feature"), F.col("position").alias("source"))]
    sources += [F.struct(F.lit(c).alias("feature"), ((F.col("position") * a + b) % max(rows, 1)).alias("source"))
                for c, (a, b) in zip(FEATURES, _shuffles(rows))]
    other = placed.select(F.col("position").alias("source"), F.struct(*FEATURES).alias("other"))
    mixed = (placed.withColumn("s", F.explode(F.array(*sources))).select(LABEL, *FEATURES, "s.*")
             .join(other, "source").select("feature", LABEL, *[
                 F.when(F.col("feature") == c, F.col("other")[c]).otherwise(F.col(c)).alias(c) for c in FEATURES])
             .sortWithinPartitions(*NUMERIC_FEATURES, *STRING_FEATURES))  # like rows take the same way through the trees
    error = F.pow(F.col("prediction") - F.col(LABEL), F.lit(2)) / unit
    sums = materialize(PipelineModel.load(model_dir).transform(mixed).groupBy("feature").agg(
        F.sqrt(F.sum(error.cast("decimal(38,20)")).cast("double") / rows * unit).alias("rmse")), "errors")
    whole = sums.where("feature IS NULL").select("rmse")
    return sums.where("feature IS NOT NULL").withColumnRenamed("rmse", "scrambled_rmse").crossJoin(
        F.broadcast(whole)).select("feature", F.lit(rows).cast("long").alias("test_rows"), "rmse", "scrambled_rmse")


def explain_impact_model(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """How much the saved model's error grows when each feature is scrambled; the model is trained first
    only if none was saved for these tables."""
    model_dir = model_dir or os.path.join(models.model_home(spark, tables), "impact_model")
    if not V.path_exists(spark, os.path.join(model_dir, "metadata")):
        models.train_impact_model(spark, tables, model_dir)
    errors = scrambled_errors(models.one_hot_rows(spark, tables).where("split = 'test'"), model_dir)
    order = Window.orderBy(F.desc("scrambled_rmse"), "feature")  # one row per feature
    return errors.withColumn("rank", F.row_number().over(order))


def promote_model(spark: SparkSession, tables: str, home: str | None = None) -> DataFrame:
    """Retrains the model after December's load; it goes into production only if it beats the one in use.

    Under `home`, both models are saved with their metrics, and the table `production` names the one that
    `predict_in_production` loads.  An equal error keeps the current model.
    """
    home = home or run_dir(spark, "promotion")
    rows = models.one_hot_rows(spark, tables)
    late = read_table(spark, tables, GARMENT_SCORES).groupBy("md5_id").agg(
        F.max("source_file").alias("last")).where(F.col("last").startswith(DECEMBER)).select("md5_id")
    earlier = materialize(rows.where("split = 'test'").unionByName(
        rows.where("split = 'train'").join(late, "md5_id", "left_anti").select(*rows.columns)), "earlier-rows")
    found = {}
    for name, labelled in ((CURRENT, earlier), (CANDIDATE, rows)):
        counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
        rmse = None
        if counts.get("train"):
            metrics = RC.train_forest(labelled, os.path.join(home, name))
            rmse = metrics.where("model = 'random_forest'").first()["rmse"]
        found[name] = (counts.get("train", 0), counts.get("test", 0), rmse)
    return _promote(spark, home, found)


def _promote(spark: SparkSession, home: str, found: dict[str, tuple]) -> DataFrame:
    """Marks the better of the two models, in one step, as the one in production."""
    current, candidate = found[CURRENT], found[CANDIDATE]
    better = not current[0] or (None not in (current[2], candidate[2]) and candidate[2] < current[2])
    chosen = CANDIDATE if better else CURRENT
    result = spark.createDataFrame(
        [(name, *values, name == chosen) for name, values in found.items()],
        "model string, train_rows long, test_rows long, rmse double, in_production boolean")
    V.write_version(result, os.path.join(home, "production"))
    return result


def predict_in_production(spark: SparkSession, tables: str, home: str) -> DataFrame:
    """Scores prediction requests with the model that `promote_model` put into production."""
    marked = V.read_current(spark, os.path.join(home, "production")).where("in_production").first()
    return models.predict_impacts(spark, tables, os.path.join(home, marked["model"]))
