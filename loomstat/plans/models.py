"""Model jobs: fitted preprocessing tables, training, comparison and prediction."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.ml import recipes as RC
from loomstat.ml import stages as ST
from loomstat.plans.features import (INDEXED_SEED, INDEXED_TEST_FRACTION, ONE_HOT_SEED,
                                     ONE_HOT_TEST_FRACTION, labelled_split)
from loomstat.schemas import INDEXED_SLOTS, NUMERIC_FEATURES, STRING_FEATURES
from loomstat.session import materialize, run_dir, shared_dir
from loomstat.sources import versioned as V
from loomstat.sources.tables import PREDICT_REQUESTS, read_table


def _indexed(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled rows of the index-encoded recipe, written once: every fit is another pass."""
    return materialize(labelled_split(spark, tables, INDEXED_SEED, INDEXED_TEST_FRACTION, True))


def one_hot_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled rows of the one-hot recipe, written once: every fit is another pass."""
    return materialize(labelled_split(spark, tables, ONE_HOT_SEED, ONE_HOT_TEST_FRACTION,
                                      False))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def model_home(spark: SparkSession, tables: str) -> str:
    """Where models trained on one set of landing tables are kept, in the shared folder."""
    tag = hashlib.md5(os.path.abspath(tables).encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "loomstat", "models", tag)


# --- index-encoded recipe -------------------------------------------------------------------

def air_ratio_imputer(train: DataFrame):
    """Median fill of the air-transport ratio fitted on training rows (Spark ML Imputer)."""
    return Imputer(inputCols=["AirTransportRatio"], outputCols=["AirTransportRatio"],
                   strategy="median", relativeError=RC.MEDIAN_RELATIVE_ERROR).fit(train)


def impute_air_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Missing air ratios filled with the training median (rank error <= n/10,000)."""
    rows = _indexed(spark, tables)
    return air_ratio_imputer(_train(rows)).transform(rows).select(
        "md5_id", "split", "AirTransportRatio")


def category_indices(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency-ranked codes of each string feature on training rows (ties by level)."""
    train = _train(_indexed(spark, tables))
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                        for c in STRING_FEATURES])
    counts = (train.select(F.explode(stacked).alias("r")).select("r.*")
              .where(F.col("level").isNotNull())
              .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("frequency")))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), "level")
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def assemble_indexed_features(spark: SparkSession, tables: str) -> DataFrame:
    """The index-encoded feature vector (as an array) and label of every labelled row."""
    rows = _indexed(spark, tables)
    prep = RC.indexed_preprocessing().fit(_train(rows))
    return RC.assembled(prep.transform(rows))


def categorical_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values per assembled slot; at most 10 marks the slot categorical."""
    vectors = assemble_indexed_features(spark, tables)
    slots = vectors.select(F.posexplode("features").alias("slot", "value")).where(
        F.col("value").isNotNull())
    distinct = slots.select("slot", "value").distinct().groupBy("slot").agg(
        F.count(F.lit(1)).alias("distinct_values"))
    names = spark.createDataFrame(list(enumerate(INDEXED_SLOTS)), "slot int, feature string")
    return (names.join(distinct, "slot", "left")
            .select("slot", "feature", F.coalesce("distinct_values", F.lit(0))
                    .alias("distinct_values"))
            .withColumn("categorical", F.col("distinct_values") <= 10))


def fit_linear(spark: SparkSession, tables: str) -> DataFrame:
    """Unregularised least-squares coefficients of the overall score on the index-encoded
    features, one row per term."""
    rows = _indexed(spark, tables)
    train = _train(rows)
    prep = RC.indexed_preprocessing().fit(train)
    model = RC.fit_linear(prep.transform(train))
    return spark.createDataFrame(RC.linear_terms(model), "term string, coefficient double")


def compare_indexed_models(spark: SparkSession, tables: str, models_dir: str | None = None
                           ) -> DataFrame:
    """Fits, saves and compares the linear model and small forest with the mean baseline."""
    models_dir = models_dir or os.path.join(run_dir(spark, "indexed-models"), "models")
    return RC.compare_indexed(_indexed(spark, tables), models_dir)


# --- one-hot recipe -------------------------------------------------------------------------

def mode_impute_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Most frequent training value of each string feature (smallest on ties)."""
    return ST.mode_table(_train(one_hot_rows(spark, tables)), list(STRING_FEATURES))


def rare_one_hot_levels(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot layout of each string feature: counts, rare flags and output slots."""
    train = _train(one_hot_rows(spark, tables))
    filled = ST.ModeImputer(inputCols=list(STRING_FEATURES)).fit(train).transform(train)
    return ST.rare_level_table(filled, list(STRING_FEATURES))


def median_impute_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Exact interpolated training median of each numeric feature."""
    return ST.median_table(_train(one_hot_rows(spark, tables)), list(NUMERIC_FEATURES))


def robust_scale_params(spark: SparkSession, tables: str) -> DataFrame:
    """Centre, IQR and scale of each numeric feature after median fill."""
    train = _train(one_hot_rows(spark, tables))
    filled = ST.MedianImputer(inputCols=list(NUMERIC_FEATURES)).fit(train).transform(train)
    return ST.robust_scale_table(filled, list(NUMERIC_FEATURES))


def one_hot_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every labelled row as the imputed, one-hot and robust-scaled vector the forest uses."""
    rows = one_hot_rows(spark, tables)
    prep = RC.fit_one_hot_preprocessing(_train(rows))
    return RC.one_hot_vectors(prep, rows)


def train_impact_model(spark: SparkSession, tables: str, model_dir: str | None = None
                       ) -> DataFrame:
    """Trains and saves the one-hot forest with its preprocessing; returns the forest's and
    the baseline's test metrics."""
    model_dir = model_dir or os.path.join(model_home(spark, tables), "impact_model")
    return RC.train_forest(one_hot_rows(spark, tables), model_dir)


def prediction_features(requests: DataFrame) -> DataFrame:
    """The 11 features read by name from each request body; anything missing, null or not
    readable as its type is null.  `parsed` is true when the body is a JSON object."""
    v = F.try_parse_json(F.col("body"))
    parsed = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cols = [F.try_variant_get(v, f"$.{c}", "string").alias(c) for c in STRING_FEATURES]
    cols += [F.try_variant_get(v, f"$.{c}", "double").alias(c) for c in NUMERIC_FEATURES]
    return requests.select("request_id", parsed.alias("parsed"), *cols)


def predict_impacts(spark: SparkSession, tables: str, model_dir: str | None = None
                    ) -> DataFrame:
    """Scores prediction requests with the saved model, training it first only if no model
    has been saved for these tables."""
    model_dir = model_dir or os.path.join(model_home(spark, tables), "impact_model")
    if not V.path_exists(spark, os.path.join(model_dir, "metadata")):
        train_impact_model(spark, tables, model_dir)
    features = prediction_features(read_table(spark, tables, PREDICT_REQUESTS))
    scored = RC.predict(model_dir, features)
    return scored.select("request_id", "parsed",
                         F.when(F.col("parsed"), F.col("prediction")).alias("prediction_impact"))


# Reference SQL (DuckDB dialect) for the fitted tables that have an exact statement.
_TRAIN = """
WITH documents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT g.*, row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST)
           AS _rn FROM garment_scores g)
  WHERE _rn = 1),
features AS (
  SELECT md5_id, impacts.ecs AS ImpactScore, inputs.product.id AS ProductId,
         inputs.materials[1].material.id AS MaterialId_1,
         inputs.materials[2].material.id AS MaterialId_2,
         inputs.materials[1].share AS MaterialId_1_share,
         inputs.materials[2].share AS MaterialId_2_share,
         inputs.countryDyeing.code AS CountryDyeingCode,
         inputs.countryFabric.code AS CountryFabricCode,
         inputs.countryMaking.code AS CountryMakingCode,
         inputs.fabricProcess AS FabricProcess, inputs.mass AS Mass,
         inputs.airTransportRatio AS AirTransportRatio
  FROM documents),
train AS (
  SELECT * FROM features WHERE ImpactScore IS NOT NULL
    AND CAST(('0x' || substr(md5('42:' || md5_id), 1, 8)) AS UBIGINT) / 4294967296.0 >= 0.25)"""

MODE_IMPUTE_STRINGS_SQL = f"""{_TRAIN},
long AS (
  SELECT column_name, value FROM train
  UNPIVOT (value FOR column_name IN ({", ".join(STRING_FEATURES)}))),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, arg_min(value, (-n, value)) AS fill_value, max(n) AS train_count
FROM counts GROUP BY column_name"""

MEDIAN_IMPUTE_NUMBERS_SQL = f"""{_TRAIN}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.5) AS median FROM train"
    for c in NUMERIC_FEATURES)

ROBUST_SCALE_PARAMS_SQL = f"""{_TRAIN},
filled AS (SELECT {", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM train)) AS {c}"
    for c in NUMERIC_FEATURES)} FROM train),
q AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.5) AS center, "
    f"quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr FROM filled"
    for c in NUMERIC_FEATURES) + """)
SELECT column_name, center, iqr, CASE WHEN iqr = 0 THEN 1.0 ELSE iqr END AS scale FROM q"""
