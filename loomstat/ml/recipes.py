"""The two training recipes for the overall score.

* index-encoded: string features become frequency-ranked indices, the air ratio is filled
  with its training median, slots with at most 10 values are marked categorical; an
  unregularised linear model and a small forest are compared with a mean baseline.
* one-hot (the model in use): strings are mode-filled and one-hot encoded with rare levels
  pooled, numbers median-filled, robust-scaled (and binned in large tables), feeding a 100-tree forest.

Every preprocessing step is fitted on training rows only and saved with its model.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loomstat.ml.stages import MedianImputer, ModeImputer, RareOneHot, RobustScale
from loomstat.operators.features import regression_metrics, sample_by_key
from loomstat.schemas import INDEXED_SLOTS, LABEL, STRING_FEATURES

INDEX_PREFIX = "idx_"
AIR_FILLED = "AirTransportRatio_filled"
INDEXED_INPUTS = ([f"{INDEX_PREFIX}{c}" for c in STRING_FEATURES]
                  + ["MaterialId_1_share", "MaterialId_2_share", "Mass", AIR_FILLED])
MEDIAN_RELATIVE_ERROR = 1e-4
BIN_PREFIX = "bin_"
FOREST_BINS = 32  # per number; the forest looks for splits between bins only
BIN_ROWS = 20_000
# Like rows are trained as one weighted row that stands for at most this fraction of all rows.
TRAINING_PIECES = 100_000


# --- index-encoded recipe -------------------------------------------------------------------

def indexed_preprocessing() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=list(STRING_FEATURES),
                      outputCols=[f"{INDEX_PREFIX}{c}" for c in STRING_FEATURES],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        Imputer(inputCols=["AirTransportRatio"], outputCols=[AIR_FILLED], strategy="median",
                relativeError=MEDIAN_RELATIVE_ERROR),
        VectorAssembler(inputCols=INDEXED_INPUTS, outputCol="features_raw",
                        handleInvalid="keep"),
        VectorIndexer(inputCol="features_raw", outputCol="features", maxCategories=10,
                      handleInvalid="keep"),
    ])


def assembled(prepared: DataFrame) -> DataFrame:
    """The index-encoded vector as an array, nulls kept where an input was null."""
    slots = [F.col(c).cast("double") for c in INDEXED_INPUTS]
    return prepared.select("md5_id", "split", F.col(LABEL).alias("label"),
                           F.array(*slots).alias("features"))


def _no_null_slot(df: DataFrame) -> DataFrame:
    return df.na.drop(subset=INDEXED_INPUTS)


def fit_linear(train_prepared: DataFrame):
    lr = LinearRegression(featuresCol="features_raw", labelCol=LABEL, regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False,
                          solver="normal")
    return lr.fit(_no_null_slot(train_prepared))


def linear_terms(model) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(INDEXED_SLOTS, model.coefficients.toArray())]


def compare_indexed(rows: DataFrame, models_dir: str) -> DataFrame:
    """Fits the preprocessing, linear model and small forest on training rows, saves each
    model with its preprocessing, and returns (model, rmse, test_rows) on test rows."""
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    prep = indexed_preprocessing().fit(train)
    prepared = _no_null_slot(prep.transform(rows))
    train_p = prepared.where(F.col("split") == "train")
    test_p = prepared.where(F.col("split") == "test")
    max_levels = max(len(labels) for labels in prep.stages[0].labelsArray) + 1
    linear = fit_linear(train_p)
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=20,
                                   maxDepth=5, seed=222, maxBins=max(32, max_levels),
                                   cacheNodeIds=True).fit(train_p)
    for name, model in (("linear", linear), ("random_forest", forest)):
        PipelineModel(stages=[prep, model]).write().overwrite().save(f"{models_dir}/{name}")
    # The baseline needs no features, so it is measured on every labelled test row; the
    # models score the rows whose numeric slots are all known.
    train_mean = train.agg(F.avg(LABEL).alias("prediction"))
    baseline = rows.where(F.col("split") == "test").crossJoin(F.broadcast(train_mean))
    results = [regression_metrics(baseline.select(F.col(LABEL).alias("label"), "prediction"),
                                  "mean_baseline")]
    for name, model in (("linear", linear), ("random_forest", forest)):
        scored = model.transform(test_p).select(F.col(LABEL).alias("label"), "prediction")
        results.append(regression_metrics(scored, name))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    metrics = spark.createDataFrame(out.select("model", "rmse", "test_rows").collect(),
                                    "model string, rmse double, test_rows bigint")
    metrics.write.mode("overwrite").parquet(f"{models_dir}/metrics")
    return metrics


# --- one-hot recipe -------------------------------------------------------------------------

def route_columns(df: DataFrame, exclude=("md5_id", "split", LABEL)) -> tuple[list, list]:
    """String and numeric feature columns by their type; any other column is dropped."""
    strings, numbers = [], []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, StringType):
            strings.append(field.name)
        elif isinstance(field.dataType, NumericType):
            numbers.append(field.name)
    return strings, numbers


def fit_one_hot_preprocessing(train: DataFrame, strings=None, numbers=None) -> PipelineModel:
    """Mode fill and rare-pooled one-hot for strings, median fill and robust scaling for
    numbers, all fitted on `train`; columns are routed by type unless given."""
    if strings is None or numbers is None:
        routed = route_columns(train)
        strings = routed[0] if strings is None else strings
        numbers = routed[1] if numbers is None else numbers
    fills = ModeImputer(inputCols=list(strings)).fit(train)
    filled = fills.transform(train)
    one_hot = RareOneHot(inputCols=list(strings)).fit(filled)
    medians = MedianImputer(inputCols=list(numbers)).fit(filled)
    scale = RobustScale(inputCols=list(numbers)).fit(medians.transform(filled))
    assembler = VectorAssembler(inputCols=one_hot.outputCols() + list(numbers),
                                outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[fills, one_hot, medians, scale, assembler])


def one_hot_vectors(prep: PipelineModel, rows: DataFrame) -> DataFrame:
    out = prep.transform(rows)
    return out.select("md5_id", "split", F.col(LABEL).alias("label"),
                      vector_to_array("features").alias("features"))


def bin_edges(values: list[float], bins: int = FOREST_BINS) -> list[float]:
    """Cuts halfway between neighbouring values: between all of them if at most `bins` differ, else where each
    bin has its share of the values."""
    counts = sorted(Counter(v for v in values if v is not None and math.isfinite(v)).items())
    total, seen, edges = sum(n for _, n in counts), 0, set()
    for (value, n), (following, _) in zip(counts, counts[1:]):
        before, seen = seen, seen + n
        if len(counts) <= bins or seen * bins // total > before * bins // total:
            edges.add((value + following) / 2)
    return sorted(edges)


def fit_bins(train: DataFrame, numbers: list[str]) -> Bucketizer:
    """Puts each number into one of `FOREST_BINS` bins.

    The forest would choose such bins by itself, from a sample of 10,000 rows.  These come from about `BIN_ROWS`
    rows, taken by key, so they are the same on every run.
    """
    rows = sample_by_key(train, min(1.0, BIN_ROWS / max(train.count(), 1))).select(*numbers).collect()
    splits = [[-math.inf, *(bin_edges([r[c] for r in rows]) or [0.0]), math.inf] for c in numbers]
    return Bucketizer(splitsArray=splits, inputCols=numbers, outputCols=[BIN_PREFIX + c for c in numbers],
                      handleInvalid="keep")


def merged_alike(train: DataFrame, features: list[str], pieces: int = TRAINING_PIECES) -> DataFrame:
    """Rows with equal features as few weighted rows with their mean label.

    Trees choose splits and leaf values by sums of weights and labels, which stay the same.  A weighted row stands
    for at most one in `pieces` of all rows, so that the forest's random draws never leave out a large group;
    up to `pieces` rows, each keeps a row of its own.  Labels are summed as decimals, which add up alike in any order.
    """
    rows, largest = train.agg(F.count(F.lit(1)), F.max(F.abs(LABEL))).first()
    unit = float(largest or 1.0)
    total = F.sum((F.col(LABEL) / unit).cast("decimal(38,20)")).cast("double")
    alike = train.groupBy(*features).agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.min(LABEL), F.least(F.max(LABEL), total / F.count(F.lit(1)) * unit)).alias(LABEL))
    needed = F.ceil(F.col("rows") / max(1.0, rows / pieces)).cast("int")
    return alike.select(*features, LABEL, (F.col("rows") / needed).alias("weight"),
                        F.explode(F.sequence(F.lit(1), needed)).alias("piece"))


def placed_alike(train: DataFrame, keys: tuple[str, ...] = ("md5_id",)) -> DataFrame:
    """The same rows, dealt out by key and put in the order of their features within each task.

    Rows that follow each other then mostly fall into the same tree nodes, whose sums are still in the
    processor's cache.  Place and order depend on nothing but the rows and the number of tasks, and so do
    the forest's random draws.
    """
    strings, numbers = route_columns(train)
    return train.repartition(train.sparkSession.sparkContext.defaultParallelism, *keys).sortWithinPartitions(
        *numbers, *strings, *keys, LABEL)


def like_rows(prep: PipelineModel, train: DataFrame, pieces: int) -> tuple[list, DataFrame]:
    """Preprocessing stages that end in binned numbers, and the training rows merged by them."""
    *stages, vectors = prep.stages
    prepared = PipelineModel(stages=stages).transform(train)
    numbers = route_columns(train)[1]
    bins = fit_bins(prepared, numbers)
    features = bins.getOutputCols() + [c for c in vectors.getInputCols() if c not in numbers]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    merged = placed_alike(merged_alike(bins.transform(prepared), features, pieces), (*features, "piece"))
    return [*stages, bins, assembler], assembler.transform(merged)


def train_forest(rows: DataFrame, model_dir: str, trees: int = 100, depth: int = 12,
                 seed: int = 42, pieces: int = TRAINING_PIECES) -> DataFrame:
    """Fits the one-hot preprocessing and forest on training rows, saves them as one model,
    and returns the baseline and forest metrics on test rows.

    Above `pieces` training rows, like rows are merged, so that the time grows with how many differ.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    prep = fit_one_hot_preprocessing(train)
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees,
                                   maxDepth=depth, featureSubsetStrategy="all", seed=seed,
                                   minInstancesPerNode=1, maxBins=FOREST_BINS, cacheNodeIds=True,
                                   maxMemoryInMB=256)
    if train.count() > pieces:
        stages, vectors = like_rows(prep, train, pieces)
        forest.setWeightCol("weight")
    else:
        stages, vectors = list(prep.stages), prep.transform(placed_alike(train))
    model = PipelineModel(stages=[*stages, forest.fit(vectors)])
    model.write().overwrite().save(model_dir)
    train_mean = train.agg(F.avg(LABEL).alias("prediction"))
    baseline = test.crossJoin(F.broadcast(train_mean)).select(
        F.col(LABEL).alias("label"), "prediction")
    scored = model.transform(test).select(F.col(LABEL).alias("label"), "prediction")
    metrics = regression_metrics(baseline, "mean_baseline").unionByName(
        regression_metrics(scored, "random_forest"))
    rows_out = metrics.select("model", "rmse", "r2", "test_rows").collect()
    result = spark.createDataFrame(rows_out,
                                   "model string, rmse double, r2 double, test_rows bigint")
    result.write.mode("overwrite").parquet(f"{model_dir}_metrics")
    return result


def predict(model_dir: str, features: DataFrame) -> DataFrame:
    """Scores feature rows with a saved model (preprocessing included)."""
    return PipelineModel.load(model_dir).transform(features)
