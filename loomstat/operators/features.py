"""The flat feature row and what is measured on it before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.quantiles import SKETCH_ACCURACY
from loomstat.schemas import FEATURE_COLUMNS, LABEL, NUMERIC_FEATURES

NO_SECOND_MATERIAL = "no-material2"


def material_slot(i: int, field: str) -> Column:
    """Field of the i-th (0-based) material, null past the end of the array."""
    element = F.get(F.col("inputs.materials"), i)
    if field == "id":
        return element.getField("material").getField("id")
    return element.getField(field)


def feature_expressions() -> dict[str, Column]:
    """The 12 feature columns computed from a document row (delivered or current)."""
    return {
        "ImpactScore": F.col("impacts").getField("ecs").cast("double"),
        "ProductId": F.col("inputs.product.id"),
        "MaterialId_1": material_slot(0, "id"),
        "MaterialId_2": material_slot(1, "id"),
        "MaterialId_1_share": material_slot(0, "share").cast("double"),
        "MaterialId_2_share": material_slot(1, "share").cast("double"),
        "CountryDyeingCode": F.col("inputs.countryDyeing.code"),
        "CountryFabricCode": F.col("inputs.countryFabric.code"),
        "CountryMakingCode": F.col("inputs.countryMaking.code"),
        "FabricProcess": F.col("inputs.fabricProcess"),
        "Mass": F.col("inputs.mass").cast("double"),
        "AirTransportRatio": F.col("inputs.airTransportRatio").cast("double"),
    }


def flatten_features(docs: DataFrame) -> DataFrame:
    """Document to the 12-column feature row, keeping `md5_id`.  Only the first two materials
    become features; shares are kept as delivered."""
    return docs.select("md5_id", *[c.alias(n) for n, c in feature_expressions().items()])


def fill_second_material(features: DataFrame) -> DataFrame:
    """Drop rows without product; an absent second material becomes explicit with share 0."""
    return (features.na.drop(subset=["ProductId"])
            .withColumn("MaterialId_2", F.coalesce("MaterialId_2", F.lit(NO_SECOND_MATERIAL)))
            .withColumn("MaterialId_2_share",
                        F.coalesce("MaterialId_2_share", F.lit(0.0))))


def key_fraction(seed: int, key: str = "md5_id") -> Column:
    """Repeatable uniform draw in [0, 1) from the key: the first 8 hex digits of
    md5('<seed>:<key>') over 2^32.  It depends on nothing but the seed and the key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def with_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.25) -> DataFrame:
    """Adds `split` ('train' or 'test') by key hash, independent of partitioning."""
    return df.withColumn("split", F.when(key_fraction(seed) < F.lit(test_fraction), "test")
                         .otherwise("train"))


def sample_by_key(df: DataFrame, fraction: float = 0.001, seed: int = 222) -> DataFrame:
    """Bernoulli sample by key hash: the same rows on any cluster."""
    return df.where(key_fraction(seed) < F.lit(fraction))


def null_counts(features: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Nulls per column, in one aggregate."""
    agg = features.agg(F.count(F.lit(1)).alias("_total"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"),
                 F.col("_total").alias("total_rows")) for c in columns])).alias("r")
    ).select("r.*")


def describe_numeric(features: DataFrame, columns=(LABEL,) + NUMERIC_FEATURES) -> DataFrame:
    """Typed count, mean, sample stddev, min and max per numeric column, in one aggregate."""
    stats = []
    for c in columns:
        v = F.col(c)
        stats += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                  F.max(v).alias(f"{c}__max")]
    agg = features.agg(*stats)
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns])).alias("r")).select("r.*")


def approx_median(df: DataFrame, column: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Whole-table median from the mergeable sketch (rank error at most n/accuracy)."""
    v = F.col(column)
    return df.agg(F.percentile_approx(v, 0.5, accuracy).alias("median"),
                  F.count(v).alias("n"))


def label_moments(split_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Train/test row counts, training label mean and test label sample stddev."""
    is_train = F.col("split") == "train"
    return split_rows.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.avg(F.when(is_train, F.col(label))).alias("train_mean"),
        F.stddev_samp(F.when(~is_train, F.col(label))).alias("test_stddev"))


def mean_baseline(split_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Predicts the training label mean for every test row (a one-row broadcast)."""
    train_mean = split_rows.where(F.col("split") == "train").agg(
        F.avg(label).alias("prediction"))
    return (split_rows.where(F.col("split") == "test")
            .crossJoin(F.broadcast(train_mean))
            .select("md5_id", F.col(label).alias("label"), "prediction"))


def regression_metrics(predictions: DataFrame, model: str) -> DataFrame:
    """RMSE and R² on held-out rows in one aggregate; R² is null when all labels are equal."""
    err = F.col("prediction") - F.col("label")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.count("label") * F.var_pop("label")).alias("_sst"))
    return agg.select(
        F.lit(model).alias("model"), "test_rows", "rmse",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst"))))
        .alias("r2"))
