"""The statistics tables: distributions, fences, outliers, country counts and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.joins import sized_side
from loomstat.operators.quantiles import SKETCH_ACCURACY, ceil_rank, rank_statistics
from loomstat.schemas import INDICATORS, OVERALL_SCORE

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MOMENTS = {"mean": F.avg, "min": F.min, "max": F.max}

# Document attributes an outlier row carries, as (output name, path in the document).
OUTLIER_ATTRIBUTES = (
    ("mass", "inputs.mass"),
    ("fabric_process", "inputs.fabricProcess"),
    ("country_fabric", "inputs.countryFabric.code"),
    ("country_making", "inputs.countryMaking.code"),
)
OUTLIER_COLUMNS = ("md5_id", "product_id", "impact_type", "value", "lower_fence",
                   "upper_fence", "mass", "fabric_process", "country_fabric", "country_making")


def impacts_long(docs: DataFrame, keep: tuple[str, ...] = ("md5_id", "product_id"),
                 indicators: tuple[str, ...] = INDICATORS) -> DataFrame:
    """One row per document and indicator (`impact_type`, `value`); null values are kept."""
    flat = docs.select(*keep, *[F.col("impacts").getField(c).alias(c) for c in indicators])
    return flat.unpivot(list(keep), list(indicators), "impact_type", "value")


def tukey_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def distribution_stats(df: DataFrame, keys: list[str], value: str, exact: bool = True,
                       accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Quartiles (value at position ceil(p*n)), mean, min and max of `value` per group.

    `exact=False` answers from the mergeable sketch alone: one pass, rank error at most
    n/accuracy.
    """
    if exact:
        targets = {name: (p, ceil_rank(p)) for name, p in QUARTILES.items()}
        stats = rank_statistics(df, keys, value, targets, MOMENTS, accuracy=accuracy)
        return stats.select(*keys, *QUARTILES, *MOMENTS)
    v = F.col(value).cast("double")
    stats = df.groupBy(*keys).agg(
        F.percentile_approx(v, list(QUARTILES.values()), accuracy).alias("_q"),
        *[fn(v).alias(name) for name, fn in MOMENTS.items()])
    return stats.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILES)],
                        *MOMENTS)


def impact_stats(long: DataFrame, exact: bool = True) -> DataFrame:
    """Per product type and indicator: quartiles, mean, extremes and Tukey fences."""
    stats = distribution_stats(long, ["product_id", "impact_type"], "value", exact)
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"))
    return stats.select("product_id", "impact_type", "q1", "median", "q3", "mean", "min", "max",
                        lower.alias("lower_fence"), upper.alias("upper_fence"))


def days_of_wear_stats(docs: DataFrame, exact: bool = True) -> DataFrame:
    """Quartiles, min, max and mean of days of wear per product type."""
    stats = distribution_stats(docs.select("product_id", F.col("daysOfWear").alias("dow")),
                               ["product_id"], "dow", exact)
    return stats.select("product_id", "q1", "median", "q3", "min", "max", "mean")


def outlier_long(docs: DataFrame) -> DataFrame:
    """Long indicator rows of documents with a product, carrying the outlier attributes
    (taken from `inputs`, or from top-level columns of those names when already lifted)."""
    attrs = docs.select("md5_id", "product_id", "impacts", *[
        F.col(name if name in docs.columns else path).alias(name)
        for name, path in OUTLIER_ATTRIBUTES])
    keep = ("md5_id", "product_id") + tuple(n for n, _ in OUTLIER_ATTRIBUTES)
    return impacts_long(attrs.where(F.col("product_id").isNotNull()), keep)


def impact_outliers(long: DataFrame, stats: DataFrame, inclusive: bool = True) -> DataFrame:
    """Rows on or beyond their group's fences (strictly beyond when `inclusive=False`).

    The fences table has one row per product type and indicator; it is broadcast after a size
    check, so the long rows are filtered where they are, without a shuffle.
    """
    fences = sized_side(stats.where(F.col("product_id").isNotNull())
                        .select("product_id", "impact_type", "lower_fence", "upper_fence"))
    joined = long.where(F.col("value").isNotNull()).join(fences, ["product_id", "impact_type"])
    v, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    hit = (v >= hi) | (v <= lo) if inclusive else (v > hi) | (v < lo)
    return joined.where(hit).select(*OUTLIER_COLUMNS)


def stats_page(outliers: DataFrame, n: int = 200) -> DataFrame:
    """The first n outliers by indicator, product type and key."""
    return outliers.orderBy("impact_type", "product_id", "md5_id").limit(n)


def role_counts(docs: DataFrame) -> DataFrame:
    """Garments per role ('fabric', 'making'), product type and country name, in one pass."""
    roles = F.array(
        F.struct(F.lit("fabric").alias("role"),
                 F.col("inputs.countryFabric.name").alias("country_name")),
        F.struct(F.lit("making").alias("role"),
                 F.col("inputs.countryMaking.name").alias("country_name")))
    exploded = docs.select("product_id", F.explode(roles).alias("r"))
    return (exploded.groupBy(F.col("r.role").alias("role"), "product_id",
                             F.col("r.country_name").alias("country_name"))
            .agg(F.count(F.lit(1)).alias("garments")))


def product_totals(docs: DataFrame) -> DataFrame:
    """Documents per product type; the null product is its own group."""
    return docs.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_products"))


def product_ids(docs: DataFrame) -> DataFrame:
    return docs.select("product_id").distinct()


def country_role_stats(docs: DataFrame, how: str = "inner") -> DataFrame:
    """Per product type and country: fabric count, making count and the product's total.

    `how="inner"` keeps countries seen in both roles; `how="full"` keeps those seen in either,
    with 0 for the missing role.
    """
    counts = (role_counts(docs)
              .where(F.col("product_id").isNotNull() & F.col("country_name").isNotNull())
              .groupBy("product_id", "country_name")
              .agg(F.sum(F.when(F.col("role") == "fabric", F.col("garments")).otherwise(0))
                   .alias("countryFabric_count"),
                   F.sum(F.when(F.col("role") == "making", F.col("garments")).otherwise(0))
                   .alias("countryMaking_count")))
    if how == "inner":
        counts = counts.where((F.col("countryFabric_count") >= 1)
                              & (F.col("countryMaking_count") >= 1))
    totals = sized_side(product_totals(docs).where(F.col("product_id").isNotNull()))
    return (counts.join(totals, "product_id")
            .select("product_id", "country_name", "countryFabric_count",
                    "countryMaking_count", "total_products"))


def impact_ranking(docs: DataFrame, highest: int = 10, lowest: int = 20,
                   score: str = OVERALL_SCORE) -> DataFrame:
    """Table-wide extremes of the overall score, tagged and numbered from the most extreme.

    Each list is a top-k (`TakeOrderedAndProject`): every task keeps its own k best rows, so
    nothing but 2k rows per task ever moves.
    """
    scored = docs.select("md5_id", F.col("inputs.product.id").alias("product_id"),
                         F.col("inputs.product.name").alias("product_name"),
                         F.col("impacts").getField(score).alias("ecs")).where(
        F.col("ecs").isNotNull())

    def tagged(order: list[Column], k: int, tag: str) -> DataFrame:
        top = scored.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.lit(tag).alias("ranking"),
                          F.row_number().over(w).cast("int").alias("position"),
                          "md5_id", "product_id", "product_name", "ecs")

    high = tagged([F.col("ecs").desc(), F.col("md5_id").asc()], highest, "highest_impact")
    low = tagged([F.col("ecs").asc(), F.col("md5_id").asc()], lowest, "lowest_impact")
    return high.unionByName(low)


def row_mean(docs: DataFrame, indicators: tuple[str, ...] = INDICATORS,
             extra: tuple[Column, ...] = ()) -> DataFrame:
    """Unweighted mean of the indicators of each document, skipping nulls; null if none."""
    values = F.array_compact(F.array(*[F.col("impacts").getField(c) for c in indicators]))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return docs.select("md5_id", "product_id",
                       F.size(values).cast("int").alias("non_null"),
                       F.try_divide(total, F.size(values).cast("double")).alias("row_mean"),
                       *extra)
