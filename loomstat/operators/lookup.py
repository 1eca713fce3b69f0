"""Lookups answered from the documents table: by product, by fabric country, best and worst."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.operators.stats import row_mean

def _lookup_columns():
    return (F.col("md5_id"), F.col("product_id"), F.col("inputs.mass").alias("mass"),
            F.col("inputs.fabricProcess").alias("fabric_process"),
            F.col("inputs.countryFabric.code").alias("country_fabric"),
            F.col("impacts.ecs").alias("ecs"))


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("n must be at least 1")


def by_product(docs: DataFrame, product_id: str, n: int = 5) -> DataFrame:
    """Up to n documents of one product type (exact match), smallest keys first."""
    _check_n(n)
    return (docs.where(F.col("product_id") == F.lit(product_id))
            .select(*_lookup_columns()).orderBy("md5_id").limit(n))


def by_product_country(docs: DataFrame, product_id: str, country: str, n: int = 5) -> DataFrame:
    """As `by_product`, restricted to one fabric country code."""
    _check_n(n)
    return (docs.where((F.col("product_id") == F.lit(product_id))
                       & (F.col("inputs.countryFabric.code") == F.lit(country)))
            .select(*_lookup_columns()).orderBy("md5_id").limit(n))


def rank_by_average(docs: DataFrame, product_id: str, ascending: bool, n: int = 5) -> DataFrame:
    """Best (ascending) or worst garments of a type by the mean of all indicators."""
    _check_n(n)
    scored = row_mean(docs.where(F.col("product_id") == F.lit(product_id)),
                      extra=(F.col("impacts.ecs").alias("ecs"),))
    mean = F.col("row_mean").asc() if ascending else F.col("row_mean").desc()
    order = [mean, F.col("md5_id").asc()]
    top = scored.where(F.col("row_mean").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "md5_id", "row_mean", "ecs")
