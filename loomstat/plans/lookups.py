"""Lookup jobs: what the lookup interface answers, over the documents table.

Each job reads the stored documents table in `table_dir`, such as the live one, or without it the current
documents of the delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators import lookup as L
from loomstat.sources import versioned as V
from loomstat.sources.tables import GARMENT_SCORES, read_table

DEFAULT_PRODUCT = "tshirt"
DEFAULT_COUNTRY = "DV"


def _docs(spark: SparkSession, tables: str, product_id: str, table_dir: str | None) -> DataFrame:
    """Current documents of the keys that have a row of this product type, carrying only the
    fields lookups return (so the scan reads only those nested columns)."""
    if table_dir:
        return V.read_current(spark, table_dir).where(F.col("product_id") == product_id)
    raw = read_table(spark, tables, GARMENT_SCORES)
    inputs = F.struct(F.col("inputs.product").alias("product"),
                      F.col("inputs.mass").alias("mass"),
                      F.col("inputs.fabricProcess").alias("fabricProcess"),
                      F.col("inputs.countryFabric").alias("countryFabric"))
    narrow = raw.select("md5_id", "source_file", "scored_at", "daysOfWear", "impacts",
                        inputs.alias("inputs"))
    rows = D.candidates(narrow, F.col("inputs.product.id") == F.lit(product_id))
    return D.current_rows(rows, {"product_id": D.product_id_of(),
                                 "impacts": D.normalized_impacts(), "inputs": F.col("inputs")},
                          count_as=None)


def product_lookup(spark: SparkSession, tables: str, product_id: str = DEFAULT_PRODUCT,
                   n: int = 5, table_dir: str | None = None) -> DataFrame:
    """A few documents of one product type, smallest keys first."""
    return L.by_product(_docs(spark, tables, product_id, table_dir), product_id, n)


def product_country_lookup(spark: SparkSession, tables: str,
                           product_id: str = DEFAULT_PRODUCT, country: str = DEFAULT_COUNTRY,
                           n: int = 5, table_dir: str | None = None) -> DataFrame:
    """A few documents of one product type whose fabric was made in one country."""
    return L.by_product_country(_docs(spark, tables, product_id, table_dir), product_id, country, n)


def best_products(spark: SparkSession, tables: str, product_id: str = DEFAULT_PRODUCT,
                  n: int = 5, table_dir: str | None = None) -> DataFrame:
    """Garments of one type with the lowest mean indicator value, ranked."""
    return L.rank_by_average(_docs(spark, tables, product_id, table_dir), product_id, ascending=True, n=n)


def worst_products(spark: SparkSession, tables: str, product_id: str = DEFAULT_PRODUCT,
                   n: int = 5, table_dir: str | None = None) -> DataFrame:
    """Garments of one type with the highest mean indicator value, ranked."""
    return L.rank_by_average(_docs(spark, tables, product_id, table_dir), product_id, ascending=False,
                             n=n)


# Reference SQL (DuckDB dialect) for the default parameters.
_DOCS = """
WITH documents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT g.*, g.inputs.product.id AS product_id,
           row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS _rn
    FROM garment_scores g)
  WHERE _rn = 1)"""

PRODUCT_LOOKUP_SQL = f"""{_DOCS}
SELECT md5_id, product_id, inputs.mass AS mass, inputs.fabricProcess AS fabric_process,
       inputs.countryFabric.code AS country_fabric, impacts.ecs AS ecs
FROM documents WHERE product_id = '{DEFAULT_PRODUCT}' ORDER BY md5_id LIMIT 5"""

PRODUCT_COUNTRY_LOOKUP_SQL = f"""{_DOCS}
SELECT md5_id, product_id, inputs.mass AS mass, inputs.fabricProcess AS fabric_process,
       inputs.countryFabric.code AS country_fabric, impacts.ecs AS ecs
FROM documents
WHERE product_id = '{DEFAULT_PRODUCT}' AND inputs.countryFabric.code = '{DEFAULT_COUNTRY}'
ORDER BY md5_id LIMIT 5"""


def _rank_by_average_sql(direction: str) -> str:
    return f"""{_DOCS},
means AS (
  SELECT md5_id, impacts.ecs AS ecs,
         (SELECT avg(x) FROM unnest([impacts.acd, impacts.cch, impacts.etf, impacts."etf-c",
            impacts.fru, impacts.fwe, impacts.htc, impacts."htc-c", impacts.htn,
            impacts."htn-c", impacts.ior, impacts.ldu, impacts.mru, impacts.ozd, impacts.pco,
            impacts.pma, impacts.swe, impacts.tre, impacts.wtu, impacts.ecs, impacts.pef]) t(x)
         ) AS row_mean
  FROM documents WHERE product_id = '{DEFAULT_PRODUCT}')
SELECT CAST(row_number() OVER (ORDER BY row_mean {direction}, md5_id) AS INTEGER) AS rank,
       md5_id, row_mean, ecs
FROM means WHERE row_mean IS NOT NULL
ORDER BY rank LIMIT 5"""


BEST_PRODUCTS_SQL = _rank_by_average_sql("ASC")
WORST_PRODUCTS_SQL = _rank_by_average_sql("DESC")
