"""Feature-row jobs: flattening, splits, samples and pre-training measurements."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators import features as X
from loomstat.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from loomstat.session import run_dir
from loomstat.sources.exchange import read_features_csv, write_features_csv
from loomstat.sources.tables import GARMENT_SCORES, read_table

INDEXED_SEED, INDEXED_TEST_FRACTION = 222, 0.30
ONE_HOT_SEED, ONE_HOT_TEST_FRACTION = 42, 0.25


def feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Flat feature rows of the current documents.

    A feature row is a projection of one delivered row, so it is computed before choosing
    the current row: the scan reads only the feature leaves and the shuffle carries 12 values.
    """
    raw = read_table(spark, tables, GARMENT_SCORES)
    return D.current_rows(raw, X.feature_expressions(), count_as=None)


def labelled_split(spark: SparkSession, tables: str, seed: int, test_fraction: float,
                   indexed: bool) -> DataFrame:
    """Labelled rows with their split; the index-encoded recipe first fills material 2."""
    rows = feature_rows(spark, tables)
    if indexed:
        rows = X.fill_second_material(rows)
    return X.with_split(rows.where(F.col("ImpactScore").isNotNull()), seed, test_fraction)


def flatten_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 12-column feature row of every current document, keyed by md5_id."""
    return feature_rows(spark, tables)


def fill_second_material(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows for the index-encoded recipe: rows without product dropped, an absent
    second material made explicit ('no-material2', share 0)."""
    return X.fill_second_material(feature_rows(spark, tables))


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per feature column, before any imputation."""
    return X.null_counts(feature_rows(spark, tables))


def describe_features(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric feature, as typed numbers."""
    return X.describe_numeric(feature_rows(spark, tables))


def air_ratio_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-table median of the air-transport ratio from the mergeable sketch
    (rank error at most n/10,000), the value that fills its gaps."""
    med = X.approx_median(feature_rows(spark, tables), "AirTransportRatio")
    return med.select(F.col("median").alias("median_air_ratio"), "n")


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Repeatable train/test assignment by key hash (seed 42, 25% test), independent of
    partitioning."""
    return labelled_split(spark, tables, ONE_HOT_SEED, ONE_HOT_TEST_FRACTION, False).select(
        "md5_id", "split")


def sample_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A repeatable 0.1% sample of documents by key hash, for inspection and quick trials."""
    raw = read_table(spark, tables, GARMENT_SCORES)
    docs = D.current_rows(raw, {"product_id": D.product_id_of(),
                                "ecs": F.col("impacts").getField("ecs").cast("double")},
                          count_as=None)
    return X.sample_by_key(docs, 0.001, 222).select("md5_id", "product_id", "ecs")


def label_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts, training label mean and test label spread of the index-encoded split."""
    rows = labelled_split(spark, tables, INDEXED_SEED, INDEXED_TEST_FRACTION, True)
    return X.label_moments(rows)


def mean_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """The baseline every model must beat: the training mean predicted for each test row."""
    rows = labelled_split(spark, tables, ONE_HOT_SEED, ONE_HOT_TEST_FRACTION, False)
    return X.mean_baseline(rows)


def evaluate_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE and R² of the mean baseline on held-out rows."""
    return X.regression_metrics(mean_baseline(spark, tables), "mean_baseline").select(
        "model", "test_rows", "rmse", "r2")


def export_feature_csv(spark: SparkSession, tables: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Writes every document's feature row as headerless CSV; returns the rows written."""
    out_dir = out_dir or os.path.join(run_dir(spark, "feature-csv"), "features")
    rows = feature_rows(spark, tables).select(*FEATURE_COLUMNS)
    write_features_csv(rows, out_dir)
    return read_features_csv(spark, out_dir)


def read_feature_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Reads back an exported feature CSV with the fixed 12-column schema."""
    out_dir = os.path.join(run_dir(spark, "feature-csv"), "features")
    write_features_csv(feature_rows(spark, tables).select(*FEATURE_COLUMNS), out_dir)
    return read_features_csv(spark, out_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in FEATURE_SCHEMA.fields])


# Reference SQL (DuckDB dialect).
_DOCS = """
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
  FROM documents)"""


def _split_sql(seed: int, fraction: float, source: str) -> str:
    return f"""
SELECT *, CASE WHEN CAST(('0x' || substr(md5('{seed}:' || md5_id), 1, 8)) AS UBIGINT)
                    / 4294967296.0 < {fraction} THEN 'test' ELSE 'train' END AS split
FROM {source} WHERE ImpactScore IS NOT NULL"""


_FILLED = """
SELECT md5_id, ImpactScore, ProductId, MaterialId_1,
       coalesce(MaterialId_2, 'no-material2') AS MaterialId_2, MaterialId_1_share,
       coalesce(MaterialId_2_share, 0.0) AS MaterialId_2_share, CountryDyeingCode,
       CountryFabricCode, CountryMakingCode, FabricProcess, Mass, AirTransportRatio
FROM features WHERE ProductId IS NOT NULL"""

FLATTEN_FEATURES_SQL = f"{_DOCS} SELECT * FROM features"
FILL_SECOND_MATERIAL_SQL = f"{_DOCS} {_FILLED}"
NULL_COUNTS_SQL = f"""{_DOCS}
SELECT column_name, null_count, total_rows FROM (
  SELECT count(*) AS total_rows,
    """ + ",\n    ".join(f"count(*) - count({c}) AS {c}" for c in FEATURE_COLUMNS) + """
  FROM features)
UNPIVOT (null_count FOR column_name IN (""" + ", ".join(FEATURE_COLUMNS) + "))"
DESCRIBE_FEATURES_SQL = f"{_DOCS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev,"
    f" min({c}) AS min, max({c}) AS max FROM features"
    for c in ("ImpactScore", "MaterialId_1_share", "MaterialId_2_share", "Mass",
              "AirTransportRatio"))
TRAIN_TEST_SPLIT_SQL = f"""{_DOCS}
SELECT md5_id, split FROM ({_split_sql(ONE_HOT_SEED, ONE_HOT_TEST_FRACTION, 'features')})"""
SAMPLE_DOCUMENTS_SQL = f"""{_DOCS}
SELECT md5_id, inputs.product.id AS product_id, impacts.ecs AS ecs FROM documents
WHERE CAST(('0x' || substr(md5('222:' || md5_id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.001"""
LABEL_MOMENTS_SQL = f"""{_DOCS}, filled AS ({_FILLED}),
split AS ({_split_sql(INDEXED_SEED, INDEXED_TEST_FRACTION, 'filled')})
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       avg(ImpactScore) FILTER (WHERE split = 'train') AS train_mean,
       stddev_samp(ImpactScore) FILTER (WHERE split = 'test') AS test_stddev
FROM split"""
_BASELINE_CTE = f"""
split AS ({_split_sql(ONE_HOT_SEED, ONE_HOT_TEST_FRACTION, 'features')}),
baseline AS (
  SELECT md5_id, ImpactScore AS label,
         (SELECT avg(ImpactScore) FROM split WHERE split = 'train') AS prediction
  FROM split WHERE split = 'test')"""
MEAN_BASELINE_SQL = f"""{_DOCS}, {_BASELINE_CTE}
SELECT md5_id, label, prediction FROM baseline"""
EVALUATE_BASELINE_SQL = f"""{_DOCS}, {_BASELINE_CTE}
SELECT 'mean_baseline' AS model, count(*) AS test_rows,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       1 - sum((label - prediction) ^ 2)
           / nullif(sum((label - (SELECT avg(label) FROM baseline)) ^ 2), 0) AS r2
FROM baseline"""
EXPORT_FEATURE_CSV_SQL = f"""{_DOCS}
SELECT ImpactScore, ProductId, MaterialId_1, MaterialId_2, MaterialId_1_share,
       MaterialId_2_share, CountryDyeingCode, CountryFabricCode, CountryMakingCode,
       FabricProcess, Mass, AirTransportRatio FROM features"""
READ_FEATURE_CSV_SQL = EXPORT_FEATURE_CSV_SQL
