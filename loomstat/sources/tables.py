"""Reading the landing tables.

Each table is a Parquet dataset named `<name>.parquet` under one folder.  Reads are lazy, so
Catalyst prunes columns (down to single struct fields) and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GARMENT_SCORES = "garment_scores"
SCORE_REQUESTS = "score_requests"
SCORE_RESPONSES = "score_responses"
PREDICT_REQUESTS = "predict_requests"
DELETE_REQUESTS = "delete_requests"
COUNTRY_CODES = "country_codes"
FIBRE_MATERIALS = "fibre_materials"
GARMENT_TEMPLATES = "garment_templates"
SERVICE_SPECS = "service_specs"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema=None, **options) -> DataFrame:
    """Scan a whole table; Parquet by default, any Spark source otherwise."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(root, name) if fmt == "parquet" else os.path.join(root, name)
    return reader.load(path)
