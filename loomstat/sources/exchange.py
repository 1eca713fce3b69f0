"""File exchange formats: the headerless feature CSV and JSON Lines hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from loomstat.sources.versioned import in_folders, path_exists

# Spark's own format cuts a second's fraction after three digits.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_features_csv(rows: DataFrame, path: str) -> None:
    """Headerless CSV, 12 columns in the fixed order; nulls are empty fields."""
    (rows.select(*FEATURE_COLUMNS).write.mode("overwrite")
     .option("header", "false").option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the headerless feature CSV with its fixed schema; an empty field is null.  Quoted line
    breaks are part of the text."""
    return (spark.read.schema(FEATURE_SCHEMA).option("header", "false")
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def write_json_chunks(df: DataFrame, path: str, group: str = "product_id",
                      rows_per_file: int = 10_000) -> None:
    """JSON Lines files per group, at most `rows_per_file` rows each.

    No shuffle: every task writes its own rows into per-group folders and `maxRecordsPerFile`
    rolls files, so a group holding a large share of the rows is still written by many tasks.
    """
    (in_folders(df, (group,)).mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT)
     .option("maxRecordsPerFile", rows_per_file).json(path))


def read_json_dir(spark: SparkSession, path: str, schema, multi_line: bool = True,
                  pattern: str = "*.json") -> DataFrame:
    """Every `*.json` file of a folder with a fixed schema; a file may hold one JSON array of
    records (`multi_line`) or JSON Lines.  A missing folder gives an empty table; a malformed file
    stops the read with an error that names it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("multiLine", multi_line)
            .option("pathGlobFilter", pattern).option("mode", "FAILFAST")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
