"""Loading JSON result files into the documents table, with a report on every file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators import documents as D
from loomstat.plans.maintenance import write_documents
from loomstat.session import materialize
from loomstat.sources import versioned as V
from loomstat.sources.exchange import TIMESTAMP_FORMAT

_FILE = "value string, source_file string"


def _text(spark: SparkSession, folder: str, whole: bool) -> DataFrame:
    return (spark.read.schema(_FILE).text(folder, wholetext=whole)
            if V.path_exists(spark, folder) else spark.createDataFrame([], _FILE))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is not blank, with its elements as a JSON array of their own (`value`)."""
    text = F.regexp_replace("value", r"\s+$|^\s+", "")
    opened, closed = F.regexp_replace("text", r"^\[\s*", ""), r"\s*\]$"
    return (_text(spark, folder, False).withColumn("text", text).where("text != ''")
            .withColumn("opens", F.startswith("text", F.lit("[")))
            .withColumn("closes", F.endswith("text", F.lit("]")))
            .withColumn("text", F.regexp_replace(opened, closed, ""))
            .withColumn("before", F.startswith("text", F.lit(",")))
            .withColumn("after", F.endswith("text", F.lit(",")) & (F.length("text") > 1))
            .withColumn("filled", F.col("text") != "")
            .withColumn("value", F.concat(F.lit("["), F.regexp_replace("text", "^,|,$", ""), F.lit("]"))))


def _files_of_lines(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files that are one JSON array in which no element spans several lines."""
    if not V.path_exists(spark, folder):
        return []
    lines = _lines(spark, folder).withColumn("place", F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()))
    place, element = F.col("place"), F.when(F.col("filled"), F.col("place"))
    inner = F.count_if("filled") - 1
    between = ((F.count_if("after") == inner) & (F.count_if("before") == 0) & ~F.max_by("after", element)
               ) | ((F.count_if("before") == inner) & (F.count_if("after") == 0)
                    & ~F.min_by("before", element))
    whole = ((F.count_if("opens") == 1) & F.min_by("opens", place)
             & (F.count_if("closes") == 1) & F.max_by("closes", place)
             & F.every(F.json_array_length("value").isNotNull()) & ((inner < 0) | between))
    return [r["source_file"] for r in lines.groupBy("source_file").agg(whole.alias("whole"))
            .where("whole").select("source_file").collect()]  # one per file


def read_result_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The files (`source_file`, `readable`: whether it is a JSON array), and the texts of the readable
    ones as JSON arrays (`source_file`, `value`).

    Every file lies in a folder of its own named `source_file=<name>`.  A missing folder has none.
    A file with one element per line is read by its lines, in as many tasks as its size needs; only
    files in another layout, and damaged ones, are read as one text.
    """
    names = _files_of_lines(spark, folder)
    by_lines = F.coalesce(F.col("source_file").isin(names), F.lit(False))
    other = _text(spark, folder, True).where(~by_lines).withColumn(
        "readable", F.json_array_length("value").isNotNull())
    files = spark.createDataFrame([(n, True) for n in names], "source_file string, readable boolean")
    texts = other.where("readable").select("source_file", "value")
    if names:
        texts = texts.union(_lines(spark, folder).where(by_lines).select("source_file", "value"))
    return files.union(other.select("source_file", "readable")), texts


def load_result_files(spark: SparkSession, folder: str, schema: T.StructType,
                      table_dir: str) -> DataFrame:
    """Loads the scored documents (`schema`) of every readable file that the table in `table_dir`
    does not hold yet; returns one row per file of the folder.

    `documents` counts a file's rows, `keys` their distinct hashes, and `new_keys` those that no
    file of a smaller name holds.  A damaged file counts nothing and does not stop the others.
    """
    files, texts = read_result_files(spark, folder)
    rows = F.from_json("value", T.ArrayType(schema), {"timestampFormat": TIMESTAMP_FORMAT})
    received = materialize(texts.select(
        F.col("source_file").alias("file"), F.explode(rows).alias("row")), "result-files")
    _load_new_files(received, table_dir)

    counts = received.groupBy("file").agg(
        F.count(F.lit(1)).alias("documents"), F.avg("row.impacts.ecs").alias("mean_ecs"),
        F.max("row.scored_at").alias("last_scored_at"))
    held = received.select("file", F.col("row.md5_id").alias("key")).where("key IS NOT NULL").distinct()
    keys = held.groupBy("file").agg(F.count(F.lit(1)).alias("keys"))
    new = (held.groupBy("key").agg(F.min("file").alias("file"))
           .groupBy("file").agg(F.count(F.lit(1)).alias("new_keys")))
    report = reduce(lambda left, right: left.join(right, "file", "left"), [counts, keys, new],
                    files.select(F.col("source_file").alias("file"), "readable"))
    return report.select(
        F.col("file").alias("source_file"), "readable",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("documents", "keys", "new_keys")],
        "mean_ecs", "last_scored_at")


def _load_new_files(received: DataFrame, table_dir: str) -> None:
    """Merges the files that the table does not name among its loads into a new version."""
    spark = received.sparkSession
    loads = V.applied_loads(spark, table_dir)
    known = spark.createDataFrame([(name,) for name in loads], "file string")
    fresh = received.join(F.broadcast(known), "file", "left_anti")  # file names only
    names = [r["file"] for r in fresh.select("file").distinct().collect()]  # one per file
    if not names:
        return
    batch = D.documents(fresh.select("row.*"))
    stored = V.read_current(spark, table_dir)
    write_documents(batch if stored is None else D.merge_documents(stored, batch), table_dir,
                    [*loads, *names])
