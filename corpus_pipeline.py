"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet in the shared folder and read again by the next one, so a failed
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import line_dedup, mixing, packing, quality, similar_sets
from loomstat.llm.text import text_or_empty
from loomstat.llm.tokens import default_tokenizer
from loomstat.session import materialize
from loomstat.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Rows that share an id are told apart by their text."""
    return docs.select(*COLUMNS).withColumn("text_hash", F.xxhash64(text_or_empty()))


def _matching(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """`docs` joined to one row per (doc_id, text_hash) of `chosen`, null ids included."""
    other = chosen.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    return docs.join(other, (F.col("text_hash") == F.col("__hash"))
                     & F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id", "__hash")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _with_text_hash(docs)
    verdicts = quality.judge_documents(rows, ["doc_id", "text_hash"])
    kept = verdicts.where("kept").select("doc_id", "text_hash").distinct()
    return _matching(rows, kept).select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without words go."""
    cleaned = line_dedup.drop_repeated_lines(docs.select(*COLUMNS))
    return (cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
            .where(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).select(*COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies; one without an id only
    where no other has one."""
    first = similar_sets.similar_documents(docs).groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first"))
    chosen = first.select("first.doc_id", F.col("first.text_id").alias("text_hash"))
    return (_matching(_with_text_hash(docs), chosen).dropDuplicates(["doc_id", "text_hash"])
            .select(*COLUMNS))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target takes it."""
    rows = _with_text_hash(docs)
    taken = (mixing.mix_sources(rows).where("taken > 0")
             .groupBy("doc_id", "text_hash").agg(F.max(F.expr("taken div size")).alias("times")))
    copies = F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))
    return _matching(rows, taken).select(*COLUMNS, copies.alias("copy")).select(*COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces placed in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table in the folder `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
