"""Corpus jobs: each applies one operator to a whole landing table and returns one row per
document, page or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import (decontamination, fill_middle, hilbert, line_dedup, mixing, order_minhash,
                          packing, personal_data, quality, similar_sets, token_planes, warc,
                          whitening)
from loomstat.llm.text import text_or_empty
from loomstat.llm.tokens import default_tokenizer
from loomstat.session import materialize, run_dir
from loomstat.sources.tables import read_table


def metadata_shards(spark: SparkSession, tables: str) -> DataFrame:
    """16 shards of `documents` along a Hilbert curve over language, source and size."""
    docs = read_table(spark, tables, "documents")
    narrow = materialize(docs.select(
        "doc_id", "lang", "source",
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32")), "shard-input")
    placed = hilbert.hilbert_shards(narrow, ["lang", "source", "size"], ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """`documents` without the lines that an earlier document already holds."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """`pages` written as web archives and read back, equal payloads stored once."""
    path = f"{run_dir(spark, 'archives')}/warc"
    warc.write_warc(read_table(spark, tables, "pages"), path)
    return warc.read_warc(spark, path).drop("payload")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where personal data stands in each of `documents`."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents").select(
        "doc_id", "text"))
    kinds = [k.name for k in personal_data.KINDS]
    base = [F.col(f"{k}_spans") for k in kinds[:4]]
    return found.select(
        "doc_id", *[F.size(f"{k}_spans").cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.span_list(*base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(*[F.col(f"{k}_spans") for k in kinds]).alias("spans"))


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Order-sensitive fingerprints of `documents` and of their edited texts."""
    docs = read_table(spark, tables, "documents")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    return order_minhash.compare_with_edits(docs, parts)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each of `documents` the training mix takes."""
    return mixing.mix_sources(read_table(spark, tables, "documents")).drop("text_hash")


def similar_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each of `documents` belongs to."""
    return similar_sets.similar_documents(read_table(spark, tables, "documents")).drop(
        "text_id", "set_id", "root")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of `documents` and whether each is worth keeping."""
    return quality.judge_documents(read_table(spark, tables, "documents"), ["doc_id"])


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """`documents` as token pieces placed in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"),
                                  tokenizer or default_tokenizer())


def token_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """`documents` written as token files and read back."""
    path = f"{run_dir(spark, 'token-files')}/planes"
    token_planes.write_token_planes(read_table(spark, tables, "documents"), path,
                                    tokenizer or default_tokenizer())
    return token_planes.read_token_planes(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each of `documents` lie in passages of `benchmark`, and of which items."""
    marked = decontamination.mark_benchmark(
        read_table(spark, tables, "documents").select("doc_id", "text"),
        read_table(spark, tables, "benchmark"))
    hit = F.aggregate("hits", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    listed = F.array_join(F.array_sort("items"), ",")
    return marked.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """`documents` as fill-in-the-middle examples, with a hash of each and of the text it restores."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    restored = fill_middle.restore_text(fill_middle.fill_in_middle(docs))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        *[F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")])


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """`embeddings` along their 16 leading principal components, in standard deviations."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))
