"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight (the Efraimidis-Spirakis
scheme), so better documents tend to come first in their source.  A source whose target exceeds its
size is taken whole as often as it fits; the rest of the target takes documents in key order until
the words taken reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.ordering import running_total
from loomstat.llm.text import text_or_empty, word_count
from loomstat.operators.joins import join_null_safe, sized_side
from loomstat.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0


def letter_share(text: str = "text") -> Column:
    """A plain quality weight: the share of letters and blanks, from 0.05 for none to 1."""
    odd = F.regexp_count(text_or_empty(text), F.lit(r"[^\p{L}\s]"))
    return F.greatest(1 - odd / F.greatest(F.char_length(text_or_empty(text)), F.lit(1)),
                      F.lit(0.05))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = BUDGET_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Target words per source, from one row per source with `source` and `source_size`.

    Sources in order of name, null last, get `weights` in turn.  They split `share` of all words by
    weight; none gets more than `max_epochs` times its size, and what that leaves over goes to the
    others by weight.  Sorted by how soon they fill up, sources are full up to the first one whose
    part of the remaining budget fits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * max_epochs)
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * share)
            .withColumn("full_before", F.coalesce(F.sum("most").over(
                by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(
                by_fill.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("budget") - F.col("full_before")) / F.col("weight_left")))
    level = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(
        Window.partitionBy())
    return rows.withColumn("level", level).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", quality: Column | None = None, seed: int = 17,
                weights: tuple[float, ...] = WEIGHTS, share: float = BUDGET_SHARE) -> DataFrame:
    """`doc_id`, `text_hash`, `size`, `source_size`, `target` and `taken`, the words the mix takes
    from each document, repeats counted.

    Documents are taken whole, the last one if at least half of it fits, so a source misses its
    target by half a document at most.  A null text has no words; a null source is a source.  The
    same rows give the same mix.
    """
    weight = quality if quality is not None else letter_share(text)
    text_hash = F.xxhash64(text_or_empty(text))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), text_hash), 11) + 1
               ) / float((1 << 53) + 1)
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), text_hash.alias("text_hash"),
        F.col(source).alias("source"), word_count(text).alias("size"),
        (-F.log(uniform) / weight).alias("key")), "mix-rows")
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = materialize(source_targets(sizes, weights, share), "targets")
    by_name = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    targets = targets.withColumn("source_start", F.coalesce(F.sum("source_size").over(by_name),
                                                            F.lit(0)))
    ordered = running_total(rows, [F.col("source").asc_nulls_last(), "key", "doc_id", "text_hash"],
                            "size")
    joined = join_null_safe(ordered, sized_side(targets), ["source"])
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                    ).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    picked = F.col("before") - F.col("source_start") + F.col("size") / 2 <= rest
    return joined.select("doc_id", "text_hash", "size", "source_size", "target", (
        F.col("size") * (epochs + F.when(picked & (rest > 0), 1).otherwise(0))).cast("long")
        .alias("taken"))
