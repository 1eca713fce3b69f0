"""Lines that several documents share, kept only in the first of them.

A line's key is the line without blanks at its ends and with A-Z in lower case.  Occurrences of
keys are range-partitioned by key hash, document and position and sorted in that order, so a key
found everywhere spreads over many tasks.  Each sorted run is then read once from start to end: a
key's first row names the document that keeps it.  What comes back per document is a run-length
coded map of the lines to keep, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.ordering import sorted_runs
from loomstat.llm.text import BLANKS, text_or_empty

MIN_KEY_CHARS = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST_ID = (1 << 63) - 1


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters untouched."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def _document_keys(docs: DataFrame, doc_id: str, text: str) -> dict[str, Column]:
    """A document without an id comes after all others; rows that share an id count as one
    document but are told apart by their text."""
    return {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)),
            "version": F.xxhash64(text_or_empty(text))}


def line_occurrences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per line long enough to be compared: key hashes, document and position."""
    lines = docs.select(
        *[c.alias(n) for n, c in _document_keys(docs, doc_id, text).items()],
        F.posexplode(F.split(ascii_lower(text_or_empty(text)), "\n", -1)).alias("pos", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return (lines.withColumn("key", key).where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("hash"), F.hash("key").alias("check"),
                    "doc", "version", "pos"))


def repeated_lines(occurrences: DataFrame) -> DataFrame:
    """The occurrences whose key an earlier document holds."""
    runs = sorted_runs(occurrences, "hash", "check", "doc", "pos", "version")
    key = F.struct("hash", "check")
    in_run = Window.partitionBy("run").orderBy("at")
    starts = runs.withColumn("key", key).withColumn("previous", F.lag("key").over(in_run))
    opened = F.when(F.col("previous").isNull() | (F.col("previous") != F.col("key")), F.col("doc"))
    streamed = starts.withColumn("opened", opened).withColumn(
        "first_doc", F.last("opened", ignorenulls=True).over(in_run))
    # A key may go on from one run into the next.  One row per run carries its owner over.
    by_run = Window.orderBy("run")
    edges = (streamed.groupBy("run").agg(
        F.min("key").alias("first_key"), F.max("key").alias("last_key"),
        F.max_by("first_doc", "at").alias("last_owner"))
        .withColumn("goes_on", F.coalesce(F.col("first_key") == F.lag("last_key").over(by_run),
                                          F.lit(False)))
        .withColumn("own", F.when(~F.col("goes_on") | (F.col("first_key") != F.col("last_key")),
                                  F.col("last_owner")))
        .withColumn("owner", F.when(F.col("goes_on"), F.last("own", ignorenulls=True).over(
            by_run.rowsBetween(Window.unboundedPreceding, -1))))
        .where("goes_on").select("run", F.col("first_key").alias("key"), "owner"))
    owned = streamed.join(F.broadcast(edges), ["run", "key"], "left")
    return (owned.where(F.col("doc") != F.coalesce("owner", "first_doc"))
            .select("doc", "version", "pos"))


def keep_maps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
              min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Per document that loses lines: `doc`, `version` and `dropped`, the runs of lines to leave
    out as an array of (first, last)."""
    gone = (repeated_lines(line_occurrences(docs, doc_id, text, min_chars))
            .groupBy("doc", "version").agg(F.array_sort(F.collect_set("pos")).alias("p")))
    starts = F.filter("p", lambda x, i: (i == 0) | (F.get("p", i - 1) != x - 1))
    ends = F.filter("p", lambda x, i: (i == F.size("p") - 1) | (F.get("p", i + 1) != x + 1))
    return gone.select("doc", "version",
                       F.arrays_zip(starts.alias("first"), ends.alias("last")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """`docs` with `text` rebuilt from its kept lines, plus `n_lines` and `n_dropped`.

    Keys of at least `min_chars` characters found in two or more documents lose all their lines
    except in the document with the smallest id.  A null or empty text is one empty line and gives
    an empty text; a text whose lines all go gives an empty text too.
    """
    keys = _document_keys(docs, doc_id, text)
    maps = keep_maps(docs, doc_id, text, min_chars).select(
        F.col("doc").alias("__doc"), F.col("version").alias("__version"), "dropped")
    joined = (docs.withColumns({"__d": keys["doc"], "__v": keys["version"]})
              .join(maps.withColumnRenamed("dropped", "__dropped"),
                    (F.col("__d") == F.col("__doc")) & (F.col("__v") == F.col("__version")), "left"))
    lines = F.split(text_or_empty(text), "\n", -1)
    gone = F.coalesce("__dropped", F.array().cast("array<struct<first:int,last:int>>"))
    with_lines = joined.withColumns({"__lines": lines, "__gone": gone}).withColumn(
        "n_lines", F.size("__lines").cast("long"))
    firsts = F.concat(F.array(F.lit(0)), F.transform("__gone", lambda g: g["last"] + 1))
    stops = F.concat(F.col("__gone.first"), F.array(F.size("__lines")))
    kept = F.flatten(F.zip_with(firsts, stops, lambda a, b: F.slice("__lines", a + 1, b - a)))
    dropped = F.aggregate("__gone", F.lit(0), lambda n, g: n + g["last"] - g["first"] + 1)
    rebuilt = F.when(F.size("__gone") == 0, text_or_empty(text)).otherwise(
        F.array_join(kept, "\n"))
    return (with_lines.withColumn("n_dropped", dropped.cast("long")).withColumn(text, rebuilt)
            .drop("__d", "__v", "__doc", "__version", "__dropped", "__lines", "__gone"))
