"""Documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

The join follows chosen paths: in each of as many runs as `TARGET_RECALL` needs, a text picks a few of its 5-grams by a hash
that all texts share, and texts that pick the same one meet in a bucket.  A small bucket compares
every pair.  A large one is split by further picks if its texts are mostly unlike; a crowd of like
texts would only be repeated by that, so crowds that share texts are joined and compare every pair
once, in blocks.  Every proposed pair is checked on the whole sets before it counts as a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.byte_words import word_hashes
from loomstat.llm.shingles import mix, ngram_hashes
from loomstat.llm.text import text_or_empty
from loomstat.session import materialize

NGRAM_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.9999
PICKS = 2.0
SMALL_BUCKET = 16
SPLITS = 6
CROWD_SIMILARITY = 0.25  # from here on, splitting makes more large buckets than it takes apart
BLOCK_SETS = 1024
BLOCK_GRAMS = 500_000
SKETCH_BITS = 64
MAX_UNLIKE_BITS = 20  # texts at 0.8 differ in 6.4 of 64 bits on average



def runs_for(recall: float, picks: float = PICKS) -> int:
    """Runs after which a pair at the threshold has met with a chance of `recall`, however often its buckets
    are split.

    Such a pair shares `picks` picks on average, and as many again under each of them at every split.  It is
    missed by a run if all of these die out, which has the chance q = exp(-picks * (1 - q)).
    """
    missed = 0.0
    for _ in range(200):
        missed = math.exp(-picks * (1 - missed))
    return math.ceil(math.log(1 - recall) / math.log(missed))


RUNS = runs_for(TARGET_RECALL)
_SEEDS = mix(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SET = "doc bigint, text_id bigint, set_id bigint, n int, sketch bigint, grams binary, paths array<bigint>"
_ARROW_SET = pa.schema([("doc", pa.int64()), ("text_id", pa.int64()), ("set_id", pa.int64()),
                        ("n", pa.int32()), ("sketch", pa.int64()), ("grams", pa.binary()),
                        ("paths", pa.list_(pa.int64()))])


def _sketch(grams: np.ndarray) -> int:
    """One bit from each of 64 minimum hashes."""
    low = np.full(SKETCH_BITS, np.iinfo(np.uint64).max)
    for at in range(0, len(grams), 4096):
        hashed = mix(grams[None, at:at + 4096]) * (_SEEDS[:, None] | np.uint64(1))
        np.minimum(low, hashed.min(axis=1), out=low)
    return int(np.packbits((mix(low) & np.uint64(1)).astype(np.uint8)).view(np.int64)[0])


def _stored(grams: np.ndarray) -> np.ndarray:
    """The set as it is kept: sorted 32-bit hashes."""
    return np.unique((grams >> np.uint64(32)).astype(np.uint32))


def choose_paths(grams: np.ndarray, path: int) -> np.ndarray:
    """The ways on from `path`: about `PICKS` of the set's 5-grams, the same for all sets."""
    if not len(grams):
        return np.array([path], np.int64)
    hashed = mix(mix(grams) ^ mix(np.array([path], np.int64).view(np.uint64)))
    limit = np.uint64(min(PICKS / (SIMILARITY * len(grams)), 1.0) * float((1 << 64) - 2048))
    return mix(hashed[hashed <= limit]).view(np.int64)


def document_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every text's set of 5-grams, its identity, its sketch and its first paths."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows = []
            for key, text_id, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                           batch.column(2)):
                full = np.unique(ngram_hashes(word_hashes(words.as_py()), NGRAM_WORDS))
                stored = _stored(full)
                grams = stored.astype(np.uint64)
                paths = np.unique(np.concatenate([choose_paths(grams, r) for r in range(RUNS)]))
                identity = np.array([xxhash.xxh3_64_intdigest(full.tobytes())], np.uint64)
                rows.append((key, text_id, int(identity.view(np.int64)[0]), len(grams),
                             _sketch(grams), stored.tobytes(), paths))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _ARROW_SET.types)],
                    schema=_ARROW_SET)

    return docs.select(F.col(doc_id).cast("long"), F.xxhash64(text_or_empty(text)), F.col(text)
                       ).mapInArrow(build, _SET)


def _grams_of(wanted: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """`wanted` (with `set_id`) and the 5-grams of each set, read from the set's first row."""
    return wanted.join(sets.select("set_id", "row"), "set_id").join(
        rows.select("row", "grams"), "row").drop("row")


def _split_again(crowded: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """(path, set_id) one level deeper for sets in crowded buckets."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for key, grams, paths in zip(batch.column(0).to_pylist(), batch.column(1),
                                         batch.column(2).to_pylist()):
                grams = np.frombuffer(grams.as_py(), np.uint32).astype(np.uint64)
                for path in paths:
                    ways = choose_paths(grams, path).tolist()
                    found += ways
                    ids += [key] * len(ways)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()),
                                              pa.array(ids, pa.int64())], ["path", "set_id"])

    by_set = crowded.groupBy("set_id").agg(F.collect_set("path").alias("paths"))
    return (_grams_of(by_set, rows, sets).select("set_id", "grams", "paths")
            .mapInArrow(split, "path bigint, set_id bigint"))


def _average_similarity() -> Column:
    """How alike the sets of a bucket are on average, from how often they agree in each sketch bit."""
    ones = [F.avg(F.getbit("sketch", F.lit(i)).cast("double")) for i in range(SKETCH_BITS)]
    return sum((F.pow(2 * one - 1, F.lit(2)) for one in ones), F.lit(0.0)) / SKETCH_BITS


def meetings(rows: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of set ids that met in a small bucket, and the `crowd` of every `set_id` that
    was in a large one whose sets are too much alike to be split."""
    entries = rows.select(F.explode("paths").alias("path"), "set_id").distinct()
    proposed, crowded = [], []
    for level in range(SPLITS + 1):
        entries = materialize(entries, "bucket-entries")
        buckets = materialize(entries.groupBy("path").agg(F.count(F.lit(1)).alias("members"))
                              .where("members > 1"), "buckets")
        members = (entries.join(buckets.where(F.col("members") <= SMALL_BUCKET), "path")
                   .groupBy("path").agg(F.array_sort(F.collect_set("set_id")).alias("s")))
        proposed.append(members.select(F.explode("s").alias("a"), "s").select(
            "a", F.explode(F.filter("s", lambda b: b > F.col("a"))).alias("b")))
        full = buckets.where(F.col("members") > SMALL_BUCKET).select("path")
        if full.isEmpty():
            break
        large = entries.join(full, "path")
        alike = materialize(large.join(sets.select("set_id", "sketch"), "set_id").groupBy("path").agg(
            F.min("set_id").alias("first"), _average_similarity().alias("similarity")), "alike")
        stay = F.lit(level == SPLITS) | (F.col("similarity") >= CROWD_SIMILARITY)
        crowded.append(large.join(alike.where(stay), "path").select("set_id", "first"))
        entries = _split_again(large.join(alike.where(~stay), "path").select("path", "set_id"),
                               rows, sets)
    pairs = materialize(reduce(DataFrame.union, proposed).distinct(), "met")
    if not crowded:
        return pairs, sets.select("set_id", F.col("set_id").alias("crowd")).where("false")
    crowded = materialize(reduce(DataFrame.union, crowded).distinct(), "crowded")
    roots = connected(crowded.where("set_id != first").toDF("a", "b"))
    return pairs, materialize(crowded.select("set_id").distinct().join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", F.coalesce("root", "set_id").alias("crowd")), "crowds")


def candidate_pairs(pairs: DataFrame, crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with like sizes and sketches that are not of one crowd."""
    brief = sets.select("set_id", "n", "sketch").join(crowds, "set_id", "left")
    left, right = brief.toDF("a", "na", "sa", "ca"), brief.toDF("b", "nb", "sb", "cb")
    like = ((F.least("na", "nb") >= SIMILARITY * F.greatest("na", "nb"))
            & (F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) <= MAX_UNLIKE_BITS)
            & F.coalesce(F.col("ca") != F.col("cb"), F.lit(True)))
    return pairs.join(left, "a").join(right, "b").where(like).select("a", "b")


def _shared_grams(x: list[np.ndarray], y: list[np.ndarray], like: np.ndarray) -> np.ndarray:
    """How many 5-grams each set of `x` shares with each of `y`, at least where `like` holds."""
    shared = np.zeros(like.shape, np.float32)
    if like.sum() <= 8 * sum(like.shape):
        for i, j in zip(*np.nonzero(like)):
            shared[i, j] = len(np.intersect1d(x[i], y[j], assume_unique=True))
        return shared
    common = np.intersect1d(np.concatenate(x), np.concatenate(y))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(common, grams)
        held = common[np.minimum(at, len(common) - 1)] == grams if len(common) else at < 0
        return owner[held], at[held]

    sides = places(x), places(y)
    for start in range(0, len(common), 4096):
        parts = []
        for (owner, at), size in zip(sides, like.shape):
            part = np.zeros((size, min(4096, len(common) - start)), np.float32)
            here = (at >= start) & (at < start + 4096)
            part[owner[here], at[here] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared


def _compare_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links between two blocks of a crowd, or within one: `n` of each set, and a tree of them."""
    table = table.combine_chunks()
    block = table["block"].to_numpy()
    x = np.flatnonzero(block == key[1].as_py())
    y = np.flatnonzero(block == key[2].as_py())
    ids, sketch = table["set_id"].to_numpy(), table["sketch"].to_numpy()
    grams = [np.frombuffer(g.as_py(), np.uint32) for g in table["grams"]]
    size = np.array([len(g) for g in grams], np.float64)
    linked = np.zeros((len(ids), len(ids)), bool)
    if len(x) and len(y):
        unlike = np.bitwise_count((sketch[x, None] ^ sketch[None, y]).view(np.uint64))
        sizes = size[x, None], size[None, y]
        like = ((unlike <= MAX_UNLIKE_BITS) & (x[:, None] != y[None, :])
                & (np.minimum(*sizes) >= SIMILARITY * np.maximum(*sizes)))
        shared = _shared_grams([grams[i] for i in x], [grams[i] for i in y], like)
        found = like & (shared >= SIMILARITY * (sizes[0] + sizes[1] - shared))
        linked[np.ix_(x, y)] = found
        linked[np.ix_(y, x)] = found.T
    above = np.full(len(ids), -1)
    for start in range(len(ids)):
        if above[start] < 0:
            above[start], reached = start, [start]
            while reached:
                at = reached.pop()
                fresh = np.flatnonzero(linked[at] & (above < 0))
                above[fresh] = at
                reached += fresh.tolist()
    n = linked @ table["texts"].to_numpy()
    return pa.table({"a": ids[n > 0], "b": ids[above[n > 0]], "n": n[n > 0]})


def crowd_links(crowds: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Compares every two sets of a crowd, in blocks that are dealt to different tasks.

    A row (a, b, n) says that `a` has links to `n` texts in two blocks; `b` is one of them or `a` itself,
    and over all rows these links join what all links join.
    """
    members = crowds.join(sets.select("set_id", "n", "sketch", "texts"), "set_id")
    blocks = members.groupBy("crowd").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_GRAMS, F.lit(1))).cast("int").alias("blocks"))
    placed = _grams_of(members.join(blocks, "crowd").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")), rows, sets.select("set_id", "row"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("crowd", F.least("block", "other").alias("i"),
                        F.greatest("block", "other").alias("j"), "block", "set_id", "sketch", "texts",
                        "grams"
                        ).groupBy("crowd", "i", "j").applyInArrow(
                            _compare_blocks, "a bigint, b bigint, n bigint")


def verified_links(pairs: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets have the wanted similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    paired = materialize(_grams_of(ids, rows, sets), "paired-sets")
    left = paired.select(F.col("set_id").alias("a"), F.col("grams").alias("x"))
    right = paired.select(F.col("set_id").alias("b"), F.col("grams").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(check, "a bigint, b bigint"))


def connected(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is linked to over any number of steps.

    Every round hangs each node's neighbours under its smallest one, first the larger neighbours,
    then the smaller ones, until all links lead straight to a root.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")),
                        "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = materialize(both.join(lowest, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(lowest, "u")
        edges = materialize(moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(lowest.select("u", "m")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `doc_id`, `text_id` (its text's hash), `set_id`, `root` (which tells
    classes apart, whatever their ids), `class_id` (the smallest id in its class) and `n_links`, the different texts that its text was found to be similar to.

    Texts with the same set of 5-grams form one class from the start and are not paired, but count.  A text of
    under five words is a single gram; texts without words are alike.  A null text is empty.  A row
    without an id takes part, and its class is named by the smallest id there is.
    """
    rows = materialize(document_sets(docs, doc_id, text).withColumn(
        "row", F.monotonically_increasing_id()), "sets")
    first = [F.min(c).alias(c) for c in ("row", "n", "sketch")]
    sets = materialize(rows.groupBy("set_id", "text_id").agg(*first).groupBy("set_id").agg(
        *first, F.count(F.lit(1)).alias("texts")), "distinct-sets")
    met, crowds = meetings(rows, sets)
    pairs = materialize(candidate_pairs(met, crowds, sets), "like-pairs")
    links = materialize(verified_links(pairs, rows, sets), "verified-pairs")
    links = links.union(links.select("b", "a")).join(
        sets.select(F.col("set_id").alias("b"), "texts"), "b").select("a", "b", "texts")
    links = materialize(links.union(crowd_links(crowds, rows, sets)).toDF("a", "b", "n"),
                        "verified-links")
    others = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("others"))
    counts = sets.join(others, "set_id", "left").select(
        "set_id", (F.coalesce("others", F.lit(0)) + F.col("texts") - 1).alias("n_links"))
    roots = connected(links.where("a != b")).withColumnRenamed("node", "set_id")
    named = materialize(rows.select("doc", "text_id", "set_id").join(roots, "set_id", "left").join(
        counts, "set_id").select(
            F.col("doc").alias("doc_id"), "text_id", "set_id", F.coalesce("root", "set_id").alias("root"),
            "n_links"), "classes")
    names = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(names, "root").select("doc_id", "text_id", "set_id", "root", "class_id", "n_links")
