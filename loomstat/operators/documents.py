"""The documents table: one current row per request hash.

Scored documents land with repeats (exact duplicates, re-deliveries, re-scores).  The current
row of a key is the delivered row with the greatest `source_file`, then the latest
`scored_at`.  It is chosen with one `max_by` aggregate keyed on `md5_id`, which combines
map-side, so a key delivered a huge number of times never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.joins import BROADCAST_MAX_ROWS
from loomstat.schemas import INDICATOR_CODES, clean_code

ORDER_KEY = ("source_file", "scored_at")


def _order(packed: Column) -> Column:
    """Which delivered row is current: greatest source_file, then latest scored_at.  Rows
    that still tie prefer a known days of wear and overall score (larger first), then a hash
    of the row, so the choice is the same on every run."""
    return F.struct(*[F.col(c) for c in ORDER_KEY], F.col("daysOfWear").alias("_dow"),
                    F.col("impacts").getField("ecs").cast("double").alias("_ecs"),
                    F.xxhash64(packed).alias("_tie"))


def normalized_impacts(impacts: Column | None = None) -> Column:
    """Indicators renamed by name ('-' becomes '_'), all typed double, in the standard order."""
    impacts = F.col("impacts") if impacts is None else impacts
    return F.struct(*[impacts.getField(code).cast("double").alias(clean_code(code))
                      for code in INDICATOR_CODES])


def product_id_of(inputs: Column | None = None) -> Column:
    """`inputs.product.id`; null when the product struct or its id is absent."""
    inputs = F.col("inputs") if inputs is None else inputs
    return inputs.getField("product").getField("id")


def lift_product_id(raw: DataFrame) -> DataFrame:
    """Every delivered row with its product type lifted to a top-level column."""
    return raw.withColumn("product_id", product_id_of())


def _as_columns(fields) -> dict[str, Column]:
    if isinstance(fields, Mapping):
        return {name: (F.col(c) if isinstance(c, str) else c) for name, c in fields.items()}
    return {name: F.col(name) for name in fields}


def current_rows(raw: DataFrame, fields: Mapping[str, Column | str] | Iterable[str] | None = None,
                 count_as: str | None = "delivered_rows") -> DataFrame:
    """One row per `md5_id`: the listed fields of its current row, plus the delivered count.

    Pass only the fields a query needs: the scan then reads only those (nested) columns.
    Without `fields`, every delivered column is carried.
    """
    cols = _as_columns(fields if fields is not None
                       else [c for c in raw.columns if c != "md5_id"])
    cols.pop("md5_id", None)
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    aggs = [F.max_by(packed, _order(packed)).alias("_cur")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = raw.groupBy("md5_id").agg(*aggs)
    return out.select("md5_id", *[F.col("_cur")[n].alias(n) for n in cols],
                      *([count_as] if count_as else []))


def candidates(raw: DataFrame, predicate: Column) -> DataFrame:
    """Delivered rows of the keys that have at least one row matching `predicate`.

    The predicate (on delivered columns) is pushed into the scan, so de-duplication only
    shuffles the keys that can possibly match; re-apply it to the current rows afterwards.
    Too many keys to broadcast give back all keyed rows instead: a join would shuffle them one by
    one, while the aggregate that follows combines the rows of a key in every task first.
    """
    keys = raw.where(predicate).select("md5_id").distinct()
    if keys.count() > BROADCAST_MAX_ROWS:
        return raw.where(F.col("md5_id").isNotNull())
    return raw.join(F.broadcast(keys), "md5_id", "left_semi")


def inputs_subset(*paths: str) -> Column:
    """An `inputs` struct holding only the listed top-level members (for narrow scans)."""
    return F.struct(*[F.col(f"inputs.{p}").alias(p) for p in paths])


def documents(raw: DataFrame, fields=None, inputs: Column | None = None) -> DataFrame:
    """Current documents with normalized indicators and a top-level `product_id`.

    `fields` lists the delivered top-level columns to keep (default: all of them); `inputs`
    replaces the carried `inputs` struct by a narrower one.
    """
    keep = [c for c in (raw.columns if fields is None else fields)
            if c not in ("md5_id", "impacts", "inputs")]
    wanted = {c: F.col(c) for c in keep}
    if fields is None or "impacts" in fields:
        wanted["impacts"] = normalized_impacts()
    if fields is None or "inputs" in fields:
        wanted["inputs"] = F.col("inputs") if inputs is None else inputs
    wanted["product_id"] = product_id_of()
    return current_rows(raw, wanted)


def load_summary(raw: DataFrame) -> DataFrame:
    """The keyed load's summary columns for every current document."""
    return current_rows(raw, {
        "product_id": product_id_of(),
        "source_file": F.col("source_file"),
        "scored_at": F.col("scored_at"),
        "ecs": F.col("impacts").getField("ecs").cast("double"),
        "days_of_wear": F.col("daysOfWear").cast("double"),
    })


def merge_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of current documents (with `delivered_rows`) into stored ones.

    The result is what one load of both inputs' delivered rows gives: the current row is chosen
    by the same order, and delivered counts add up.  Merging is associative and commutative, so
    the table does not depend on how deliveries are split into loads or on their order.
    """
    return merge_current(stored.unionByName(batch.select(*stored.columns)))


def merge_current(rows: DataFrame) -> DataFrame:
    """Current documents from any union of current-document pieces (delivered counts add)."""
    columns = [c for c in rows.columns if c not in ("md5_id", "delivered_rows")]
    packed = F.struct(*[F.col(c) for c in columns])
    merged = rows.groupBy("md5_id").agg(F.max_by(packed, _order(packed)).alias("_cur"),
                                        F.sum("delivered_rows").alias("delivered_rows"))
    return merged.select("md5_id", *[F.col("_cur")[c].alias(c) for c in columns],
                         "delivered_rows")
