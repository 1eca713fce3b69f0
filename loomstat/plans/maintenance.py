"""Jobs that maintain stored tables: the keyed documents table, its layouts and hand-offs,
dimensions, indicator documentation and the five statistics tables.

Every job writes under a folder it is given, or a fresh run folder inside the cluster's shared
checkpoint folder, as complete table versions (see `loomstat.sources.versioned`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.operators import catalog as C
from loomstat.operators import documents as D
from loomstat.operators import maintenance as M
from loomstat.operators import stats as S
from loomstat.operators.joins import sized_side
from loomstat.session import materialize, run_dir
from loomstat.sources import versioned as V
from loomstat.sources.exchange import write_json_chunks
from loomstat.sources.tables import (COUNTRY_CODES, DELETE_REQUESTS, FIBRE_MATERIALS,
                                     GARMENT_SCORES, GARMENT_TEMPLATES, SERVICE_SPECS,
                                     read_table)

DECEMBER = "results/2026-12/"
SUMMARY_COLUMNS = ("md5_id", "product_id", "source_file", "scored_at", "ecs", "days_of_wear",
                   "delivered_rows")
STATS_TABLES = ("stats_countries", "stats_days_of_wear", "stats_impacts", "stats_outliers",
                "stats_ranking")


def summary(docs: DataFrame) -> DataFrame:
    """The documents table's summary columns (key, product, delivery, headline scores)."""
    return docs.select("md5_id", "product_id", "source_file", "scored_at",
                       F.col("impacts.ecs").alias("ecs"),
                       F.col("daysOfWear").alias("days_of_wear"), "delivered_rows")


# --- the keyed documents table -------------------------------------------------------------

def write_documents(docs: DataFrame, table_dir: str, loads: list[str] | None = None) -> int:
    """Writes a new version of a documents table, stored by product type."""
    return V.write_version(docs, table_dir, partition_by=("product_id",),
                           ranges=("product_id", "md5_id"), loads=loads)


def change_documents(rows: DataFrame | None, table_dir: str, removed: DataFrame | None = None,
                     loads: list[str] | None = None) -> None:
    """Replaces or adds documents and takes out the keys in `removed`, without rewriting the table."""
    V.write_changes(rows, table_dir, removed, loads=loads, partition_by=("product_id",),
                    ranges=("product_id", "md5_id"))


def load_documents(raw: DataFrame, table_dir: str, load: str, reset: bool = False) -> int:
    """Load delivered rows into the documents table; returns the version that holds them.

    `load` identifies these rows, such as the name of their delivery: a load that the table holds
    already changes nothing, while equal rows of another load count again.  A reset, or a missing
    table, is a full reload.  Otherwise the batch is merged into the newest version.
    """
    spark = raw.sparkSession
    batch = D.documents(raw)
    stored = None if reset else V.read_current(spark, table_dir)
    if stored is None:
        return write_documents(batch, table_dir, [load])
    if load not in V.applied_loads(spark, table_dir):
        batch = materialize(batch, "batch")
        change_documents(D.merge_documents(rows_of(stored, batch), batch), table_dir, loads=[load])
    return V.latest_version(spark, table_dir)


def rows_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored documents with a key of `batch`."""
    keys = sized_side(batch.select(F.col("md5_id").alias("__key")).distinct())
    return stored.join(keys, F.col("md5_id").eqNullSafe(F.col("__key")), "left_semi")


def load_scored_results(spark: SparkSession, tables: str, table_dir: str | None = None,
                        load: str | None = None, reset: bool = False) -> DataFrame:
    """Loads the delivered rows; returns the stored table's summary columns.

    `load` identifies them (by default their folder), so a kept table takes them once and keeps its other
    loads.  A reset, or a missing table, is a full reload.
    """
    table_dir = table_dir or os.path.join(run_dir(spark, "documents"), "documents")
    load_documents(read_table(spark, tables, GARMENT_SCORES), table_dir, load or tables, reset)
    return summary(V.read_current(spark, table_dir))


def _december_split(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, tables, GARMENT_SCORES)
    late = F.col("source_file").startswith(DECEMBER)
    target = D.documents(raw.where(~late))
    incoming = D.documents(raw.where(late))
    return target, incoming


def classify_changes(spark: SparkSession, tables: str) -> DataFrame:
    """December's deliveries classified against the table loaded from earlier months."""
    target, incoming = _december_split(spark, tables)
    return M.classify_changes(target.drop("delivered_rows"), incoming.drop("delivered_rows"))


def upsert_documents(spark: SparkSession, tables: str, table_dir: str | None = None,
                     reset: bool = False) -> DataFrame:
    """Merges December's batch into the stored table, writing only the rows that it changes.

    A missing table starts from the earlier months, as does every run with `reset`.  A kept table takes
    from them only keys that it lacks, so what is stored stays.  The same batch again changes nothing.
    """
    table_dir = table_dir or os.path.join(run_dir(spark, "upsert"), "documents")
    target, incoming = (df.drop("delivered_rows") for df in _december_split(spark, tables))
    stored = None if reset else V.read_current(spark, table_dir)
    if stored is None:
        write_documents(M.upsert(target, incoming.select(*target.columns)), table_dir)
    else:
        incoming = materialize(incoming.select(*stored.columns), "incoming")
        missing = target.select(*stored.columns).join(stored.select("md5_id"), "md5_id", "left_anti")
        change_documents(M.upsert(rows_of(stored, incoming).union(missing), incoming), table_dir)
    return V.read_current(spark, table_dir).select(
        "md5_id", "source_file", "scored_at", F.col("impacts.ecs").alias("ecs"),
        F.col("daysOfWear").alias("days_of_wear"))


def delete_products(spark: SparkSession, tables: str, table_dir: str | None = None
                    ) -> DataFrame:
    """Applies deletion requests to the documents table, loaded first where there is none; reports
    each key."""
    table_dir = table_dir or os.path.join(run_dir(spark, "delete"), "documents")
    if V.latest_version(spark, table_dir) is None:
        load_documents(read_table(spark, tables, GARMENT_SCORES), table_dir, tables)
    return apply_deletions(V.read_current(spark, table_dir), table_dir,
                           read_table(spark, tables, DELETE_REQUESTS))


def apply_deletions(stored: DataFrame, table_dir: str, requests: DataFrame) -> DataFrame:
    """Takes the requested keys out of the table; returns the per-key report."""
    _, report = M.delete_by_key(stored, requests.select("md5_id", "request_id"))
    report = materialize(report, "deletions")
    change_documents(None, table_dir, report.where("outcome = 'deleted'").select("md5_id"))
    return report


# --- layouts and hand-offs -----------------------------------------------------------------

def write_lookup_layout(docs: DataFrame, path: str) -> None:
    """Documents stored by product type, each file a contiguous md5_id range in key order.

    Range partitioning on (product_id, md5_id) splits a large product type over many tasks
    (no single-task hot group), and per-file min/max statistics let a key lookup skip files.
    """
    ordered = (docs.repartitionByRange("product_id", "md5_id")
               .sortWithinPartitions("product_id", "md5_id"))
    V.in_folders(ordered, ("product_id",)).mode("overwrite").parquet(path)


def lookup_layout(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Writes the documents in the lookup layout; returns per product type the document
    count and key range actually stored."""
    path = path or os.path.join(run_dir(spark, "lookup-layout"), "documents")
    write_lookup_layout(D.documents(read_table(spark, tables, GARMENT_SCORES)), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("documents"), F.min("md5_id").alias("min_md5_id"),
        F.max("md5_id").alias("max_md5_id"))


def write_result_chunks(spark: SparkSession, tables: str, path: str | None = None,
                        rows: int = 10_000) -> DataFrame:
    """JSON Lines hand-off files per product type, at most `rows` documents per file."""
    path = path or os.path.join(run_dir(spark, "result-chunks"), "documents")
    docs = D.documents(read_table(spark, tables, GARMENT_SCORES))
    write_json_chunks(docs, path, "product_id", rows)
    written = spark.read.schema(docs.schema).json(path)
    return written.groupBy("product_id").agg(F.count(F.lit(1)).alias("documents"))


# --- dimensions and documentation ------------------------------------------------------------

def _snapshot(spark: SparkSession, tables: str, name: str) -> DataFrame | None:
    path = os.path.join(tables, f"{name}.parquet")
    return read_table(spark, tables, name) if V.path_exists(spark, path) else None


def load_dimensions(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Replaces each dimension table that has a snapshot; returns all members loaded."""
    out_dir = out_dir or run_dir(spark, "dimensions")
    members = C.dimension_members(_snapshot(spark, tables, COUNTRY_CODES),
                                  _snapshot(spark, tables, FIBRE_MATERIALS),
                                  _snapshot(spark, tables, GARMENT_TEMPLATES))
    for name, df in members.items():
        V.write_version(df, os.path.join(out_dir, name))
    loaded = [V.read_current(spark, os.path.join(out_dir, name)) for name in members]
    result = loaded[0]
    for df in loaded[1:]:
        result = result.unionByName(df)
    return result


def publish_indicator_docs(spark: SparkSession, tables: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Replaces the indicator documentation table from the newest interface document."""
    out_dir = out_dir or run_dir(spark, "indicator-docs")
    docs = C.indicator_docs(read_table(spark, tables, SERVICE_SPECS))
    V.write_version(docs, os.path.join(out_dir, "impacts_documentation"))
    return V.read_current(spark, os.path.join(out_dir, "impacts_documentation"))


# --- statistics tables -----------------------------------------------------------------------

def write_statistics(docs: DataFrame, stats_root: str, types: DataFrame | None = None) -> DataFrame:
    """Writes the five statistics tables as new versions; returns (table_name, row_count).

    Outliers are computed from the fence table just written, so the two always agree.  With `types`
    (a table of `product_id`), only these product types are computed anew and all others keep their
    rows; the ranking is always one of all documents.  Missing tables are computed whole.
    """
    spark = docs.sparkSession
    docs = docs.select("md5_id", "product_id", "impacts", "inputs", "daysOfWear")
    ranking = S.impact_ranking(docs)
    written = {}
    if any(V.latest_version(spark, os.path.join(stats_root, name)) is None for name in STATS_TABLES):
        types = None
    if types is not None:
        types = sized_side(types.select(F.col("product_id").alias("__type")).distinct())
        docs = materialize(_of_types(docs, types), "documents")

    def put(name: str, df: DataFrame, by_type: bool = True) -> DataFrame:
        table = os.path.join(stats_root, name)
        if types is not None and by_type:
            df = df.unionByName(_of_types(V.read_current(spark, table), types, "left_anti"))
        V.write_version(df, table)
        written[name] = V.read_current(spark, table)
        return written[name]

    put("stats_countries", S.country_role_stats(docs, how="inner"))
    put("stats_days_of_wear", S.days_of_wear_stats(docs))
    fences = put("stats_impacts", S.impact_stats(S.impacts_long(docs)))
    put("stats_outliers", S.impact_outliers(S.outlier_long(docs), fences, inclusive=True))
    put("stats_ranking", ranking, by_type=False)
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _of_types(rows: DataFrame, types: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(types, F.col("product_id").eqNullSafe(F.col("__type")), how)


# Stable order of each stored statistics table when it is served a page at a time.
STATS_ORDER = {
    "stats_countries": ("product_id", "country_name"),
    "stats_days_of_wear": ("product_id",),
    "stats_impacts": ("product_id", "impact_type"),
    "stats_outliers": ("impact_type", "product_id", "md5_id"),
    "stats_ranking": ("ranking", "position"),
}


def read_stats(spark: SparkSession, stats_root: str, name: str, limit: int | None = None
               ) -> DataFrame:
    """A stored statistics table as last written; with `limit`, its first rows in the
    table's stable order (the outlier page serves 200)."""
    if name not in STATS_ORDER:
        raise ValueError(f"unknown statistics table {name!r}")
    table = V.read_current(spark, os.path.join(stats_root, name))
    if table is None:
        raise FileNotFoundError(f"no statistics table {name!r} under {stats_root}")
    return table.orderBy(*STATS_ORDER[name]).limit(limit) if limit else table


def refresh_statistics(spark: SparkSession, tables: str, stats_root: str | None = None,
                       table_dir: str | None = None) -> DataFrame:
    """Rebuilds the statistics tables from the documents table in `table_dir`, or without it from the
    documents of the delivered rows."""
    stats_root = stats_root or run_dir(spark, "statistics")
    if table_dir:
        return write_statistics(V.read_current(spark, table_dir), stats_root)
    docs = materialize(D.documents(read_table(spark, tables, GARMENT_SCORES),
                                   ["impacts", "inputs", "daysOfWear"]), "documents")
    return write_statistics(docs, stats_root)


# Reference SQL (DuckDB dialect).
_DOCS = """
WITH documents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT g.*, g.inputs.product.id AS product_id,
           row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY md5_id) AS delivered_rows
    FROM garment_scores g)
  WHERE _rn = 1)"""

LOAD_SCORED_RESULTS_SQL = f"""{_DOCS}
SELECT md5_id, product_id, source_file, scored_at, impacts.ecs AS ecs,
       daysOfWear AS days_of_wear, delivered_rows FROM documents"""

DELETE_PRODUCTS_SQL = f"""{_DOCS}
SELECT r.md5_id,
       CASE WHEN bool_or(d.md5_id IS NOT NULL) THEN 'deleted' ELSE 'missing' END AS outcome,
       min(r.request_id) AS first_request_id, count(*) AS requests
FROM delete_requests r LEFT JOIN documents d ON d.md5_id = r.md5_id
GROUP BY r.md5_id"""

LOOKUP_LAYOUT_SQL = f"""{_DOCS}
SELECT product_id, count(*) AS documents, min(md5_id) AS min_md5_id, max(md5_id) AS max_md5_id
FROM documents GROUP BY product_id"""

WRITE_RESULT_CHUNKS_SQL = f"""{_DOCS}
SELECT product_id, count(*) AS documents FROM documents GROUP BY product_id"""

LOAD_DIMENSIONS_SQL = """
SELECT 'countries' AS dimension, code AS member_id, name FROM country_codes
UNION ALL SELECT 'materials', id, name FROM fibre_materials
UNION ALL SELECT DISTINCT 'products', product_type, NULL FROM garment_templates
UNION ALL SELECT DISTINCT 'fabric_processes', fabric_process, NULL FROM garment_templates"""

_SPLIT_DOCS = """
WITH ranked AS (
  SELECT g.*, starts_with(source_file, 'results/2026-12/') AS late,
         row_number() OVER (PARTITION BY md5_id, starts_with(source_file, 'results/2026-12/')
                            ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS _rn
  FROM garment_scores g),
target AS (SELECT * EXCLUDE (_rn, late) FROM ranked WHERE NOT late AND _rn = 1),
incoming AS (SELECT * EXCLUDE (_rn, late) FROM ranked WHERE late AND _rn = 1)"""

UPSERT_DOCUMENTS_SQL = f"""{_SPLIT_DOCS}
SELECT coalesce(i.md5_id, t.md5_id) AS md5_id,
       coalesce(i.source_file, t.source_file) AS source_file,
       coalesce(i.scored_at, t.scored_at) AS scored_at,
       coalesce(i.impacts, t.impacts).ecs AS ecs,
       coalesce(i.daysOfWear, t.daysOfWear) AS days_of_wear
FROM target t FULL OUTER JOIN incoming i ON i.md5_id = t.md5_id"""

CLASSIFY_CHANGES_SQL = f"""{_SPLIT_DOCS}
SELECT i.md5_id,
       CASE WHEN t.md5_id IS NULL THEN 'new'
            WHEN i.daysOfWear IS NOT DISTINCT FROM t.daysOfWear
             AND i.impacts IS NOT DISTINCT FROM t.impacts
             AND i.inputs IS NOT DISTINCT FROM t.inputs
             AND i.lifeCycle IS NOT DISTINCT FROM t.lifeCycle
             AND i.durability IS NOT DISTINCT FROM t.durability
             AND i.useNbCycles IS NOT DISTINCT FROM t.useNbCycles
             AND i.transport IS NOT DISTINCT FROM t.transport
             AND i.complementsImpacts IS NOT DISTINCT FROM t.complementsImpacts
            THEN 'unchanged' ELSE 'changed' END AS change
FROM incoming i LEFT JOIN target t ON t.md5_id = i.md5_id"""

PUBLISH_INDICATOR_DOCS_SQL = """
WITH latest AS (SELECT spec FROM service_specs ORDER BY fetched_at DESC LIMIT 1),
props AS (
  SELECT unnest(json_keys(spec, '$.components.schemas.Impacts.properties')) AS code, spec
  FROM latest)
SELECT code,
       json_extract_string(spec, '$.components.schemas.Impacts.properties."' || code
                                 || '".description') AS description
FROM props WHERE description IS NOT NULL"""
