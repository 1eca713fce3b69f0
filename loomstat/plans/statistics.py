"""Statistics jobs over the documents table, and its keyed load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.operators import documents as D
from loomstat.operators.numbering import numbered
from loomstat.operators import stats as S
from loomstat.operators.components import indicator_components as components_of
from loomstat.schemas import INDICATOR_CODES, clean_code
from loomstat.session import materialize
from loomstat.operators.joins import sized_side
from loomstat.operators.quantiles import ceil_rank, rank_statistics
from loomstat.sources import versioned as V
from loomstat.sources.tables import FIBRE_MATERIALS, GARMENT_SCORES, read_table


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, GARMENT_SCORES)


def _docs(spark: SparkSession, tables: str, *fields: str, inputs=None) -> DataFrame:
    return D.documents(_raw(spark, tables), list(fields), inputs)


def _ROLE_INPUTS():
    return D.inputs_subset("countryFabric", "countryMaking")


def load_scored_results_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per request hash, with its delivered-row count."""
    return D.load_summary(_raw(spark, tables))


def lift_product_id(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered row with its product type as a top-level column."""
    return D.lift_product_id(_raw(spark, tables)).select(
        "md5_id", "source_file", "scored_at", "product_id")


def impacts_long(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's 21 indicators as rows, nulls kept: the base of per-indicator stats."""
    return S.impacts_long(_docs(spark, tables, "impacts"))


def impact_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quartiles, mean, extremes and Tukey fences per product type and indicator."""
    docs = materialize(_docs(spark, tables, "impacts"))
    return S.impact_stats(S.impacts_long(docs), exact=True)


def impact_stats_approx(spark: SparkSession, tables: str) -> DataFrame:
    """The same distributions from the mergeable sketch alone, for very large tables."""
    return S.impact_stats(S.impacts_long(_docs(spark, tables, "impacts")), exact=False)


def days_of_wear_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quartiles, extremes and mean of days of wear per product type."""
    docs = materialize(_docs(spark, tables, "daysOfWear"))
    return S.days_of_wear_stats(docs, exact=True)


def days_of_wear_stats_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Days-of-wear summary from the mergeable sketch alone, for very large tables."""
    return S.days_of_wear_stats(_docs(spark, tables, "daysOfWear"), exact=False)


def _outliers(spark: SparkSession, tables: str, inclusive: bool) -> DataFrame:
    fields = {"impacts": D.normalized_impacts(), "product_id": D.product_id_of()}
    fields.update({name: F.col(path) for name, path in S.OUTLIER_ATTRIBUTES})
    docs = materialize(D.current_rows(_raw(spark, tables), fields, count_as=None))
    stats = S.impact_stats(S.impacts_long(docs), exact=True)
    return S.impact_outliers(S.outlier_long(docs), stats, inclusive)


def impact_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Every indicator value on or beyond its product type's fences."""
    return _outliers(spark, tables, inclusive=True)


def impact_outliers_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator values strictly beyond the fences (constant indicators give none)."""
    return _outliers(spark, tables, inclusive=False)


def read_stats_page(spark: SparkSession, tables: str, stats_root: str | None = None) -> DataFrame:
    """The first 200 outliers by indicator, product type and key.

    With `stats_root` the page comes from the statistics tables stored there; without it the outliers are
    computed.
    """
    if stats_root:
        return S.stats_page(V.read_current(spark, os.path.join(stats_root, "stats_outliers")), 200)
    return S.stats_page(_outliers(spark, tables, inclusive=True), 200)


def impact_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest and 20 lowest overall scores, table-wide."""
    return S.impact_ranking(_docs(spark, tables, "impacts", "inputs",
                                  inputs=D.inputs_subset("product")))


def impact_row_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted mean of each document's 21 indicators: the crude best/worst measure."""
    return S.row_mean(_docs(spark, tables, "impacts"))


def role_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Garments per role (fabric, making), product type and country name."""
    return S.role_counts(_docs(spark, tables, "inputs", inputs=_ROLE_INPUTS())).select(
        "role", "product_id", "country_name", "garments")


def product_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Documents per product type, the null product its own group."""
    return S.product_totals(_docs(spark, tables))


def product_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct product types present in the documents table."""
    return S.product_ids(_docs(spark, tables))


def country_role_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per product type and country seen in both roles: fabric and making counts, total."""
    docs = _docs(spark, tables, "inputs", inputs=_ROLE_INPUTS())
    return S.country_role_stats(docs, how="inner")


def country_role_stats_full(spark: SparkSession, tables: str) -> DataFrame:
    """As the country statistics, keeping countries seen in only one role (count 0)."""
    docs = _docs(spark, tables, "inputs", inputs=_ROLE_INPUTS())
    return S.country_role_stats(docs, how="full")


def material_impact_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Overall-score distribution per main fibre (the first material of the blend), with the
    fibre's name and origin: which fibres drive the score."""
    docs = materialize(D.current_rows(_raw(spark, tables), {
        "material_id": F.get(F.col("inputs.materials"), 0).getField("material").getField("id"),
        "ecs": F.col("impacts").getField("ecs").cast("double")}, count_as=None))
    stats = S.distribution_stats(docs, ["material_id"], "ecs", exact=True)
    counts = docs.groupBy("material_id").agg(F.count(F.lit(1)).alias("documents"))
    fibres = sized_side(read_table(spark, tables, FIBRE_MATERIALS).select(
        F.col("id").alias("material_id"), F.col("name").alias("material_name"), "origin"))
    return (counts.join(stats, counts["material_id"].eqNullSafe(stats["material_id"]))
            .drop(stats["material_id"])
            .join(fibres, "material_id", "left")
            .select("material_id", "material_name", "origin", "documents", "q1", "median",
                    "q3", "mean", "min", "max"))


def country_outlier_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per making country and indicator: documents with a value, how many lie on or beyond
    their product type's fences, and the share: where suppliers' garments stand out."""
    fields = {"impacts": D.normalized_impacts(), "product_id": D.product_id_of()}
    fields.update({name: F.col(path) for name, path in S.OUTLIER_ATTRIBUTES})
    docs = materialize(D.current_rows(_raw(spark, tables), fields, count_as=None))
    stats = S.impact_stats(S.impacts_long(docs), exact=True)
    long = S.outlier_long(docs).where(F.col("value").isNotNull())
    fences = sized_side(stats.where(F.col("product_id").isNotNull())
                        .select("product_id", "impact_type", "lower_fence", "upper_fence"))
    flagged = long.join(fences, ["product_id", "impact_type"]).withColumn(
        "_out", (F.col("value") >= F.col("upper_fence")) | (F.col("value") <= F.col("lower_fence")))
    return (flagged.groupBy("country_making", "impact_type")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if("_out").alias("outliers"))
            .withColumn("share", F.col("outliers") / F.col("documents")))


def score_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per product type and landing month (the month folder of the current row's result
    file): documents and exact median overall score, with the median of the calendar month before
    (null if nothing landed in it) and the change, to see whether re-scoring or new scenarios move a
    product type's footprint."""
    docs = materialize(D.current_rows(_raw(spark, tables), {
        "product_id": D.product_id_of(),
        "month": F.regexp_extract(F.col("source_file"), r"^results/([0-9]{4}-[0-9]{2})/", 1),
        "ecs": F.col("impacts").getField("ecs").cast("double")}, count_as=None))
    medians = rank_statistics(docs, ["product_id", "month"], "ecs",
                              {"median_ecs": (0.5, ceil_rank(0.5))},
                              {"documents": lambda v: F.count(F.lit(1))})
    # one row per product type and month: the window orders months, never documents
    by_month = Window.partitionBy("product_id").orderBy("month")
    first_day = F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd")
    month_before = F.date_format(F.add_months(first_day, -1), "yyyy-MM")
    previous = F.when(F.lag("month").over(by_month) == month_before, F.lag("median_ecs").over(by_month))
    return (medians.withColumn("previous_median", previous)
            .select("product_id", "month", "documents", "median_ecs", "previous_median",
                    (F.col("median_ecs") - F.col("previous_median")).alias("change")))


def indicator_components(spark: SparkSession, tables: str) -> DataFrame:
    """The independent directions that explain 99% of how the documents' indicators vary."""
    return components_of(materialize(_docs(spark, tables, "impacts"), "documents"))


def service_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and indicator, how often the scoring service changed its answer to a request that it had
    scored before, and by how much.

    Deliveries of one scoring count once.  Only requests scored more than once are put in order, over the
    whole table rather than per request, so one that was scored very often spreads over many tasks.
    """
    raw = _raw(spark, tables)
    again = sized_side(raw.groupBy("md5_id").agg(F.min("scored_at").alias("a"), F.max("scored_at").alias("b"))
                       .where("a < b").select("md5_id"))
    codes = {clean_code(c): F.col("impacts").getField(c) for c in INDICATOR_CODES}
    scorings = raw.join(again, "md5_id", "left_semi").groupBy("md5_id", "scored_at").agg(
        F.struct(*[F.max(v).alias(c) for c, v in codes.items()]).alias("later"))
    placed = numbered(scorings, "md5_id", "scored_at")
    before = placed.select("md5_id", (F.col("position") + 1).alias("position"), F.col("later").alias("earlier"))
    month = F.date_format(F.to_utc_timestamp("scored_at", F.current_timezone()), "yyyy-MM")
    pairs = placed.join(before, ["md5_id", "position"]).select(month.alias("month"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("impact_type"), F.col("earlier")[c].alias("x"), F.col("later")[c].alias("y"))
        for c in codes])).alias("v")).select("month", "v.*")
    return pairs.groupBy("month", "impact_type").agg(
        F.count(F.col("x") + F.col("y")).alias("compared"), F.count_if(F.col("x") != F.col("y")).alias("changed"),
        F.avg(F.try_divide("y", "x") - 1).alias("mean_change"))


# Reference SQL (DuckDB dialect, landing tables registered as views under their names).  Each
# states what the job of the same name returns; tests compare the two.

CURRENT_DOCUMENTS_SQL = """
documents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT g.*, g.inputs.product.id AS product_id,
           row_number() OVER (PARTITION BY md5_id ORDER BY source_file DESC, scored_at DESC,
                                     daysOfWear DESC NULLS LAST, impacts.ecs DESC NULLS LAST) AS _rn,
           count(*) OVER (PARTITION BY md5_id) AS delivered_rows
    FROM garment_scores g)
  WHERE _rn = 1)"""

IMPACTS_LONG_SQL_CTE = """
long AS (
  SELECT md5_id, product_id, impact_type, value FROM (
    SELECT md5_id, product_id,
      impacts.acd AS acd, impacts.cch AS cch, impacts.etf AS etf, impacts."etf-c" AS etf_c,
      impacts.fru AS fru, impacts.fwe AS fwe, impacts.htc AS htc, impacts."htc-c" AS htc_c,
      impacts.htn AS htn, impacts."htn-c" AS htn_c, impacts.ior AS ior, impacts.ldu AS ldu,
      impacts.mru AS mru, impacts.ozd AS ozd, impacts.pco AS pco, impacts.pma AS pma,
      impacts.swe AS swe, impacts.tre AS tre, impacts.wtu AS wtu, impacts.ecs AS ecs,
      impacts.pef AS pef
    FROM documents)
  UNPIVOT INCLUDE NULLS (value FOR impact_type IN
    (acd, cch, etf, etf_c, fru, fwe, htc, htc_c, htn, htn_c, ior, ldu, mru, ozd, pco, pma, swe,
     tre, wtu, ecs, pef)))"""

LOAD_SCORED_RESULTS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}
SELECT md5_id, product_id, source_file, scored_at, impacts.ecs AS ecs,
       daysOfWear AS days_of_wear, delivered_rows
FROM documents"""

LIFT_PRODUCT_ID_SQL = """
SELECT md5_id, source_file, scored_at, inputs.product.id AS product_id FROM garment_scores"""

IMPACTS_LONG_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}, {IMPACTS_LONG_SQL_CTE}
SELECT md5_id, product_id, impact_type, value FROM long"""


def _discrete_quartiles_sql(source: str, keys: str, value: str) -> str:
    """Quartiles at position ceil(p*n) plus mean/min/max per group, nulls ignored."""
    return f"""
ranked AS (
  SELECT {keys}, {value} AS v,
         row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {source} WHERE {value} IS NOT NULL),
quart AS (
  SELECT {keys},
         max(CASE WHEN rn = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
         max(CASE WHEN rn = greatest(1, ceil(0.5 * n)) THEN v END) AS median,
         max(CASE WHEN rn = greatest(1, ceil(0.75 * n)) THEN v END) AS q3
  FROM ranked GROUP BY {keys}),
moments AS (
  SELECT {keys}, avg({value}) AS mean, min({value}) AS min, max({value}) AS max
  FROM {source} GROUP BY {keys})"""


IMPACT_STATS_SQL_CTE = f"""{_discrete_quartiles_sql("long", "product_id, impact_type", "value")},
stats AS (
  SELECT m.product_id, m.impact_type, q.q1, q.median, q.q3, m.mean, m.min, m.max,
         q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
  FROM moments m LEFT JOIN quart q
    ON m.product_id IS NOT DISTINCT FROM q.product_id AND m.impact_type = q.impact_type)"""

IMPACT_STATS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}, {IMPACTS_LONG_SQL_CTE}, {IMPACT_STATS_SQL_CTE}
SELECT * FROM stats"""

DAYS_OF_WEAR_STATS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}, {_discrete_quartiles_sql("documents", "product_id", "daysOfWear")}
SELECT m.product_id, q.q1, q.median, q.q3, m.min, m.max, m.mean
FROM moments m LEFT JOIN quart q ON m.product_id IS NOT DISTINCT FROM q.product_id"""


def _outliers_sql(hit: str) -> str:
    return f"""
WITH {CURRENT_DOCUMENTS_SQL}, {IMPACTS_LONG_SQL_CTE}, {IMPACT_STATS_SQL_CTE}
SELECT l.md5_id, l.product_id, l.impact_type, l.value, s.lower_fence, s.upper_fence,
       d.inputs.mass AS mass, d.inputs.fabricProcess AS fabric_process,
       d.inputs.countryFabric.code AS country_fabric, d.inputs.countryMaking.code AS country_making
FROM long l
JOIN stats s ON l.product_id = s.product_id AND l.impact_type = s.impact_type
JOIN documents d ON d.md5_id = l.md5_id
WHERE l.value IS NOT NULL AND ({hit})"""


IMPACT_OUTLIERS_SQL = _outliers_sql("l.value >= s.upper_fence OR l.value <= s.lower_fence")
IMPACT_OUTLIERS_STRICT_SQL = _outliers_sql("l.value > s.upper_fence OR l.value < s.lower_fence")
READ_STATS_PAGE_SQL = f"""
SELECT * FROM ({IMPACT_OUTLIERS_SQL}) ORDER BY impact_type, product_id, md5_id LIMIT 200"""

IMPACT_RANKING_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL},
scored AS (
  SELECT md5_id, inputs.product.id AS product_id, inputs.product.name AS product_name,
         impacts.ecs AS ecs FROM documents WHERE impacts.ecs IS NOT NULL)
SELECT * FROM (
  SELECT 'highest_impact' AS ranking,
         CAST(row_number() OVER (ORDER BY ecs DESC, md5_id) AS INTEGER) AS position,
         md5_id, product_id, product_name, ecs FROM scored)
WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'lowest_impact' AS ranking,
         CAST(row_number() OVER (ORDER BY ecs, md5_id) AS INTEGER) AS position,
         md5_id, product_id, product_name, ecs FROM scored)
WHERE position <= 20"""

IMPACT_ROW_MEAN_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}, {IMPACTS_LONG_SQL_CTE}
SELECT md5_id, any_value(product_id) AS product_id, CAST(count(value) AS INTEGER) AS non_null,
       avg(value) AS row_mean
FROM long GROUP BY md5_id"""

ROLE_COUNTS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}
SELECT 'fabric' AS role, product_id, inputs.countryFabric.name AS country_name,
       count(*) AS garments FROM documents GROUP BY ALL
UNION ALL
SELECT 'making' AS role, product_id, inputs.countryMaking.name AS country_name,
       count(*) AS garments FROM documents GROUP BY ALL"""

PRODUCT_TOTALS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}
SELECT product_id, count(*) AS total_products FROM documents GROUP BY product_id"""

PRODUCT_IDS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}
SELECT DISTINCT product_id FROM documents"""


def _country_role_stats_sql(keep: str) -> str:
    return f"""
WITH {CURRENT_DOCUMENTS_SQL},
fabric AS (SELECT product_id, inputs.countryFabric.name AS country_name, count(*) AS c
           FROM documents WHERE product_id IS NOT NULL AND inputs.countryFabric.name IS NOT NULL
           GROUP BY ALL),
making AS (SELECT product_id, inputs.countryMaking.name AS country_name, count(*) AS c
           FROM documents WHERE product_id IS NOT NULL AND inputs.countryMaking.name IS NOT NULL
           GROUP BY ALL),
totals AS (SELECT product_id, count(*) AS total_products FROM documents GROUP BY product_id)
SELECT coalesce(f.product_id, m.product_id) AS product_id,
       coalesce(f.country_name, m.country_name) AS country_name,
       coalesce(f.c, 0) AS countryFabric_count, coalesce(m.c, 0) AS countryMaking_count,
       t.total_products
FROM fabric f {keep} JOIN making m
  ON f.product_id = m.product_id AND f.country_name = m.country_name
JOIN totals t ON t.product_id = coalesce(f.product_id, m.product_id)"""


COUNTRY_ROLE_STATS_SQL = _country_role_stats_sql("INNER")
COUNTRY_ROLE_STATS_FULL_SQL = _country_role_stats_sql("FULL OUTER")

MATERIAL_IMPACT_STATS_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL},
m AS (SELECT inputs.materials[1].material.id AS material_id, impacts.ecs AS ecs FROM documents),
{_discrete_quartiles_sql("m", "material_id", "ecs")},
counts AS (SELECT material_id, count(*) AS documents FROM m GROUP BY material_id)
SELECT c.material_id, f.name AS material_name, f.origin, c.documents, q.q1, q.median, q.q3,
       mo.mean, mo.min, mo.max
FROM counts c
JOIN moments mo ON mo.material_id IS NOT DISTINCT FROM c.material_id
LEFT JOIN quart q ON q.material_id IS NOT DISTINCT FROM c.material_id
LEFT JOIN fibre_materials f ON f.id = c.material_id"""

COUNTRY_OUTLIER_SHARE_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL}, {IMPACTS_LONG_SQL_CTE}, {IMPACT_STATS_SQL_CTE}
SELECT d.inputs.countryMaking.code AS country_making, l.impact_type, count(*) AS documents,
       count(*) FILTER (WHERE l.value >= s.upper_fence OR l.value <= s.lower_fence) AS outliers,
       count(*) FILTER (WHERE l.value >= s.upper_fence OR l.value <= s.lower_fence) / count(*)
         AS share
FROM long l
JOIN stats s ON l.product_id = s.product_id AND l.impact_type = s.impact_type
JOIN documents d ON d.md5_id = l.md5_id
WHERE l.value IS NOT NULL
GROUP BY ALL"""

SCORE_DRIFT_SQL = f"""
WITH {CURRENT_DOCUMENTS_SQL},
m AS (SELECT product_id, regexp_extract(source_file, '^results/([0-9]{{4}}-[0-9]{{2}})/', 1) AS month,
             impacts.ecs AS ecs FROM documents),
ranked AS (
  SELECT product_id, month, ecs,
         row_number() OVER (PARTITION BY product_id, month ORDER BY ecs) AS rn,
         count(ecs) OVER (PARTITION BY product_id, month) AS n
  FROM m),
med AS (
  SELECT product_id, month, count(*) AS documents,
         max(CASE WHEN ecs IS NOT NULL AND rn = greatest(1, ceil(0.5 * n)) THEN ecs END)
           AS median_ecs
  FROM ranked GROUP BY product_id, month)
SELECT m.product_id, m.month, m.documents, m.median_ecs, p.median_ecs AS previous_median,
       m.median_ecs - p.median_ecs AS change
FROM med m LEFT JOIN med p ON p.product_id IS NOT DISTINCT FROM m.product_id
  AND p.month = strftime(TRY_CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

SERVICE_REVISIONS_SQL = f"""
WITH scorings AS (
  SELECT md5_id, scored_at, {", ".join(f'max(impacts."{c}") AS {clean_code(c)}' for c in INDICATOR_CODES)}
  FROM garment_scores GROUP BY md5_id, scored_at),
long AS (SELECT * FROM scorings UNPIVOT INCLUDE NULLS (
  y FOR impact_type IN ({", ".join(clean_code(c) for c in INDICATOR_CODES)}))),
pairs AS (
  SELECT strftime(scored_at, '%Y-%m') AS month, impact_type, y, lag(y) OVER w AS x, row_number() OVER w AS n
  FROM long WINDOW w AS (PARTITION BY md5_id, impact_type ORDER BY scored_at))
SELECT month, impact_type, count(x + y) AS compared, count(*) FILTER (x != y) AS changed,
       avg(y / nullif(x, 0) - 1) AS mean_change
FROM pairs WHERE n > 1 GROUP BY month, impact_type"""
