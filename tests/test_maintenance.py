"""Table maintenance jobs: reference SQL on the landing tables and hand-computed cases."""

import pytest
from pyspark.sql import functions as F
from loomstat.plans import maintenance as mt
from loomstat.sources import versioned as V
from tests.conftest import assert_same_rows

CASES = [
    (mt.load_scored_results, mt.LOAD_SCORED_RESULTS_SQL),
    (mt.classify_changes, mt.CLASSIFY_CHANGES_SQL),
    (mt.upsert_documents, mt.UPSERT_DOCUMENTS_SQL),
    (mt.delete_products, mt.DELETE_PRODUCTS_SQL),
    (mt.lookup_layout, mt.LOOKUP_LAYOUT_SQL),
    (mt.write_result_chunks, mt.WRITE_RESULT_CHUNKS_SQL),
    (mt.load_dimensions, mt.LOAD_DIMENSIONS_SQL),
    (mt.publish_indicator_docs, mt.PUBLISH_INDICATOR_DOCS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def _kv(spark, rows):
    return spark.createDataFrame(rows, "md5_id string, v int, source_file string")


def test_delete_reports_missing_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "docs")
    docs = spark.createDataFrame([("k1", "p"), ("k2", "p")], "md5_id string, product_id string")
    V.write_version(docs, table)
    requests = spark.createDataFrame([("k2", 1), ("k9", 2), ("K1", 3)],
                                     "md5_id string, request_id long")
    first = {r["md5_id"]: r["outcome"] for r in
             mt.apply_deletions(V.read_current(spark, table), table, requests).collect()}
    assert first == {"k2": "deleted", "k9": "missing", "K1": "missing"}
    assert [r["md5_id"] for r in V.read_current(spark, table).collect()] == ["k1"]
    second = mt.apply_deletions(V.read_current(spark, table), table, requests).collect()
    assert {r["outcome"] for r in second} == {"missing"}


def test_refresh_statistics_counts_match_queries(spark, small_dir):
    from loomstat.plans import statistics as st
    counts = {r["table_name"]: r["row_count"]
              for r in mt.refresh_statistics(spark, small_dir).collect()}
    assert counts == {
        "stats_countries": st.country_role_stats(spark, small_dir).count(),
        "stats_days_of_wear": st.days_of_wear_stats(spark, small_dir).count(),
        "stats_impacts": st.impact_stats(spark, small_dir).count(),
        "stats_outliers": st.impact_outliers(spark, small_dir).count(),
        "stats_ranking": st.impact_ranking(spark, small_dir).count(),
    }


def test_result_chunks_cap_rows_per_file(spark, small_dir, tmp_path):
    path = str(tmp_path / "chunks")
    mt.write_result_chunks(spark, small_dir, path, rows=7)
    per_file = (spark.read.text(path).groupBy(F.input_file_name().alias("f")).count()
                .agg(F.max("count")).collect()[0][0])
    assert per_file <= 7


def test_incremental_loads_equal_one_load(spark, small_dir, tmp_path):
    from loomstat.sources.tables import read_table
    raw = read_table(spark, small_dir, "garment_scores")
    one = str(tmp_path / "one")
    mt.load_documents(raw, one, "all")
    parts = str(tmp_path / "parts")
    mt.load_documents(raw.where(F.col("md5_id") >= "8"), parts, "high")
    mt.load_documents(raw.where(F.col("md5_id") < "8"), parts, "low")
    mt.load_documents(raw.where(F.col("md5_id") < "8"), parts, "low")  # a retried load
    mt.load_documents(raw.where(F.col("md5_id") >= "8"), parts, "high")
    a = mt.summary(V.read_current(spark, one))
    b = mt.summary(V.read_current(spark, parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_chunks_round_trip_and_missing_folder(spark, small_dir, tmp_path):
    from loomstat.operators import documents as D
    from loomstat.sources.exchange import read_json_dir, write_json_chunks
    from loomstat.sources.tables import read_table
    docs = D.documents(read_table(spark, small_dir, "garment_scores"))
    path = str(tmp_path / "chunks")
    write_json_chunks(docs, path, "product_id", 50)
    back = read_json_dir(spark, path, docs.drop("product_id").schema, multi_line=False,
                         pattern="*.json")
    assert back.count() == docs.count()
    assert back.select("md5_id").exceptAll(docs.select("md5_id")).count() == 0
    assert read_json_dir(spark, str(tmp_path / "absent"), docs.schema).count() == 0


def test_append_rows_keeps_duplicates(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("k1", 1)], "md5_id string, v int")
    V.append_rows(rows, table)
    V.append_rows(rows, table)
    assert V.read_current(spark, table).count() == 2


def test_missing_snapshot_leaves_dimension_alone(spark, small_dir, tmp_path):
    import shutil
    out = str(tmp_path / "dims")
    mt.load_dimensions(spark, small_dir, out)
    before = V.latest_version(spark, str(tmp_path / "dims" / "countries"))
    partial = tmp_path / "tables"
    partial.mkdir()
    shutil.copy(f"{small_dir}/fibre_materials.parquet", partial / "fibre_materials.parquet")
    loaded = mt.load_dimensions(spark, str(partial), out)
    assert {r["dimension"] for r in loaded.collect()} == {"materials"}
    assert V.latest_version(spark, str(tmp_path / "dims" / "countries")) == before
    assert V.latest_version(spark, str(tmp_path / "dims" / "materials")) == 2


def test_stored_outlier_page_equals_page_job(spark, small_dir, tmp_path):
    from loomstat.plans import statistics as st
    root = str(tmp_path / "stats")
    mt.refresh_statistics(spark, small_dir, root)
    page = mt.read_stats(spark, root, "stats_outliers", 200)
    assert sorted(map(tuple, page.collect())) == \
        sorted(map(tuple, st.read_stats_page(spark, small_dir).collect()))
    assert mt.read_stats(spark, root, "stats_ranking").count() == \
        st.impact_ranking(spark, small_dir).count()
