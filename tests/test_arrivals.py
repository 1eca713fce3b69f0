"""A newly arrived result file merged into stored documents and statistics."""

import os

from pyspark.sql import functions as F

from loomstat.plans import arrivals
from loomstat.plans import maintenance as mt
from loomstat.sources import versioned as V
from loomstat.sources.tables import read_table
from tests.conftest import assert_rows_close, assert_same_rows


def _statistics(spark, root):
    return {name: V.read_current(spark, os.path.join(root, name)) for name in mt.STATS_TABLES}


def test_merged_file_equals_a_load_of_all_rows(spark, small_dir, tmp_path):
    root = str(tmp_path)
    report = arrivals.merge_result_file(spark, small_dir, root)
    assert_same_rows(report, small_dir, arrivals.MERGE_RESULT_FILE_SQL)
    table = os.path.join(root, "documents")
    assert_same_rows(mt.summary(V.read_current(spark, table)), small_dir, mt.LOAD_SCORED_RESULTS_SQL)
    mt.write_statistics(V.read_current(spark, table), str(tmp_path / "whole"))
    whole = _statistics(spark, str(tmp_path / "whole"))
    for name, merged in _statistics(spark, os.path.join(root, "statistics")).items():
        assert_rows_close(merged.collect(), whole[name].collect())


def test_a_type_that_loses_its_documents_and_one_that_is_not_touched(spark, small_dir, tmp_path,
                                                                     monkeypatch):
    raw = read_table(spark, small_dir, "garment_scores")
    first = raw.where("inputs.product.id IS NOT NULL").limit(1)

    def delivered(file, *rows):  # made up: one delivered row under other keys, types and scores
        made = spark.createDataFrame(rows, "key string, type string, score double")
        return made.crossJoin(first).withColumns({
            "md5_id": F.col("key"), "source_file": F.lit(file),
            "inputs": F.col("inputs").withField("product.id", F.col("type")),
            "impacts": F.col("impacts").withField("ecs", F.col("score"))}).select(raw.columns)

    root, table = str(tmp_path), str(tmp_path / "documents")
    old = delivered("a", ("k1", "coat", 1.0), ("k2", "sock", 2.0), ("k3", None, 3.0))
    assert {tuple(r) for r in arrivals.merge_file(old, root, "a").collect()} == {
        ("coat", 1, 1, 0, 1.0, True), ("sock", 1, 1, 0, 2.0, True), (None, 1, 1, 0, 3.0, True)}
    stored = {p for p in (tmp_path / "documents").rglob("*.parquet")}

    new = delivered("b", ("k1", None, 5.0), ("k4", None, 7.0), ("k4", None, 7.0))
    want = {("coat", 0, 0, 0, None, True), ("sock", 1, 0, 0, 2.0, False), (None, 3, 1, 1, 5.0, True)}
    with monkeypatch.context() as broken:  # the merge stops between documents and statistics
        broken.setattr(arrivals, "write_statistics", lambda *a: 1 / 0)
        try:
            arrivals.merge_file(new, root, "b")
        except ZeroDivisionError:
            pass
    for _ in range(2):
        assert {tuple(r) for r in arrivals.merge_file(new, root, "b").collect()} == want
    docs = {r.md5_id: r.delivered_rows for r in V.read_current(spark, table).collect()}
    assert docs == {"k1": 2, "k2": 1, "k3": 1, "k4": 2}
    assert stored <= {p for p in (tmp_path / "documents").rglob("*.parquet")}
    impacts = V.read_current(spark, os.path.join(root, "statistics", "stats_impacts"))
    assert {r[0] for r in impacts.select("product_id").distinct().collect()} == {"sock", None}


def test_no_delivered_rows(spark, small_dir, tmp_path):
    empty = tmp_path / "tables"
    read_table(spark, small_dir, "garment_scores").where("false").write.parquet(
        str(empty / "garment_scores.parquet"))
    assert arrivals.merge_result_file(spark, str(empty)).isEmpty()
