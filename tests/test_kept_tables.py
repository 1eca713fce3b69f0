"""Jobs run again on the folder they wrote before, with the same data and with new data."""

import os

import pytest
from pyspark.sql import functions as F

from loomstat.operators import quantiles
from loomstat.plans import maintenance as mt
from loomstat.sources import versioned as V
from loomstat.sources.exchange import read_json_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_upsert_again_with_the_same_and_with_new_data(spark, small_dir, sf_dir, tmp_path):
    table = str(tmp_path / "docs")
    first = _rows(mt.upsert_documents(spark, small_dir, table))
    assert _rows(mt.upsert_documents(spark, small_dir, table)) == first
    fresh = mt.upsert_documents(spark, sf_dir)
    grown = mt.upsert_documents(spark, sf_dir, table)
    assert fresh.select("md5_id").exceptAll(grown.select("md5_id")).isEmpty()
    assert _rows(mt.upsert_documents(spark, sf_dir, table, reset=True)) == _rows(fresh)


def test_second_deletion_run_reports_missing_keys(spark, small_dir, tmp_path):
    table = str(tmp_path / "docs")
    first = mt.delete_products(spark, small_dir, table)
    assert not first.where("outcome = 'deleted'").isEmpty()
    left = V.read_current(spark, table).count()
    assert mt.delete_products(spark, small_dir, table).where("outcome = 'deleted'").isEmpty()
    assert V.read_current(spark, table).count() == left


def test_empty_and_missing_product_stay_apart(spark, tmp_path):
    docs = spark.createDataFrame([("a", ""), ("b", None), ("c", "7")],
                                 "md5_id string, product_id string")
    mt.write_documents(docs, str(tmp_path / "docs"))
    assert _rows(V.read_current(spark, str(tmp_path / "docs"))) == _rows(docs)


def test_missed_rank_is_an_error(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("k"), F.rand(3).alias("v"))
    with pytest.raises(Exception, match="no value found at the rank"):
        quantiles.rank_statistics(rows, ["k"], "v", {"median": (0.5, quantiles.ceil_rank(0.5))},
                                  accuracy=10, slack=0.001).collect()


def test_malformed_result_file_is_reported(spark, tmp_path):
    (tmp_path / "bad.json").write_text('{"md5_id": "a"')  # cut off on purpose
    with pytest.raises(Exception, match="bad.json|[Mm]alformed"):
        read_json_dir(spark, str(tmp_path), "md5_id string", multi_line=False).collect()
