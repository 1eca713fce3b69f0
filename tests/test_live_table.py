"""The live documents table: replayed logs, small steps, and changes that rewrite nothing."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from loomstat.plans import maintenance as mt
from loomstat.sources import versioned as V
from loomstat.sources.tables import read_table


def test_changes_are_read_with_their_table(spark, tmp_path):
    table, kind = str(tmp_path / "t"), "k string, v int"
    V.write_version(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], kind), table, loads=["start"])
    want = {"a": 1, "b": 2, None: 3}
    for step in range(V.COMPLETE_AFTER + 2):
        changed = {"b": step, f"n{step}": step} | ({None: step} if step % 2 else {})
        removed = {f"n{step - 2}"} if step > 1 else {"a"}
        V.write_changes(spark.createDataFrame(list(changed.items()), kind), table,
                        spark.createDataFrame([(k,) for k in removed], "k string"), "k", [f"load {step}"])
        want = {k: v for k, v in (want | changed).items() if k not in removed}
        rows = V.read_current(spark, table, "k").collect()
        assert len(rows) == len(want) and {r.k: r.v for r in rows} == want
    assert V.committed_versions(spark, table) == [1, 2]
    assert V.applied_loads(spark, table) == ["start", *[f"load {i}" for i in range(V.COMPLETE_AFTER + 2)]]


def test_kept_table_keeps_newer_values_and_other_loads(spark, small_dir, tmp_path):
    table = str(tmp_path / "docs")
    mt.upsert_documents(spark, small_dir, table)
    stored = V.read_current(spark, table).orderBy("md5_id").limit(3).withColumn("daysOfWear", F.lit(-1.0))
    keys = {r.md5_id for r in stored.collect()}
    mt.change_documents(stored, table)
    december = {r.md5_id for r in read_table(spark, small_dir, "garment_scores").where(
        F.col("source_file").startswith(mt.DECEMBER)).collect()}
    again = {r.md5_id: r.days_of_wear for r in mt.upsert_documents(spark, small_dir, table).collect()}
    assert all(again[k] == -1.0 for k in keys - december)
    other = str(tmp_path / "other")
    mt.load_documents(read_table(spark, small_dir, "garment_scores").limit(5), other, "by hand")
    mt.load_scored_results(spark, small_dir, other)
    assert V.applied_loads(spark, other) == ["by hand", small_dir]
