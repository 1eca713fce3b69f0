"""The next scoring campaign, and answers that the scoring service changed."""

import glob
import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loomstat.plans import maintenance, statistics
from loomstat.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revisions_and_drift_match_reference_sql(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_same_rows(statistics.service_revisions(spark, tables), tables, statistics.SERVICE_REVISIONS_SQL)
    assert_same_rows(statistics.score_drift(spark, tables), tables, statistics.SCORE_DRIFT_SQL)


def test_three_scorings_are_two_comparisons(spark, small_dir, tmp_path):
    one = read_table(spark, small_dir, "garment_scores").limit(1)
    rows = None
    for day, score in ((1, 100.0), (2, 110.0), (2, 110.0), (3, 110.0)):
        row = one.withColumn("scored_at", F.lit(datetime(2026, 7, day))).withColumn(
            "impacts", F.col("impacts").withField("ecs", F.lit(score)))
        rows = row if rows is None else rows.union(row)
    rows.write.parquet(str(tmp_path / "garment_scores.parquet"))
    found = {r.impact_type: r for r in statistics.service_revisions(spark, str(tmp_path)).collect()}
    assert len(found) == 21 and (found["ecs"].compared, found["ecs"].changed) == (2, 1)
    assert abs(found["ecs"].mean_change - 0.05) < 1e-12 and found["ecs"].month == "2026-07"


def test_stored_page_equals_the_computed_one(spark, small_dir, tmp_path):
    maintenance.refresh_statistics(spark, small_dir, str(tmp_path))
    stored = statistics.read_stats_page(spark, small_dir, str(tmp_path)).collect()
    assert stored == statistics.read_stats_page(spark, small_dir).collect()
