"""Approximate distributions beside exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.plans import features, statistics


def near_in_rank(values, found, share):
    """Whether `found` stands among the sorted `values` within 1% of where `share` of them lie below."""
    first, last = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    slack = 0.01 * len(values) + 1
    return first < last and first - slack <= share * len(values) <= last + slack


@pytest.mark.parametrize("name, value", [("impact_stats", "impacts.ecs"), ("days_of_wear_stats", "daysOfWear")])
def test_approximate_quartiles_are_near_in_rank(spark, sf_dir, name, value):
    rows = getattr(statistics, f"{name}_approx")(spark, sf_dir)
    if "impact_type" in rows.columns:
        rows = rows.where("impact_type = 'ecs'")
    groups = {r.product_id: np.sort([v for v in r.v if v is not None]) for r in statistics._docs(
        spark, sf_dir, "impacts", "daysOfWear").groupBy("product_id").agg(F.collect_list(value).alias("v")).collect()}
    rows = [r.asDict() for r in rows.collect()]
    assert rows
    for row in rows:
        values = groups[row["product_id"]]
        for column, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            if len(values):
                assert near_in_rank(values, row[column], share)


def test_approximate_air_ratio_median_is_near_in_rank(spark, sf_dir):
    values = np.sort([r[0] for r in features.flatten_features(spark, sf_dir).select("AirTransportRatio").collect()
                      if r[0] is not None])
    row = features.air_ratio_median_approx(spark, sf_dir).first()
    assert row.n == len(values) and near_in_rank(values, row.median_air_ratio, 0.5)
