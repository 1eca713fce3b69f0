"""Physical plans stay on the JVM where they can, and use Arrow batches where they cannot."""

import pytest
from loomstat.plans import lookups as lk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(lk.product_lookup(spark, small_dir))
    assert "EqualTo(inputs.product.id,tshirt)" in plan
