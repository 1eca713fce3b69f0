"""Statistics and lookup jobs against their reference SQL on the landing tables."""

import pytest

from loomstat.plans import lookups as lk
from loomstat.plans import statistics as st
from tests.conftest import assert_same_rows

CASES = [
    (st.load_scored_results_summary, st.LOAD_SCORED_RESULTS_SQL),
    (st.lift_product_id, st.LIFT_PRODUCT_ID_SQL),
    (st.impacts_long, st.IMPACTS_LONG_SQL),
    (st.impact_stats, st.IMPACT_STATS_SQL),
    (st.days_of_wear_stats, st.DAYS_OF_WEAR_STATS_SQL),
    (st.impact_outliers, st.IMPACT_OUTLIERS_SQL),
    (st.impact_outliers_strict, st.IMPACT_OUTLIERS_STRICT_SQL),
    (st.read_stats_page, st.READ_STATS_PAGE_SQL),
    (st.impact_ranking, st.IMPACT_RANKING_SQL),
    (st.impact_row_mean, st.IMPACT_ROW_MEAN_SQL),
    (st.role_counts, st.ROLE_COUNTS_SQL),
    (st.product_totals, st.PRODUCT_TOTALS_SQL),
    (st.product_ids, st.PRODUCT_IDS_SQL),
    (st.country_role_stats, st.COUNTRY_ROLE_STATS_SQL),
    (st.country_role_stats_full, st.COUNTRY_ROLE_STATS_FULL_SQL),
    (st.material_impact_stats, st.MATERIAL_IMPACT_STATS_SQL),
    (st.country_outlier_share, st.COUNTRY_OUTLIER_SHARE_SQL),
    (st.score_drift, st.SCORE_DRIFT_SQL),
    (lk.product_lookup, lk.PRODUCT_LOOKUP_SQL),
    (lk.product_country_lookup, lk.PRODUCT_COUNTRY_LOOKUP_SQL),
    (lk.best_products, lk.BEST_PRODUCTS_SQL),
    (lk.worst_products, lk.WORST_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)
