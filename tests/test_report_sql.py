"""Report jobs against their DuckDB reference SQL on the sample tables."""

import pytest

from revlens.plans import reports as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.clean_reviews, jobs.CLEAN_TABLE_SQL),
    (jobs.drop_duplicate_reviews, jobs.DISTINCT_REVIEW_ROWS_SQL),
    (jobs.rating_distribution, jobs.CLEAN_RATING_SHARES_SQL),
    (jobs.rating_distribution_raw, jobs.RAW_RATING_SHARES_SQL),
    (jobs.power_users, jobs.POWER_USERS_SQL),
    (jobs.top_products_raw, jobs.RAW_TOP_PRODUCTS_SQL),
    (jobs.top_products, jobs.CLEAN_TOP_PRODUCTS_SQL),
    (jobs.profile_raw_reviews, jobs.RAW_PROFILE_SQL),
    (jobs.dataset_kpis, jobs.DATASET_KPIS_SQL),
    (jobs.review_volume_yearly, jobs.YEARLY_VOLUME_SQL),
    (jobs.review_volume_quarterly, jobs.QUARTERLY_VOLUME_SQL),
    (jobs.review_volume_monthly, jobs.MONTHLY_VOLUME_SQL),
    (jobs.verified_breakdown, jobs.VERIFIED_COUNTS_SQL),
    (jobs.helpful_vote_buckets, jobs.VOTE_BUCKET_COUNTS_SQL),
    (jobs.length_by_rating, jobs.MEAN_LENGTH_BY_RATING_SQL),
    (jobs.length_histogram, jobs.LENGTH_BINS_SQL),
    (jobs.rating_by_verified, jobs.MEAN_RATING_BY_PURCHASE_SQL),
    (jobs.rating_verified_crosstab, jobs.RATING_PURCHASE_COUNTS_SQL),
    (jobs.category_rating_trend, jobs.CATEGORY_MONTHS_SQL),
    (jobs.product_summary, jobs.PRODUCT_SUMMARY_SQL),
    (jobs.review_time_periods, jobs.RAW_REVIEW_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
