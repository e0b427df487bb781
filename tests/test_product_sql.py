"""Product-page jobs against their DuckDB reference SQL."""

import pytest

from revlens.plans import products as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.also_reviewed_products, jobs.SHARED_REVIEWERS_SQL),
    (jobs.best_rated_products, jobs.WILSON_TOP_PRODUCTS_SQL),
    (jobs.featured_reviews, jobs.MOST_HELPFUL_REVIEWS_SQL),
    (jobs.complaint_words, jobs.COMPLAINT_WORD_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
