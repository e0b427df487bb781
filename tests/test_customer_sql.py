"""Customer jobs against their DuckDB reference SQL on the sample tables."""

import pytest

from revlens.plans import customers as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.user_reviews, jobs.REQUESTED_USER_REVIEWS_SQL),
    (jobs.user_summary, jobs.USER_SUMMARY_SQL),
    (jobs.user_rating_distribution, jobs.USER_RATING_SHARES_SQL),
    (jobs.user_monthly_activity, jobs.USER_MONTHLY_SQL),
    (jobs.user_top_products, jobs.USER_FAVOURITES_SQL),
    (jobs.top_products_for_requests, jobs.REQUEST_FAVOURITES_SQL),
    (jobs.user_timeline, jobs.USER_TIMELINE_SQL),
    (jobs.reviewer_retention, jobs.ACTIVE_YEARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_customer_profile_covers_every_section(spark, sf_dir):
    out = jobs.customer_profile(spark, sf_dir)
    sections = {r["section"] for r in out.select("section").distinct().collect()}
    assert sections == {"summary", "rating_mix", "monthly", "top_products", "timeline"}


def test_request_outcomes_are_one_per_request(spark, odd_dir):
    out = jobs.request_outcomes(spark, odd_dir)
    requests = spark.read.parquet(f"{odd_dir}/profile_requests.parquet")
    assert out.count() == requests.count()
    assert {r["outcome"] for r in out.select("outcome").distinct().collect()} <= {
        "answered", "rejected", "not_found"}


def test_lookups_record_every_outcome(spark, odd_dir, tmp_path):
    answers = jobs.top_products_for_requests(spark, odd_dir, str(tmp_path))
    outcomes = spark.read.parquet(str(tmp_path / "outcomes"))
    assert outcomes.count() == spark.read.parquet(f"{odd_dir}/profile_requests.parquet").count()
    answered = {r[0] for r in outcomes.filter("outcome = 'answered'").select("request_id").collect()}
    assert {r[0] for r in answers.select("request_id").distinct().collect()} == answered
