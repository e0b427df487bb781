"""Physical-plan properties: JVM-only execution, pruning, pushdown, bounded top-k."""

import pytest

from revlens.operators import customers
from revlens.plans import customers as customer_jobs
from revlens.plans import features, ingest, reports, sentiment
from revlens.plans.inputs import clean_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [reports.clean_reviews, reports.rating_distribution, reports.dataset_kpis,
        reports.review_volume_monthly, reports.helpful_vote_buckets, reports.length_histogram,
        reports.top_products, reports.power_users, customer_jobs.user_reviews,
        customer_jobs.user_top_products, customer_jobs.user_timeline,
        customer_jobs.top_products_for_requests, sentiment.score_review_sentiment,
        sentiment.sentiment_by_rating, sentiment.predict_sentiment_requests,
        features.tokenize_text, features.index_ids, features.tfidf_weights,
        ingest.read_review_json]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan_of(job(spark, sf_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_read_only_needed_columns(spark, sf_dir):
    text = plan_of(reports.rating_distribution(spark, sf_dir))
    # Keys, rating and the scan's row position; never the review text.
    assert "ReadSchema: struct<user_id:string,parent_asin:string,rating:double" in text
    assert "text:string" not in text


def test_user_filter_reaches_the_scan(spark, sf_dir):
    clean = clean_rows(spark, sf_dir)
    text = plan_of(customers.user_summary(clean, users=["AWBPLCA4URLR2CMO5QCXGNQGQWBR"]))
    assert "PushedFilters: [IsNotNull(user_id), In(user_id" in text or \
        "EqualTo(user_id,AWBPLCA4URLR2CMO5QCXGNQGQWBR)" in text


def test_per_user_top_k_limits_before_the_shuffle(spark, sf_dir):
    df = customers.user_top_products(clean_rows(spark, sf_dir), k=10)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized
