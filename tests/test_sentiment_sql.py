"""Sentiment jobs against their DuckDB reference SQL on the sample tables."""

import pytest

from revlens.plans import sentiment as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.polarity_hits, jobs.REVIEW_HITS_SQL),
    (jobs.score_review_sentiment, jobs.REVIEW_SENTIMENT_SQL),
    (jobs.predict_sentiment_requests, jobs.REQUEST_SENTIMENT_SQL),
    (jobs.sentiment_vs_prior, jobs.LEAN_AND_PRIOR_SQL),
    (jobs.sentiment_distribution, jobs.CLEAN_SENTIMENT_COUNTS_SQL),
    (jobs.sentiment_by_rating, jobs.STAR_SENTIMENT_COUNTS_SQL),
    (jobs.contraction_effect, jobs.CONTRACTION_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
