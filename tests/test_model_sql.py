"""Metric jobs (with stand-in predictions) against their DuckDB reference SQL."""

import pytest

from revlens.plans import models as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.rating_rmse, jobs.PRODUCT_MEAN_RMSE_SQL),
    (jobs.classification_metrics, jobs.LEXICON_CLASSIFIER_METRICS_SQL),
    (jobs.cluster_silhouette, jobs.RATING_CLUSTER_SILHOUETTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
