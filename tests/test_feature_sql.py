"""Feature jobs against their DuckDB reference SQL on the sample tables."""

import pytest

from revlens.plans import features as jobs
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.label_positive, jobs.POSITIVE_LABELS_SQL),
    (jobs.index_ids, jobs.ID_INDEX_SQL),
    (jobs.tokenize_text, jobs.WHITESPACE_TOKENS_SQL),
    (jobs.rating_triples, jobs.RATING_TRIPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), duck(tables), sql)
