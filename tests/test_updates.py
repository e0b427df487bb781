"""Updating the clean table: same result as a full rebuild, in one delivery or several."""

import json

import pytest
from pyspark.sql import functions as F

from revlens.plans import updates
from revlens.schema import RAW_REVIEW_SCHEMA
from revlens.session import new_run_dir
from revlens.sources.tables import read_reviews
from tests.support import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(updates.update_clean_reviews(spark, tables), duck(tables), updates.CLEAN_WITH_DELIVERIES_SQL)


def delivery(spark, lines):
    return spark.createDataFrame([(i, "landing/Toys.jsonl", i, body) for i, body in lines],
                                 "line_id long, source_file string, line_no long, body string")


def test_new_lines_lift_old_rows_whatever_the_deliveries(spark):
    # Made-up reviews: four of one user and product, which need a fifth.
    run = new_run_dir(spark, "test-updates")
    old = [(i, "Toys", "U", "P", "P", 4.0, "t", "text", None, 1, 0, True) for i in range(4)]
    spark.createDataFrame(old, RAW_REVIEW_SCHEMA).write.parquet(f"{run}/raw")
    raw = read_reviews(spark, f"{run}/raw", row_identity=True)
    review = json.dumps({"user_id": "U", "parent_asin": "P", "rating": 2})
    first, second = delivery(spark, [(1, "{cut off"), (2, "[]")]), delivery(spark, [(3, review), (4, review)])

    def after(name, deliveries):
        for lines in deliveries:
            updates.add_delivery(lines, f"{run}/{name}/added", f"{run}/{name}/quarantine")
            clean = updates.rebuild_clean(raw, f"{run}/{name}/added", f"{run}/{name}/clean")
            found = sorted(map(str, clean.collect()))
        bad = spark.read.parquet(f"{run}/{name}/quarantine").orderBy("line_id").select("line_id", "reason").collect()
        assert [tuple(row) for row in bad] == [(1, "not_json"), (2, "not_object")]
        return found, clean

    assert after("bad-only", [first])[0] == []
    at_once, clean = after("at-once", [first.union(second)])
    assert after("in-turn", [first, second, second, first])[0] == at_once and len(at_once) == 6
    assert clean.filter("line_id IS NULL").count() == 4
    assert {tuple(r) for r in clean.select("user_review_count", "product_review_count").collect()} == {(6, 6)}
    assert clean.filter(F.col("line_id") == 3).first()["title"] == "Unknown"
