"""Keep the raw and the clean review table up to date with new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.cleaning import clean_reviews
from revlens.plans.inputs import raw_reviews, table
from revlens.plans.sql import CLEAN_REVIEWS_SQL
from revlens.plans.ingest import PARSED_FEED_LINES_SQL
from revlens.schema import CLEAN_COLUMNS, RAW_COLUMNS
from revlens.session import new_run_dir, stored
from revlens.sources import feed
from revlens.sources.tables import drop_row_identity, read_reviews, write_table

ADDED_SCHEMA = "line_id long, category string, user_id string, parent_asin string, asin string, rating double, " \
    "title string, text string, images array<string>, ts_epoch long, helpful_vote long, verified_purchase boolean"
QUARANTINE_SCHEMA = "line_id long, source_file string, line_no long, reason string, body string"


def add_delivery(delivery: DataFrame, added_dir: str, quarantine_dir: str) -> None:
    """Append the lines of ``delivery`` to the raw table's additions, or to the quarantine.

    A line that either table already has, by ``line_id``, is left out.  So a delivery may
    come again, whole or in part, and a run that stopped midway is simply repeated.
    """
    spark = delivery.sparkSession
    lines = delivery.filter(F.col("source_file").endswith(".jsonl"))
    checked = feed.check_lines(lines).withColumn("category", feed.category_of(F.col("source_file")))
    checked = stored(checked.select("line_id", "source_file", "line_no", "body", "category", "reason", "_rec"),
                     "delivery")
    bad = checked.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line_no", "reason", "body")
    good = feed.loaded_records(checked, ["line_id", "category"])
    for rows, path, schema in ((bad, quarantine_dir, QUARANTINE_SCHEMA), (good, added_dir, ADDED_SCHEMA)):
        if feed.path_exists(spark, path):
            known = spark.read.schema(schema).parquet(path).select("line_id")
            rows = rows.join(known, "line_id", "left_anti")
        rows.write.mode("append").parquet(path)


def rebuild_clean(raw: DataFrame, added_dir: str, clean_dir: str) -> DataFrame:
    """Replace the clean table by the clean rows of ``raw`` and its additions together.

    One more review changes the counts in every row of its user and its product, so the table
    is written anew.  Texts are still shuffled once at most, by their place in the files
    (``raw`` carries its scan identity).
    """
    spark = raw.sparkSession
    added = read_reviews(spark, added_dir, row_identity=True)
    both = raw.unionByName(added, allowMissingColumns=True)
    lead = ["review_id", "line_id", *CLEAN_COLUMNS[1:]]
    write_table(drop_row_identity(clean_reviews(both)).select(*lead), clean_dir)
    return spark.read.parquet(clean_dir)


def update_clean_reviews(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the delivered lines to the raw table and bring the clean table up to date.

    The result equals cleaning all old and new rows from scratch.  ``work_dir`` keeps the
    additions, the quarantine and the clean table between runs.
    """
    work = work_dir or new_run_dir(spark, "updated-reviews")
    add_delivery(table(spark, tables_dir, "review_feed"), f"{work}/added", f"{work}/quarantine")
    raw = raw_reviews(spark, tables_dir, row_identity=True)
    return rebuild_clean(raw, f"{work}/added", f"{work}/clean")


# ---------------------------------------------------------------- reference SQL

_SHARED = ", ".join(RAW_COLUMNS[1:])

# The clean table's own statement over both sources, with the line beside the review.
CLEAN_WITH_DELIVERIES_SQL = f"""
WITH parsed AS ({PARSED_FEED_LINES_SQL}),
together AS (
  SELECT review_id, NULL::BIGINT AS line_id, {_SHARED} FROM reviews
  UNION ALL SELECT NULL, line_id, {_SHARED} FROM parsed)
{CLEAN_REVIEWS_SQL.replace("WITH base", ", base").replace("FROM reviews", "FROM together")
 .replace("SELECT review_id,", "SELECT review_id, line_id,").replace("b.review_id,", "b.review_id, b.line_id,")}
"""
