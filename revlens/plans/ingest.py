"""Jobs over the feed table: parse every landing line, and quarantine the bad ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.inputs import table
from revlens.session import new_run_dir
from revlens.sources import feed
from revlens.sources.tables import write_table


def read_review_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable .jsonl feed line as a typed review record with its category."""
    return feed.read_review_json(table(spark, tables_dir, "review_feed"))


def quarantine_feed_lines(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the lines that do not load, with reasons, as a table of their own; return it."""
    path = out_dir or os.path.join(new_run_dir(spark, "quarantine"), "quarantine")
    write_table(feed.quarantine_lines(table(spark, tables_dir, "review_feed")), path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not load per category, arrival day and reason, beside the lines delivered."""
    return feed.quarantine_summary(table(spark, tables_dir, "review_feed"))


# ---------------------------------------------------------------- reference SQL

# Common table expressions ``lines`` and ``checked``: every .jsonl feed line
# with ``t`` (the line without a leading byte-order mark) and its ``reason``.
CHECKED_FEED_LINES = r"""
lines AS (
  SELECT line_id, source_file, line_no, body,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS t
  FROM review_feed WHERE suffix(source_file, '.jsonl')),
checked AS (
  SELECT *, CASE
    WHEN regexp_matches(t, '^[\s\x0B\x85\p{Z}]*$') THEN 'blank'
    WHEN NOT json_valid(t) THEN 'not_json'
    WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
    WHEN NOT (
      coalesce(json_type(t, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
      AND coalesce(json_type(t, '$.title') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(t, '$.text') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(t, '$.asin') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(t, '$.parent_asin') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(t, '$.user_id') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(t, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(t, '$.helpful_vote') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
      AND coalesce(json_type(t, '$.verified_purchase') IN ('BOOLEAN', 'NULL'), true)
      AND coalesce(json_type(t, '$.images') = 'NULL'
                   OR (json_type(t, '$.images') = 'ARRAY'
                       AND coalesce(list_bool_and(list_transform(json_extract(t, '$.images[*]'),
                                    lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)),
                   true))
    THEN 'type_mismatch' END AS reason
  FROM lines)
"""

PARSED_FEED_LINES_SQL = f"""
WITH {CHECKED_FEED_LINES.strip()}
SELECT line_id, regexp_extract(source_file, '([^/]+)\\.jsonl$', 1) AS category,
       json_extract_string(t, '$.user_id') AS user_id,
       json_extract_string(t, '$.parent_asin') AS parent_asin,
       json_extract_string(t, '$.asin') AS asin,
       json_extract(t, '$.rating')::DOUBLE AS rating,
       json_extract_string(t, '$.title') AS title,
       json_extract_string(t, '$.text') AS text,
       json_extract(t, '$.images')::VARCHAR[] AS images,
       json_extract(t, '$.timestamp')::BIGINT AS ts_epoch,
       json_extract(t, '$.helpful_vote')::BIGINT AS helpful_vote,
       json_extract(t, '$.verified_purchase')::BOOLEAN AS verified_purchase
FROM checked WHERE reason IS NULL
"""

QUARANTINED_FEED_LINES_SQL = f"""
WITH {CHECKED_FEED_LINES.strip()}
SELECT line_id, source_file, line_no, reason, body FROM checked WHERE reason IS NOT NULL
"""

QUARANTINED_PER_DAY_SQL = f"""
WITH {CHECKED_FEED_LINES.strip()},
placed AS (
  SELECT c.reason, regexp_extract(c.source_file, '([^/]+)\\.jsonl$', 1) AS category,
         f.received_at::DATE AS day
  FROM checked c JOIN review_feed f ON f.line_id = c.line_id)
SELECT p.category, p.day, p.reason, count(*) AS lines, any_value(d.n) AS delivered_lines
FROM placed p JOIN (SELECT category, day, count(*) AS n FROM placed GROUP BY ALL) d
  ON d.category = p.category AND d.day = p.day
WHERE p.reason IS NOT NULL GROUP BY p.category, p.day, p.reason
"""
