"""Dataset report jobs over the raw and clean review tables, with their reference SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import approx, cleaning, reports
from revlens.plans.inputs import clean_rows, raw_reviews
from revlens.plans.sql import CLEAN_REVIEWS_SQL, over_clean
from revlens.session import new_run_dir, stored
from revlens.sources.tables import log_schema, write_table


def clean_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table as Snappy Parquet and return it as read back."""
    path = out_dir or os.path.join(new_run_dir(spark, "clean"), "clean_reviews")
    write_table(clean_rows(spark, tables_dir), path)
    return spark.read.parquet(path)


def drop_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews with repeated deliveries (rows equal in every column) collapsed to one."""
    return cleaning.drop_duplicate_reviews(raw_reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per star rating with star label and percent share (1 place, half to even)."""
    return reports.rating_distribution(clean_rows(spark, tables_dir, ["rating"]), "float")


def rating_distribution_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reviews per rating, missing ratings as their own group, with percent share."""
    return reports.rating_distribution(raw_reviews(spark, tables_dir).select("rating"))


def power_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw users (null and empty ids included as groups) with more than fifty rows, and their number."""
    return reports.power_users(raw_reviews(spark, tables_dir).select("user_id"))


def top_products_raw(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most-reviewed raw products (null is a group), ranked by rows then code."""
    return reports.top_products(raw_reviews(spark, tables_dir).select("parent_asin"), n)


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n (5-25) most-reviewed clean products, ranked, with a ``#rank: code`` label."""
    if not 5 <= n <= 25:
        raise ValueError("n must lie in 5..25")
    return reports.top_products(clean_rows(spark, tables_dir, ["parent_asin"]), n, labelled=True)


def profile_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long profile of the raw table: rows, rating mix, top twenty products, power users."""
    raw = raw_reviews(spark, tables_dir)
    log_schema(raw, "raw reviews")
    return reports.table_profile(raw)


def dataset_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row over clean reviews: count, mean and exact median rating, 4+ share, products."""
    return reports.dataset_kpis(clean_rows(spark, tables_dir, ["rating", "parent_asin"]))


def review_volume_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per year of UTC review time from 2005 (one epoch unit per table)."""
    return reports.review_volume(clean_rows(spark, tables_dir, ["ts_epoch"]), "year")


def review_volume_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per quarter (``2019Q3``) of UTC review time from 2005."""
    return reports.review_volume(clean_rows(spark, tables_dir, ["ts_epoch"]), "quarter")


def review_volume_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per month (``2019-07``) of UTC review time from 2005."""
    return reports.review_volume(clean_rows(spark, tables_dir, ["ts_epoch"]), "month")


def verified_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews from verified and from unverified purchases."""
    return reports.verified_breakdown(clean_rows(spark, tables_dir, ["verified_purchase"]))


def helpful_vote_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews in six helpful-vote ranges, always six rows."""
    return reports.helpful_vote_buckets(clean_rows(spark, tables_dir, ["helpful_vote"]))


def length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean text length in code points per rating, rounded half to even."""
    return reports.length_by_rating(clean_rows(spark, tables_dir, ["rating", "text_length"],
                                               prepare=reports.with_text_length))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of clean text lengths up to 3,000 in 100-wide bins."""
    return reports.length_histogram(clean_rows(spark, tables_dir, ["text_length"],
                                               prepare=reports.with_text_length))


def rating_by_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating (2 places) and rows per purchase type."""
    return reports.rating_by_verified(clean_rows(spark, tables_dir, ["rating", "verified_purchase"]))


def rating_verified_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per observed (rating, purchase type)."""
    return reports.rating_verified_crosstab(clean_rows(spark, tables_dir, ["rating", "verified_purchase"]))


def review_time_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw review's UTC review time and its year, quarter and month labels."""
    return reports.review_time_periods(raw_reviews(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: rows, and estimated distinct users and products (within 5%)."""
    return approx.approx_distinct_counts(raw_reviews(spark, tables_dir))


def approx_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: rows with text and estimated 50th/90th/99th length percentiles."""
    return approx.approx_length_percentiles(raw_reviews(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding more than 1% of raw rows, with estimated counts, in one pass."""
    return approx.approx_top_products(raw_reviews(spark, tables_dir))


def category_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews and their mean rating per category and month from 2005 on."""
    return reports.category_rating_trend(clean_rows(spark, tables_dir, ["category", "rating", "ts_epoch"]))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: clean reviews, mean rating, reviewers and share of verified purchases."""
    return reports.product_summary(clean_rows(
        spark, tables_dir, ["parent_asin", "user_id", "rating", "verified_purchase"]))


def business_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business page in one long table: (panel, item, position, value).

    Panels: headline figures, rating mix, yearly volume, purchase types,
    vote ranges, mean length per rating, length histogram, rating by
    purchase type and the ten most-reviewed products.  All of them read one
    stored clean table.
    """
    clean = stored(clean_rows(spark, tables_dir).select(
        "parent_asin", "rating", "text", "ts_epoch", "helpful_vote", "verified_purchase"),
        "overview-reviews")

    def panel(name: str, df: DataFrame, item, value, position=None) -> DataFrame:
        pos = position if position is not None else F.lit(None).cast("int")
        return df.select(F.lit(name).alias("panel"), item.cast("string").alias("item"),
                         pos.cast("int").alias("position"), value.cast("double").alias("value"))

    kpis = reports.dataset_kpis(clean)
    headline = kpis.select(F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in kpis.columns]),
        F.array(*[F.col(c).cast("double") for c in kpis.columns]))).alias("item", "value"))
    parts = [
        panel("headline", headline, F.col("item"), F.col("value")),
        panel("rating", reports.rating_distribution(clean.select("rating")),
              F.col("star"), F.col("reviews")),
        panel("volume_yearly", reports.review_volume(clean, "year"),
              F.col("period"), F.col("reviews")),
        panel("purchase", reports.verified_breakdown(clean),
              F.col("purchase_type"), F.col("reviews")),
        panel("helpful_votes", reports.helpful_vote_buckets(clean),
              F.col("bucket"), F.col("reviews"), F.col("bucket_order")),
        panel("length_by_rating", reports.length_by_rating(clean),
              F.col("star"), F.col("avg_length")),
        panel("length_histogram", reports.length_histogram(clean),
              F.col("bin_start"), F.col("reviews")),
        panel("rating_by_purchase", reports.rating_by_verified(clean),
              F.col("purchase_type"), F.col("mean_rating")),
        panel("top_products", reports.top_products(clean, 10, labelled=True),
              F.col("label"), F.col("reviews"), F.col("rank")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL

_STAR = "CAST(CAST(trunc(rating) AS BIGINT) AS VARCHAR) || ' Star'"
_PURCHASE = ("CASE WHEN verified_purchase THEN 'Verified Purchase' "
             "WHEN NOT verified_purchase THEN 'Unverified Purchase' END")

CLEAN_TABLE_SQL = CLEAN_REVIEWS_SQL

DISTINCT_REVIEW_ROWS_SQL = "SELECT DISTINCT * FROM reviews"

CLEAN_RATING_SHARES_SQL = over_clean(f"""
SELECT rating, {_STAR} AS star, count(*) AS reviews,
       round_even(count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM clean)::DOUBLE, 1) AS percent
FROM clean GROUP BY rating
""")

RAW_RATING_SHARES_SQL = f"""
SELECT rating, CASE WHEN rating IS NOT NULL THEN {_STAR} END AS star, count(*) AS reviews,
       round_even(count(*)::DOUBLE * 100.0 / (SELECT count(*) FROM reviews)::DOUBLE, 1) AS percent
FROM reviews GROUP BY rating
"""

POWER_USERS_SQL = """
WITH heavy AS (SELECT user_id, count(*) AS reviews FROM reviews GROUP BY user_id HAVING count(*) > 50)
SELECT user_id, reviews, (SELECT count(*) FROM heavy) AS users FROM heavy
"""

RAW_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin ASC NULLS LAST) AS INTEGER) AS rank,
       parent_asin, count(*) AS reviews
FROM reviews GROUP BY parent_asin QUALIFY rank <= 20
"""

CLEAN_TOP_PRODUCTS_SQL = over_clean("""
SELECT rank, parent_asin, reviews, '#' || rank || ': ' || parent_asin AS label FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin ASC) AS INTEGER) AS rank,
         parent_asin, count(*) AS reviews
  FROM clean GROUP BY parent_asin QUALIFY rank <= 10)
""")

RAW_PROFILE_SQL = f"""
SELECT 'rows' AS section, NULL::VARCHAR AS item, NULL::INTEGER AS rank, count(*) AS value FROM reviews
UNION ALL
SELECT 'rating', CASE WHEN rating IS NOT NULL THEN printf('%.1f', rating) END, NULL, count(*)
FROM reviews GROUP BY rating
UNION ALL
SELECT 'top_product', parent_asin, rank, reviews FROM ({RAW_TOP_PRODUCTS_SQL})
UNION ALL
SELECT 'power_users', NULL, NULL, count(*) FROM (
  SELECT user_id FROM reviews GROUP BY user_id HAVING count(*) > 50)
"""

DATASET_KPIS_SQL = over_clean("""
SELECT count(*) AS reviews, avg(rating::DOUBLE) AS mean_rating,
       median(rating::DOUBLE) AS median_rating,
       (count(*) FILTER (WHERE rating >= 4))::DOUBLE / count(*) AS positive_share,
       count(DISTINCT parent_asin) AS products
FROM clean
""")

_TIMED = """
timed AS (
  SELECT *, CASE WHEN ts_epoch IS NULL THEN NULL
                 WHEN (SELECT max(ts_epoch) FROM {src}) > 1000000000000 THEN make_timestamp(ts_epoch * 1000)
                 ELSE make_timestamp(ts_epoch * 1000000) END AS review_time
  FROM {src})
"""


def _volume_sql(label: str) -> str:
    return over_clean(f"""
SELECT {label} AS period, count(*) AS reviews FROM timed
WHERE review_time >= TIMESTAMP '2005-01-01' GROUP BY 1
""", _TIMED.format(src="clean"))


YEARLY_VOLUME_SQL = _volume_sql("strftime(review_time, '%Y')")
QUARTERLY_VOLUME_SQL = _volume_sql("strftime(review_time, '%Y') || 'Q' || quarter(review_time)")
MONTHLY_VOLUME_SQL = _volume_sql("strftime(review_time, '%Y-%m')")

VERIFIED_COUNTS_SQL = over_clean(f"""
SELECT {_PURCHASE} AS purchase_type, count(*) AS reviews FROM clean GROUP BY verified_purchase
""")

VOTE_BUCKET_COUNTS_SQL = over_clean("""
SELECT b.bucket_order, b.bucket, count(c.helpful_vote) AS reviews
FROM (VALUES (1, '0 votes', 0, 1), (2, '1 vote', 1, 2), (3, '2–4 votes', 2, 5),
             (4, '5–9 votes', 5, 10), (5, '10–49 votes', 10, 50),
             (6, '50+ votes', 50, 9223372036854775807)) AS b(bucket_order, bucket, lo, hi)
LEFT JOIN clean c ON c.helpful_vote >= b.lo AND c.helpful_vote < b.hi
GROUP BY b.bucket_order, b.bucket
""")

MEAN_LENGTH_BY_RATING_SQL = over_clean(f"""
SELECT rating, {_STAR} AS star, round_even(avg(length(text)), 0) AS avg_length, count(*) AS reviews
FROM clean GROUP BY rating
""")

LENGTH_BINS_SQL = over_clean("""
SELECT bin_start, bin_start + 100 AS bin_end, count(*) AS reviews FROM (
  SELECT CAST(least(floor(length(text) / 100) * 100, 2900) AS BIGINT) AS bin_start
  FROM clean WHERE length(text) <= 3000)
GROUP BY bin_start
""")

MEAN_RATING_BY_PURCHASE_SQL = over_clean(f"""
SELECT {_PURCHASE} AS purchase_type, round_even(avg(rating::DOUBLE), 2) AS mean_rating,
       count(*) AS reviews
FROM clean GROUP BY verified_purchase
""")

RATING_PURCHASE_COUNTS_SQL = over_clean(f"""
SELECT rating, {_STAR} AS star,
       CASE WHEN verified_purchase THEN 'Verified' ELSE 'Unverified' END AS purchase,
       count(*) AS reviews
FROM clean GROUP BY rating, verified_purchase
""")

RAW_REVIEW_PERIODS_SQL = f"""
WITH {_TIMED.format(src='reviews').strip()}
SELECT review_id, ts_epoch, review_time,
       strftime(review_time, '%Y') AS year,
       strftime(review_time, '%Y') || 'Q' || quarter(review_time) AS quarter,
       strftime(review_time, '%Y-%m') AS month
FROM timed
"""

PRODUCT_SUMMARY_SQL = over_clean("""
SELECT parent_asin, count(*) AS reviews, avg(rating::DOUBLE) AS mean_rating,
       count(DISTINCT user_id) AS reviewers,
       count(*) FILTER (WHERE verified_purchase) / count(*)::DOUBLE AS verified_share
FROM clean GROUP BY parent_asin
""")

CATEGORY_MONTHS_SQL = over_clean("""
SELECT category, strftime(review_time, '%Y-%m') AS month, count(*) AS reviews,
       avg(rating::DOUBLE) AS mean_rating
FROM (SELECT *, make_timestamp(ts_epoch * CASE WHEN (SELECT max(ts_epoch) FROM clean) > 1000000000000
                                               THEN 1000 ELSE 1000000 END) AS review_time FROM clean)
WHERE review_time >= TIMESTAMP '2005-01-01' GROUP BY 1, 2
""")
