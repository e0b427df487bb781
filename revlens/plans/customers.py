"""Customer jobs: lookups by request and per-user views, with their reference SQL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import accounts, customers
from revlens.plans.inputs import clean_rows, raw_reviews, table
from revlens.plans.sql import over_clean
from revlens.session import new_run_dir, stored
from revlens.sources.tables import write_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "profile_requests")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of clean reviews that customer views use."""
    return clean_rows(spark, tables_dir, ["user_id", "parent_asin", "rating", "ts_epoch"])


def user_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request's clean reviews (product, rating, time); blank refs match nothing."""
    return customers.user_reviews(_reviews(spark, tables_dir), _requests(spark, tables_dir))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: clean reviews, mean rating (2 places) and distinct products."""
    return customers.user_summary(_reviews(spark, tables_dir))


def user_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and rating: reviews and share of the user's reviews."""
    return customers.user_rating_distribution(_reviews(spark, tables_dir))


def user_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC month: reviews and mean rating (epoch unit per user)."""
    return customers.user_monthly_activity(_reviews(spark, tables_dir))


def user_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every user's k best-rated products, one entry per product."""
    return customers.user_top_products(_reviews(spark, tables_dir), k=k)


def top_products_for_requests(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Each accepted lookup request answered with up to k best-rated products.

    The outcome of every request, refused ones included, is recorded in the
    table ``outcomes`` of the run's folder.
    """
    run = out_dir or new_run_dir(spark, "product-lookups")
    clean = stored(_reviews(spark, tables_dir), "lookup-reviews")
    requests = _requests(spark, tables_dir)
    write_table(customers.request_outcomes(clean, requests), os.path.join(run, "outcomes"))
    return customers.top_products_for_requests(clean, requests)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request's outcome: answered, rejected or not_found."""
    return customers.request_outcomes(_reviews(spark, tables_dir), _requests(spark, tables_dir))


def user_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's timed clean reviews numbered by time, product and rating."""
    return customers.user_timeline(_reviews(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer page for every lookup request, as one long table.

    Sections per request: ``summary`` (reviews, mean rating, products),
    ``rating_mix`` (reviews and share per rating), ``monthly`` (reviews and
    mean rating per month), ``top_products`` (the request's k best-rated
    products) and ``timeline`` (reviews in time order).  Columns: request_id,
    user_id, section, item, position, reviews, value.
    """
    requests = customers.classify_requests(_requests(spark, tables_dir)).filter("accepted")
    asked = requests.select("request_id", "user_id", "k")
    mine = stored(customers.for_users(_reviews(spark, tables_dir), asked), "profile-reviews")

    def section(name, df, item, position, reviews, value):
        return asked.join(df, "user_id").select(
            "request_id", "user_id", F.lit(name).alias("section"),
            item.cast("string").alias("item"), position.cast("int").alias("position"),
            reviews.cast("long").alias("reviews"), value.cast("double").alias("value"))

    none_int = F.lit(None).cast("int")
    summary = customers.user_summary(mine)
    summary_long = summary.select("user_id", F.explode(F.map_from_arrays(
        F.array(F.lit("reviews"), F.lit("mean_rating"), F.lit("products")),
        F.array(F.col("reviews").cast("double"), F.col("mean_rating"),
                F.col("products").cast("double")))).alias("item", "value"))
    mix = customers.user_rating_distribution(mine)
    monthly = customers.user_monthly_activity(mine)
    top = customers.user_top_products(mine, k=customers.MAX_TOP_K)
    timeline = customers.user_timeline(mine)
    parts = [
        section("summary", summary_long, F.col("item"), none_int, F.lit(None), F.col("value")),
        section("rating_mix", mix, F.col("rating"), none_int, F.col("reviews"), F.col("share")),
        section("monthly", monthly, F.col("month"), none_int, F.col("reviews"),
                F.col("mean_rating")),
        section("top_products", top, F.col("parent_asin"), F.col("rank"), F.lit(None),
                F.col("rating")).join(asked.select("request_id", "k"), "request_id")
        .filter(F.col("position") <= F.col("k")).drop("k"),
        section("timeline", timeline, F.col("parent_asin"), F.col("seq"), F.lit(None),
                F.col("rating")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the reviewers who began in a year, how many still write in each later year."""
    return customers.reviewer_retention(raw_reviews(spark, tables_dir).select("user_id", "ts_epoch"))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that reviewed the same products on the same days, a sign of bought reviews."""
    return accounts.linked_accounts(raw_reviews(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

# Outer white space as Spark's Unicode-aware \s sees it.
_TRIMMED_REF = (r"regexp_replace(user_ref, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')")

_PER_USER_TIME = """
timed AS (
  SELECT c.*, CASE WHEN c.ts_epoch IS NULL THEN NULL
                   WHEN m.top > 1000000000000 THEN make_timestamp(c.ts_epoch * 1000)
                   ELSE make_timestamp(c.ts_epoch * 1000000) END AS review_time
  FROM clean c JOIN (SELECT user_id, max(ts_epoch) AS top FROM clean GROUP BY user_id) m
    ON c.user_id = m.user_id)
"""

REQUESTED_USER_REVIEWS_SQL = over_clean(f"""
SELECT r.request_id, c.user_id, c.parent_asin, c.rating, c.ts_epoch
FROM (SELECT request_id, {_TRIMMED_REF} AS user_id FROM profile_requests) r
JOIN clean c ON c.user_id = r.user_id
WHERE r.user_id <> ''
""")

USER_SUMMARY_SQL = over_clean("""
SELECT user_id, count(*) AS reviews, round_even(avg(rating::DOUBLE), 2) AS mean_rating,
       count(DISTINCT parent_asin) AS products
FROM clean GROUP BY user_id
""")

USER_RATING_SHARES_SQL = over_clean("""
SELECT user_id, rating, count(*) AS reviews,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM clean GROUP BY user_id, rating
""")

USER_MONTHLY_SQL = over_clean("""
SELECT user_id, strftime(review_time, '%Y-%m') AS month, count(*) AS reviews,
       round_even(avg(rating::DOUBLE), 2) AS mean_rating
FROM timed WHERE review_time IS NOT NULL GROUP BY 1, 2
""", _PER_USER_TIME)

_BEST_PER_USER = """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY max(rating) DESC, parent_asin)
                     AS INTEGER) AS rank,
       parent_asin, max(rating) AS rating
FROM clean GROUP BY user_id, parent_asin
"""

USER_FAVOURITES_SQL = over_clean(f"SELECT * FROM ({_BEST_PER_USER}) WHERE rank <= 10")

REQUEST_FAVOURITES_SQL = over_clean(f"""
SELECT r.request_id, r.user_id, b.rank, b.parent_asin, b.rating
FROM (SELECT request_id, {_TRIMMED_REF} AS user_id, coalesce(top_k, 10) AS k
      FROM profile_requests) r
JOIN ({_BEST_PER_USER}) b ON b.user_id = r.user_id
WHERE r.k BETWEEN 1 AND 100 AND r.user_id <> '' AND b.rank <= r.k
""")

USER_TIMELINE_SQL = over_clean("""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY review_time, parent_asin, rating)
            AS INTEGER) AS seq,
       review_time, parent_asin, rating
FROM timed WHERE review_time IS NOT NULL
""", _PER_USER_TIME)

ACTIVE_YEARS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, year(make_timestamp(ts_epoch * CASE WHEN top > 1000000000000 THEN 1000 ELSE 1000000 END)) AS year
  FROM reviews, (SELECT max(ts_epoch) AS top FROM reviews) WHERE user_id IS NOT NULL AND ts_epoch IS NOT NULL),
firsts AS (SELECT user_id, min(year) AS first_year FROM active WHERE year >= 2005 GROUP BY user_id),
cohorts AS (SELECT first_year, count(*) AS n FROM firsts GROUP BY first_year)
SELECT first_year::INTEGER AS first_year, year::INTEGER AS year, count(*) AS users,
       any_value(n) AS cohort_users, count(*) / any_value(n) AS retention
FROM active JOIN firsts USING (user_id) JOIN cohorts USING (first_year)
WHERE year >= 2005 GROUP BY first_year, year
"""

ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE timed AS (
  SELECT user_id, parent_asin, make_timestamp(ts_epoch * CASE WHEN top > 1000000000000 THEN 1000 ELSE 1000000 END) AS t
  FROM reviews, (SELECT max(ts_epoch) AS top FROM reviews)),
visits AS (
  SELECT DISTINCT user_id, parent_asin, t::DATE AS day FROM timed
  WHERE parent_asin IS NOT NULL AND user_id <> '' AND t >= TIMESTAMP '2005-01-01'),
links AS (
  SELECT x.user_id AS a, y.user_id AS b
  FROM visits x JOIN visits y ON x.parent_asin = y.parent_asin AND x.day = y.day AND x.user_id <> y.user_id
  GROUP BY ALL HAVING count(DISTINCT x.parent_asin) > 1),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM reached GROUP BY a
"""
