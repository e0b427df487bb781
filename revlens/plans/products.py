"""Jobs for product pages over clean reviews, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import products
from revlens.operators.cleaning import cast_rating, fill_defaults
from revlens.plans.inputs import clean_rows, raw_reviews
from revlens.plans.sql import over_clean


def also_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the ten products whose reviewers overlap most with its own."""
    return products.also_reviewed(clean_rows(spark, tables_dir, ["user_id", "parent_asin"]))


def best_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the ten products that are rated best, with few reviews counting for less."""
    return products.best_rated(clean_rows(spark, tables_dir, ["category", "parent_asin", "rating"]))


def featured_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, its most helpful positive and its most helpful critical review."""
    narrow = ["review_id", "parent_asin", "rating", "helpful_vote", "ts_epoch", "told"]
    texts = cast_rating(fill_defaults(raw_reviews(spark, tables_dir)))
    return products.featured_reviews(clean_rows(spark, tables_dir, narrow, prepare=products.with_told), texts)


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the twenty words that set reviews below four stars apart."""
    return products.complaint_words(clean_rows(spark, tables_dir, ["category", "rating", "words"],
                                               prepare=products.with_words))


# ---------------------------------------------------------------- reference SQL

SHARED_REVIEWERS_SQL = over_clean("""
SELECT a AS parent_asin, rank, b AS other_asin, common_users, overlap
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY a ORDER BY overlap DESC, common_users DESC, b)
                AS INTEGER) AS rank
      FROM (SELECT p.a, p.b, p.common_users, p.common_users / (x.n + y.n - p.common_users) AS overlap
            FROM pairs p JOIN sizes x ON x.parent_asin = p.a JOIN sizes y ON y.parent_asin = p.b))
WHERE rank <= 10
""", """
seen AS (SELECT DISTINCT user_id, parent_asin FROM clean),
sizes AS (SELECT parent_asin, count(*) AS n FROM seen GROUP BY parent_asin),
pairs AS (SELECT x.parent_asin AS a, y.parent_asin AS b, count(*) AS common_users
          FROM seen x JOIN seen y ON x.user_id = y.user_id AND x.parent_asin <> y.parent_asin
          GROUP BY ALL)""")

WILSON_TOP_PRODUCTS_SQL = over_clean("""
SELECT category, rank, parent_asin, n AS reviews, p AS positive_share, score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, parent_asin) AS INTEGER)
                AS rank
      FROM (SELECT *, (p + 1.9208 / n - 1.96 * sqrt(p * (1 - p) / n + 0.9604 / (n * n)))
                      / (1 + 3.8416 / n) AS score
            FROM (SELECT category, parent_asin, count(*) AS n, avg((rating >= 4)::INTEGER) AS p
                  FROM clean GROUP BY ALL) WHERE p > 0))
WHERE rank <= 10
""")

MOST_HELPFUL_REVIEWS_SQL = over_clean(r"""
SELECT parent_asin, side, review_id, rating, helpful_vote, title, text
FROM (SELECT *, row_number() OVER (PARTITION BY parent_asin, side
              ORDER BY helpful_vote DESC, ts_epoch DESC NULLS LAST, review_id) AS place
      FROM (SELECT *, CASE WHEN rating >= 4 THEN 'positive' ELSE 'critical' END AS side FROM clean)
      WHERE regexp_matches(text, '[^\s\x0B\x85\p{Z}]'))
WHERE place = 1
""")

COMPLAINT_WORD_SHARES_SQL = over_clean(r"""
SELECT category, rank, word, bad / bads AS negative_share, good / goods AS positive_share
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category
             ORDER BY bad::HUGEINT * goods - good::HUGEINT * bads DESC, word) AS INTEGER) AS rank
      FROM (SELECT category, word, count(*) FILTER (rating >= 4) AS good,
                   count(*) FILTER (rating < 4) AS bad
            FROM (SELECT category, rating,
                         unnest(list_distinct(regexp_extract_all(lower(text), '\p{L}+'))) AS word
                  FROM clean) GROUP BY ALL)
      JOIN (SELECT category, count(*) FILTER (rating >= 4) AS goods, count(*) FILTER (rating < 4) AS bads
            FROM clean GROUP BY category) USING (category)
      WHERE bad::HUGEINT * goods > good::HUGEINT * bads AND goods > 0 AND bads > 0)
WHERE rank <= 20
""")
