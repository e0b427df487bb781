"""Feature jobs: labels, ID indices, tokens, term counts, TF-IDF, assembly, samples."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features, sampling
from revlens.operators.cleaning import KEY_COLUMNS, cast_rating, clean_reviews, fill_defaults
from revlens.plans.inputs import clean_rows, raw_reviews
from revlens.plans.sql import over_clean
from revlens.session import new_run_dir, stored
from revlens.sources.tables import ROW_IDENTITY, drop_row_identity, write_table


def label_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review with label 1.0 when rated 4 or more, else 0.0."""
    return features.label_positive(clean_rows(spark, tables_dir)).select(
        "review_id", "rating", "label")


def index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based user and product indices, most rows first, ties by id."""
    return features.index_ids(clean_rows(spark, tables_dir, ["user_id", "parent_asin"]))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review's lower-cased tokens split at single white-space characters."""
    return features.tokenize(clean_rows(spark, tables_dir).select("review_id", "text")).select(
        "review_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review's tokens without MLlib's default English stop words."""
    tokens = features.tokenize(clean_rows(spark, tables_dir).select("review_id", "text"))
    return features.remove_stop_words(tokens).select("review_id", F.col("filtered").alias("tokens"))


def _term_counts(clean: DataFrame) -> DataFrame:
    tokens = features.tokenize(clean.select("review_id", "text"))
    return features.hashed_term_counts(features.remove_stop_words(tokens), tokens="filtered")


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts (10,000 slots) of every clean review, without stop words, in long form."""
    return _term_counts(clean_rows(spark, tables_dir))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of TF-IDF weights over all clean reviews (slots in fewer than 5 get 0).

    The term counts are stored, as they are read for the slots' frequencies and for the weights.
    """
    documents = clean_rows(spark, tables_dir, ["review_id"]).count()
    return features.tfidf_weights(stored(_term_counts(clean_rows(spark, tables_dir)), "terms"), documents)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the 10,002-wide vector: TF-IDF weights, user and product index."""
    ids = stored(clean_rows(spark, tables_dir, ["review_id", "user_id", "parent_asin"]), "review-ids")
    indexed = features.attach_indices(ids, features.id_index(ids, "user_id"),
                                      features.id_index(ids, "parent_asin"))
    return features.assembled_entries(tfidf_weights(spark, tables_dir), indexed)


def rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user index, product index, rating) for every clean review."""
    clean = stored(clean_rows(spark, tables_dir, ["user_id", "parent_asin", "rating"]), "ratings")
    return features.rating_triples(clean, features.id_index(clean, "user_id"),
                                   features.id_index(clean, "parent_asin"))


def build_review_features(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Fit the feature transformer on clean reviews, save it, write the feature table.

    Returns the written seven-column feature table.
    """
    run = out_dir or new_run_dir(spark, "features")
    clean = stored(clean_rows(spark, tables_dir, row_identity=True), "feature-rows")
    featurizer = features.ReviewFeaturizer.fit(clean)
    featurizer.save(os.path.join(run, "feature_model"))
    table_path = os.path.join(run, "features")
    write_table(featurizer.transform(clean), table_path)
    return spark.read.parquet(table_path)


def sampled_reviews(spark: SparkSession, tables_dir: str, draw: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The clean reviews that ``draw`` keeps, without activity counts.

    The draw sees ids alone.  Texts are only fetched for the rows that it keeps.
    """
    raw = raw_reviews(spark, tables_dir, row_identity=True)
    keys = raw.select("review_id", *KEY_COLUMNS, "rating", *ROW_IDENTITY)
    kept = draw(clean_reviews(keys)).select(*ROW_IDENTITY)
    return drop_row_identity(cast_rating(fill_defaults(raw)).join(kept, list(ROW_IDENTITY), "left_semi"))


def sample_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.12,
                    seed: int = 42) -> DataFrame:
    """A seeded 12% Bernoulli sample of clean reviews."""
    drawn = sampled_reviews(spark, tables_dir, lambda keys: sampling.sample_fraction(keys, fraction, seed))
    return drawn.select("review_id", "user_id", "parent_asin", "rating", "text")


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n clean reviews drawn uniformly without replacement."""
    if not 500 <= n <= 5000:
        raise ValueError("n must lie in 500..5000")
    drawn = sampled_reviews(spark, tables_dir, lambda keys: sampling.sample_rows(keys, n, seed))
    return drawn.select("review_id", "rating", "text")


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Each clean review labelled train (80%) or test (20%) by a seeded draw."""
    keys = raw_reviews(spark, tables_dir, row_identity=True).select(
        "review_id", *KEY_COLUMNS, "rating", *ROW_IDENTITY)
    labelled = sampling.with_split(clean_reviews(keys), (0.8, 0.2), seed)
    return labelled.select("review_id", "split")


# ---------------------------------------------------------------- reference SQL

POSITIVE_LABELS_SQL = over_clean("""
SELECT review_id, rating, CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM clean
""")

_INDEX = """
SELECT '{kind}' AS kind, {col} AS id,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS INTEGER) AS idx,
       count(*) AS rows
FROM clean GROUP BY {col}
"""

ID_INDEX_SQL = over_clean(_INDEX.format(kind="user", col="user_id") + "UNION ALL"
                          + _INDEX.format(kind="product", col="parent_asin"))

WHITESPACE_TOKENS_SQL = over_clean(r"""
SELECT review_id,
       CASE WHEN text = '' THEN ['']
            WHEN last_word IS NULL THEN []::VARCHAR[]
            ELSE parts[1:len(parts) - last_word + 1] END AS tokens
FROM (
  SELECT review_id, text, parts,
         list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) AS last_word
  FROM (SELECT review_id, text, string_split_regex(lower(text), '[ \t\n\x0B\f\r]') AS parts
        FROM clean))
""")

RATING_TRIPLES_SQL = over_clean("""
SELECT u.idx AS user_idx, p.idx AS product_idx, c.rating
FROM clean c
JOIN (SELECT user_id, CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS idx
      FROM clean GROUP BY user_id) u ON c.user_id = u.user_id
JOIN (SELECT parent_asin,
             CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin) - 1 AS INTEGER) AS idx
      FROM clean GROUP BY parent_asin) p ON c.parent_asin = p.parent_asin
""")
