"""Lexicon sentiment jobs over reviews and posted texts, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import star_number
from revlens.functions.lexicon import NEGATION_CUES, NEGATIVE_WORDS, POSITIVE_WORDS
from revlens.operators import sampling, sentiment
from revlens.plans.features import sampled_reviews
from revlens.plans.inputs import clean_rows, raw_reviews, table
from revlens.plans.sql import over_clean

SAMPLE_SIZE = 1000


def scored_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Lexicon hits of clean reviews beside the named columns; texts stay where they are read."""
    return clean_rows(spark, tables_dir, [*(columns or []), "pos_hits", "neg_hits"],
                      prepare=sentiment.polarity_hits)


def polarity_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative lexicon hits of every raw review."""
    reviews = raw_reviews(spark, tables_dir).select("review_id", "text")
    return sentiment.polarity_hits(reviews).select("review_id", "pos_hits", "neg_hits")


def score_review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label and confidence of every raw review."""
    reviews = raw_reviews(spark, tables_dir).select("review_id", "text")
    return sentiment.score_sentiment(reviews).select("review_id", "sentiment", "confidence")


def predict_sentiment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label and confidence of every posted text, retries included."""
    posted = table(spark, tables_dir, "sentiment_requests").select("request_id", "text")
    return sentiment.score_sentiment(posted).select("request_id", "sentiment", "confidence")


def sentiment_vs_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review's positive lean beside the share of clean reviews rated 4+."""
    return sentiment.sentiment_vs_prior(scored_rows(spark, tables_dir, ["review_id", "rating"]))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per predicted sentiment over the whole table."""
    return sentiment.sentiment_distribution(scored_rows(spark, tables_dir))


def sentiment_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per (star, predicted sentiment)."""
    return sentiment.sentiment_by_rating(scored_rows(spark, tables_dir, ["rating"]))


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each predicted sentiment over all clean reviews."""
    return sentiment.sentiment_shares(scored_rows(spark, tables_dir))


def contraction_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How clean reviews' labels change, per rating, when "don't" and its like negate."""
    labels = ["label", "label_contractions"]
    return sentiment.contraction_effect(clean_rows(spark, tables_dir, ["rating", *labels],
                                                   prepare=sentiment.with_both_labels))


def sample_sentiment_report(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                            seed: int = 42) -> DataFrame:
    """Sentiment counts by star over a fixed-size seeded sample of clean reviews."""
    if not 500 <= n <= 5000:
        raise ValueError("n must lie in 500..5000")
    drawn = sampled_reviews(spark, tables_dir, lambda keys: sampling.sample_rows(keys, n, seed))
    scored = sentiment.score_sentiment(drawn.select("rating", "text"))
    return (scored.groupBy(star_number(F.col("rating")).alias("star"), "sentiment")
            .agg(F.count(F.lit(1)).alias("reviews")))


# ---------------------------------------------------------------- reference SQL
#
# The reference SQL finds negation differently from the fold: tokens are
# unnested with positions, and a word is negated when the last cue before it
# comes after the last sentence mark before it and at most three places back.


def _quoted(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


def hits_sql(source: str, key: str) -> str:
    """Common table expressions ending in ``hits(rid, key, pos_hits, neg_hits)``.

    One row per row of ``source``; ``key`` is any expression over it.
    """
    pos_re = "^(" + "|".join(POSITIVE_WORDS) + ")"
    neg_re = "^(" + "|".join(NEGATIVE_WORDS) + ")"
    cues = _quoted(NEGATION_CUES)
    return f"""
src AS (SELECT row_number() OVER () AS rid, {key} AS key, text FROM {source}),
tok AS (
  SELECT rid, unnest(t) AS tok, unnest(range(1, len(t) + 1)) AS i
  FROM (SELECT rid, regexp_extract_all(lower(text), '[a-z]+|[.!?]') AS t FROM src)),
marked AS (
  SELECT rid, tok, i,
         max(CASE WHEN tok IN ('.', '!', '?') THEN i END) OVER w AS last_mark,
         max(CASE WHEN tok IN ({cues}) THEN i END) OVER w AS last_cue
  FROM tok
  WINDOW w AS (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
word AS (
  SELECT rid,
         CASE WHEN regexp_matches(tok, '{pos_re}') THEN 1 ELSE 0 END AS p,
         CASE WHEN regexp_matches(tok, '{neg_re}') THEN 1 ELSE 0 END AS n,
         coalesce(last_cue > coalesce(last_mark, 0) AND i - last_cue <= 3, false) AS negated
  FROM marked WHERE tok NOT IN ('.', '!', '?') AND tok NOT IN ({cues})),
hits AS (
  SELECT s.rid, s.key,
         CAST(coalesce(sum(CASE WHEN w.negated THEN w.n ELSE w.p END), 0) AS INTEGER) AS pos_hits,
         CAST(coalesce(sum(CASE WHEN w.negated THEN w.p ELSE w.n END), 0) AS INTEGER) AS neg_hits
  FROM src s LEFT JOIN word w ON s.rid = w.rid GROUP BY s.rid, s.key)
"""


_LABEL = ("CASE WHEN pos_hits > neg_hits THEN 'Positive' WHEN pos_hits < neg_hits THEN 'Negative' "
          "ELSE 'Neutral' END")
_CONFIDENCE = """CASE WHEN pos_hits - neg_hits >= 3 THEN 0.99 WHEN pos_hits - neg_hits = 2 THEN 0.905
     WHEN pos_hits - neg_hits = 1 THEN 0.82 WHEN pos_hits - neg_hits <= -3 THEN 0.90
     WHEN pos_hits - neg_hits = -2 THEN 0.76 WHEN pos_hits - neg_hits = -1 THEN 0.62
     WHEN pos_hits + neg_hits = 0 THEN 0.48 ELSE 0.52 END::DOUBLE"""
_LEAN = """CASE WHEN pos_hits - neg_hits >= 3 THEN 0.99 WHEN pos_hits - neg_hits = 2 THEN 0.905
     WHEN pos_hits - neg_hits = 1 THEN 0.82 WHEN pos_hits - neg_hits = 0 THEN 0.5
     WHEN pos_hits - neg_hits = -1 THEN 0.38 WHEN pos_hits - neg_hits = -2 THEN 0.24
     ELSE 0.10 END::DOUBLE"""

REVIEW_HITS_SQL = f"WITH {hits_sql('reviews', 'review_id').strip()}\n" \
    "SELECT key AS review_id, pos_hits, neg_hits FROM hits"

REVIEW_SENTIMENT_SQL = f"WITH {hits_sql('reviews', 'review_id').strip()}\n" \
    f"SELECT key AS review_id, {_LABEL} AS sentiment, {_CONFIDENCE} AS confidence FROM hits"

REQUEST_SENTIMENT_SQL = f"WITH {hits_sql('sentiment_requests', 'request_id').strip()}\n" \
    f"SELECT key AS request_id, {_LABEL} AS sentiment, {_CONFIDENCE} AS confidence FROM hits"

LEAN_AND_PRIOR_SQL = over_clean(f"""
SELECT key AS review_id, {_LEAN} AS positive_lean,
       (SELECT (count(*) FILTER (WHERE rating >= 4))::DOUBLE / count(*) FROM clean) AS prior
FROM hits
""", hits_sql("clean", "review_id"))

CLEAN_SENTIMENT_COUNTS_SQL = over_clean(f"""
SELECT {_LABEL} AS sentiment, count(*) AS reviews FROM hits GROUP BY 1
""", hits_sql("clean", "review_id"))

STAR_SENTIMENT_COUNTS_SQL = over_clean(f"""
SELECT CAST(trunc(key) AS INTEGER) AS star, {_LABEL} AS sentiment, count(*) AS reviews
FROM hits GROUP BY 1, 2
""", hits_sql("clean", "rating"))

_UNCONTRACTED = "regexp_replace(lower(text), '[a-z]+n''t([^a-z]|$)', 'not\\1', 'g')"


def _labels_sql(text: str) -> str:
    source = f"(SELECT n, {text} AS text FROM numbered)"
    return f"(WITH {hits_sql(source, 'n').strip()} SELECT key AS n, {_LABEL} AS label FROM hits)"


CONTRACTION_LABELS_SQL = over_clean(f"""
SELECT r.rating, a.label, b.label AS label_contractions, count(*) AS reviews
FROM numbered r JOIN {_labels_sql("text")} a ON a.n = r.n
                JOIN {_labels_sql(_UNCONTRACTED)} b ON b.n = r.n
GROUP BY ALL
""", "numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, rating, text FROM clean)")
