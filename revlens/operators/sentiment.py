"""Lexicon sentiment over whole tables.

The hit counts are computed once per row as a struct and the label,
confidence and lean read its fields, so the token fold runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import lexicon
from revlens.functions.labels import star_number
from revlens.operators.reports import row_total


def polarity_hits(df: DataFrame, text: str = "text", contractions: bool = False) -> DataFrame:
    """Add ``pos_hits`` and ``neg_hits`` for the text column.

    ``contractions`` makes "don't" and its like negate what follows.
    """
    return (df.withColumn("_hits", lexicon.polarity_packed(F.col(text), contractions))
            .withColumn("pos_hits", lexicon.packed_positive(F.col("_hits")))
            .withColumn("neg_hits", lexicon.packed_negative(F.col("_hits")))
            .drop("_hits"))


def with_hits(df: DataFrame, text: str = "text", contractions: bool = False) -> DataFrame:
    """``df`` with its hits, which are counted only if they are not there yet."""
    if {"pos_hits", "neg_hits"} <= set(df.columns):
        return df
    return polarity_hits(df, text, contractions)


def score_sentiment(df: DataFrame, text: str = "text", contractions: bool = False) -> DataFrame:
    """Add ``sentiment`` and ``confidence``; null or blank text is Neutral 0.48."""
    hits = with_hits(df, text, contractions)
    pos, neg = F.col("pos_hits"), F.col("neg_hits")
    return (hits.withColumn("sentiment", lexicon.sentiment_label(pos, neg))
            .withColumn("confidence", lexicon.sentiment_confidence(pos, neg)))


def sentiment_vs_prior(clean: DataFrame) -> DataFrame:
    """Each review's positive lean beside the share of all reviews rated 4 or more."""
    prior = clean.select(F.try_divide(F.count_if(F.col("rating") >= 4), F.count(F.lit(1)))).scalar()
    return with_hits(clean).select("review_id",
                                   lexicon.positive_lean(F.col("pos_hits"), F.col("neg_hits"))
                                   .alias("positive_lean"), prior.cast("double").alias("prior"))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """Rows per predicted sentiment."""
    return (score_sentiment(df).groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("reviews")))


def sentiment_by_rating(df: DataFrame) -> DataFrame:
    """Rows per (star, predicted sentiment)."""
    return (score_sentiment(df).groupBy(star_number(F.col("rating")).alias("star"), "sentiment")
            .agg(F.count(F.lit(1)).alias("reviews")))


def sentiment_shares(df: DataFrame) -> DataFrame:
    """Share of each predicted sentiment, for comparing a sample with the whole table."""
    dist = sentiment_distribution(df)
    return dist.withColumn("share", F.col("reviews") / row_total(df))


def contraction_effect(df: DataFrame) -> DataFrame:
    """Rows per (rating, label, label_contractions): labels without and with the contraction rule."""
    return df.groupBy("rating", "label", "label_contractions").agg(F.count(F.lit(1)).alias("reviews"))


def with_both_labels(df: DataFrame) -> DataFrame:
    """Add ``label`` and ``label_contractions``, the sentiment without and with the contraction rule."""
    hits = polarity_hits(df).withColumnsRenamed({"pos_hits": "_pos", "neg_hits": "_neg"})
    hits = polarity_hits(hits, contractions=True)
    return (hits.withColumn("label", lexicon.sentiment_label(F.col("_pos"), F.col("_neg")))
            .withColumn("label_contractions", lexicon.sentiment_label(F.col("pos_hits"), F.col("neg_hits")))
            .drop("_pos", "_neg", "pos_hits", "neg_hits"))
