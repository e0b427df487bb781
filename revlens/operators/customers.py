"""Per-customer views: lookups, summaries, rating mix, activity, favourites, timelines.

Every operator works for all users at once or for a set of requests.  A
request set is applied as a join, never as a driver-side list, so any number
of lookups costs one pass.  Per-user top-k uses ``row_number`` with a
literal bound, which plans as a partial group limit before the shuffle: a
very active user sends at most k rows per split.  Per-user numbering of
whole timelines uses the range-partitioned numbering of ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.epochs import period_label
from revlens.functions.labels import strip_outer_space
from revlens.operators.ordering import number_within
from revlens.operators.reports import with_review_time

DEFAULT_TOP_K = 10
MAX_TOP_K = 100


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``user_id`` = the request's ``user_ref`` without outer white space.

    Null, empty and blank refs give a null ``user_id``, which matches nothing.
    """
    trimmed = strip_outer_space(F.col("user_ref"))
    return requests.withColumn("user_id", F.when(trimmed != "", trimmed))


def user_reviews(clean: DataFrame, requests: DataFrame, limit: int | None = None) -> DataFrame:
    """Each request's clean reviews: product, rating and time.

    ``limit`` keeps a preview: the request's ``limit`` most recent reviews
    (ties by product and rating), planned as a per-request partial limit.
    """
    asked = resolve_requests(requests).filter(F.col("user_id").isNotNull()) \
        .select("request_id", "user_id")
    rows = clean.select("user_id", "parent_asin", "rating", "ts_epoch")
    out = asked.join(rows, "user_id").select("request_id", "user_id", "parent_asin",
                                             "rating", "ts_epoch")
    if limit is None:
        return out
    if limit < 1:
        raise ValueError("limit must be at least 1")
    recent = Window.partitionBy("request_id").orderBy(
        F.desc_nulls_last("ts_epoch"), F.asc("parent_asin"), F.desc("rating"))
    return out.withColumn("_n", F.row_number().over(recent)).filter(F.col("_n") <= limit).drop("_n")


def for_users(clean: DataFrame, users: DataFrame | list[str] | None) -> DataFrame:
    """Restrict to given users: a list filters, a DataFrame semi-joins, None keeps all."""
    if users is None:
        return clean
    if isinstance(users, DataFrame):
        return clean.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return clean.filter(F.col("user_id").isin(list(users)))


def user_summary(clean: DataFrame, users=None) -> DataFrame:
    """Per user: reviews, mean rating (2 places, half to even), distinct products."""
    return (for_users(clean, users).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.bround(F.avg(F.col("rating").cast("double")), 2).alias("mean_rating"),
                 F.count_distinct("parent_asin").alias("products")))


def user_rating_distribution(clean: DataFrame, users=None) -> DataFrame:
    """Per user and rating: reviews and share of the user's reviews.

    The window runs over the grouped rows, at most one per distinct rating
    of a user, so no group is large.
    """
    grouped = (for_users(clean, users).groupBy("user_id", "rating")
               .agg(F.count(F.lit(1)).alias("reviews")))
    total = F.sum("reviews").over(Window.partitionBy("user_id"))
    return grouped.withColumn("share", F.col("reviews") / total)


def user_monthly_activity(clean: DataFrame, users=None) -> DataFrame:
    """Per user and UTC month: reviews and mean rating; the epoch unit is per user."""
    timed = with_review_time(for_users(clean, users).select("user_id", "rating", "ts_epoch"),
                             by="user_id")
    return (timed.filter(F.col("review_time").isNotNull())
            .groupBy("user_id", period_label(F.col("review_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.bround(F.avg(F.col("rating").cast("double")), 2).alias("mean_rating")))


def user_top_products(clean: DataFrame, users=None, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each user's k best-rated products, one entry per product (its highest rating)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    best = (for_users(clean, users).groupBy("user_id", "parent_asin")
            .agg(F.max("rating").alias("rating")))
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("parent_asin"))
    return (best.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("user_id", "rank", "parent_asin", "rating"))


def classify_requests(requests: DataFrame, default_k: int = DEFAULT_TOP_K,
                      max_k: int = MAX_TOP_K) -> DataFrame:
    """Add ``k`` and ``accepted``: k in 1..max_k and a non-blank user reference."""
    resolved = resolve_requests(requests).withColumn(
        "k", F.coalesce(F.col("top_k"), F.lit(default_k)))
    ok = F.col("k").between(1, max_k) & F.col("user_id").isNotNull()
    return resolved.withColumn("accepted", ok)


def top_products_for_requests(clean: DataFrame, requests: DataFrame,
                              default_k: int = DEFAULT_TOP_K, max_k: int = MAX_TOP_K) -> DataFrame:
    """Answer each accepted request with up to k of its user's best-rated products."""
    accepted = (classify_requests(requests, default_k, max_k).filter("accepted")
                .select("request_id", "user_id", "k"))
    favourites = user_top_products(clean, accepted, max_k)
    return (accepted.join(favourites, "user_id")
            .filter(F.col("rank") <= F.col("k"))
            .select("request_id", "user_id", "rank", "parent_asin", "rating"))


def request_outcomes(clean: DataFrame, requests: DataFrame, default_k: int = DEFAULT_TOP_K,
                     max_k: int = MAX_TOP_K) -> DataFrame:
    """Outcome per request: ``answered``, ``rejected`` or ``not_found``."""
    classified = classify_requests(requests, default_k, max_k)
    known = clean.select("user_id").distinct().withColumn("_known", F.lit(True))
    return (classified.join(known, "user_id", "left")
            .select("request_id", "user_id",
                    F.when(~F.col("accepted"), "rejected")
                    .when(F.col("_known"), "answered").otherwise("not_found").alias("outcome")))


def user_timeline(clean: DataFrame, users=None) -> DataFrame:
    """Each user's timed reviews numbered 1, 2, ... by time, product and rating."""
    timed = with_review_time(
        for_users(clean, users).select("user_id", "parent_asin", "rating", "ts_epoch"),
        by="user_id").filter(F.col("review_time").isNotNull())
    numbered = number_within(timed, ["user_id"],
                             [F.col("review_time"), F.col("parent_asin"), F.col("rating")])
    return numbered.select("user_id", "seq", "review_time", "parent_asin", "rating")


def reviewer_retention(df: DataFrame, since: int = 2005) -> DataFrame:
    """(first_year, year, users, cohort_users, retention): who still writes in later years.

    A user's years are few, so they are gathered per user before anything is counted.
    """
    active = with_review_time(df.filter(F.col("user_id").isNotNull()), largest=df.select(F.max("ts_epoch")).scalar())
    years = (active.select("user_id", F.year("review_time").alias("year")).filter(F.col("year") >= since)
             .groupBy("user_id").agg(F.collect_set("year").alias("years")))
    counts = (years.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year"))
              .groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("users")))
    # One row per pair of years is left for the window.
    cohort = F.first("users").over(Window.partitionBy("first_year").orderBy("year"))
    return counts.select("first_year", "year", "users", cohort.alias("cohort_users"),
                         (F.col("users") / cohort).alias("retention"))
