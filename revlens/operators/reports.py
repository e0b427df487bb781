"""Dataset reports: rating mix, volume over time, purchases, votes, lengths, top products.

Shares sum the grouped counts, so the table is read once.  Every grouping is a hash aggregate with a map-side partial step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.epochs import MILLIS_THRESHOLD, epoch_to_timestamp, period_label
from revlens.functions.labels import purchase_label, star_label, text_length
from revlens.operators.ordering import running_total

VOLUME_SINCE = "2005-01-01"
POWER_USER_MIN = 50  # users with strictly more raw reviews than this


def _count() -> Column:
    return F.count(F.lit(1))


def row_total(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar column."""
    return df.select(_count()).scalar()


def rating_distribution(df: DataFrame, rating_type: str | None = None) -> DataFrame:
    """Rows per distinct rating (null is its own group) with star label and percent share."""
    grouped = df.groupBy("rating").agg(_count().alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())  # over one row per rating
    rating = F.col("rating").cast(rating_type) if rating_type else F.col("rating")
    return grouped.select(
        rating.alias("rating"),
        star_label(F.col("rating")).alias("star"),
        F.col("reviews"),
        F.bround(F.col("reviews") * 100.0 / total, 1).alias("percent"))


def power_users(df: DataFrame, more_than: int = POWER_USER_MIN) -> DataFrame:
    """Users with strictly more than ``more_than`` rows, and how many there are."""
    heavy = (df.groupBy("user_id").agg(_count().alias("reviews"))
             .filter(F.col("reviews") > more_than))
    return heavy.withColumn("users", row_total(heavy))


def top_products(df: DataFrame, n: int = 10, labelled: bool = False) -> DataFrame:
    """The ``n`` most-reviewed products, ranked 1..n; ties by product code, null last.

    Rows are recounted; stored activity counts are ignored.  The sort and
    limit plan as a per-partition top-n, so only ``n`` rows per split move.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = [F.desc("reviews"), F.asc_nulls_last("parent_asin")]
    top = (df.groupBy("parent_asin").agg(_count().alias("reviews"))
           .orderBy(*order).limit(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    cols = [F.col("rank"), F.col("parent_asin"), F.col("reviews")]
    if labelled:
        cols.append(F.concat(F.lit("#"), F.col("rank").cast("string"), F.lit(": "),
                             F.col("parent_asin")).alias("label"))
    return ranked.select(*cols)


def exact_median(df: DataFrame, column: str) -> Column:
    """Exact median of a column (mean of the two middle values for an even count), as a scalar.

    Rows are counted per distinct value first, and positions come from
    running totals over range partitions, so neither the rows nor the
    distinct values are ever gathered in one task.
    """
    values = (df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(_count().alias("n")))
    placed = running_total(values, [F.col("v")], "n", "upto")
    total = values.select(F.sum("n")).scalar()
    low, high = F.floor((total + 1) / 2), F.ceil((total + 1) / 2)
    first = F.col("upto") - F.col("n") + 1
    middle = placed.filter(((first <= low) & (F.col("upto") >= low))
                           | ((first <= high) & (F.col("upto") >= high)))
    return middle.select(F.avg("v")).scalar()


def dataset_kpis(df: DataFrame) -> DataFrame:
    """One row: reviews, mean and exact median rating, share at 4+ stars, distinct products.

    ``median`` keeps a count per distinct value, and ratings have few.  Use
    ``exact_median`` for columns with many values.
    """
    rating = F.col("rating").cast("double")
    return df.agg(
        _count().alias("reviews"),
        F.avg(rating).alias("mean_rating"),
        F.median(rating).alias("median_rating"),
        F.try_divide(F.count_if(rating >= 4), _count()).alias("positive_share"),
        F.count_distinct("parent_asin").alias("products"),
    )


def with_review_time(df: DataFrame, by: str | None = None, name: str = "review_time",
                     largest: Column | None = None, unit: str = "auto") -> DataFrame:
    """Add the UTC review time of ``ts_epoch``.

    With ``unit="auto"`` the unit is decided per column (``by=None``) or per
    value of ``by``; the per-group maximum is a grouped aggregate joined
    back, which adaptive execution can split when one group is very large.
    ``unit="ms"`` or ``"s"`` fixes the unit and skips that pass.
    """
    if unit in ("ms", "s"):
        fixed = F.lit(MILLIS_THRESHOLD + 1 if unit == "ms" else 0)
        return df.withColumn(name, epoch_to_timestamp(F.col("ts_epoch"), fixed))
    if unit != "auto":
        raise ValueError("unit must be auto, ms or s")
    if largest is not None:
        return df.withColumn(name, epoch_to_timestamp(F.col("ts_epoch"), largest))
    if by is None:
        top = df.select(F.max("ts_epoch")).scalar()
        return df.withColumn(name, epoch_to_timestamp(F.col("ts_epoch"), top))
    tops = (df.groupBy(by).agg(F.max("ts_epoch").alias("_largest_epoch"))
            .withColumnRenamed(by, "_unit_key"))
    # Null-safe, so rows whose group key is null keep their (shared) unit too.
    joined = df.join(tops, df[by].eqNullSafe(tops["_unit_key"]))
    return (joined.withColumn(name, epoch_to_timestamp(F.col("ts_epoch"), F.col("_largest_epoch")))
            .drop("_largest_epoch", "_unit_key"))


def review_time_periods(df: DataFrame) -> DataFrame:
    """Review time and its year, quarter and month labels for every row."""
    timed = with_review_time(df)
    return timed.select(
        "review_id", "ts_epoch", "review_time",
        period_label(F.col("review_time"), "year").alias("year"),
        period_label(F.col("review_time"), "quarter").alias("quarter"),
        period_label(F.col("review_time"), "month").alias("month"))


def review_volume(df: DataFrame, grain: str = "year", since: str = VOLUME_SINCE) -> DataFrame:
    """Reviews per year, quarter or month from ``since`` on; empty periods give no row."""
    timed = with_review_time(df.select("ts_epoch"))
    return (timed.filter(F.col("review_time") >= F.lit(since).cast("timestamp"))
            .groupBy(period_label(F.col("review_time"), grain).alias("period"))
            .agg(_count().alias("reviews")))


def category_rating_trend(df: DataFrame, since: str = VOLUME_SINCE) -> DataFrame:
    """Reviews and mean rating per category and month, over the months of ``review_volume``."""
    timed = with_review_time(df.select("category", "rating", "ts_epoch"))
    return (timed.filter(F.col("review_time") >= F.lit(since).cast("timestamp"))
            .groupBy("category", period_label(F.col("review_time"), "month").alias("month"))
            .agg(_count().alias("reviews"), F.avg(F.col("rating").cast("double")).alias("mean_rating")))


def product_summary(df: DataFrame) -> DataFrame:
    """Per product: reviews, mean rating, distinct reviewers and share of verified purchases."""
    return df.groupBy("parent_asin").agg(
        _count().alias("reviews"), F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count_distinct("user_id").alias("reviewers"),
        (F.count_if("verified_purchase") / _count()).alias("verified_share"))


def verified_breakdown(df: DataFrame) -> DataFrame:
    """Reviews from verified and unverified purchases."""
    return (df.groupBy("verified_purchase").agg(_count().alias("reviews"))
            .select(purchase_label(F.col("verified_purchase")).alias("purchase_type"), "reviews"))


# Helpful-vote ranges: label and left-closed lower edge; the last is open-ended.
VOTE_BUCKETS = (("0 votes", 0), ("1 vote", 1), ("2–4 votes", 2), ("5–9 votes", 5),
                ("10–49 votes", 10), ("50+ votes", 50))


def helpful_vote_buckets(df: DataFrame, buckets=VOTE_BUCKETS) -> DataFrame:
    """Rows per helpful-vote range, always one row per range; negatives fall in none.

    One pass of conditional counts, then the single row is unpivoted.
    """
    votes = F.col("helpful_vote")
    counts = []
    for i, (_, low) in enumerate(buckets):
        cond = votes >= low
        if i + 1 < len(buckets):
            cond = cond & (votes < buckets[i + 1][1])
        counts.append(F.count_if(cond).alias(f"b{i}"))
    one_row = df.agg(*counts)
    stacked = ", ".join(f"{i + 1}, '{label}', b{i}" for i, (label, _) in enumerate(buckets))
    return one_row.selectExpr(
        f"stack({len(buckets)}, {stacked}) AS (bucket_order, bucket, reviews)"
    ).select(F.col("bucket_order").cast("int"), "bucket", F.col("reviews").cast("long"))


def with_text_length(df: DataFrame) -> DataFrame:
    """Add ``text_length``, the text's code points; a null text has none."""
    return df.withColumn("text_length", F.coalesce(text_length(F.col("text")), F.lit(0)))


def _measured(df: DataFrame) -> DataFrame:
    return df if "text_length" in df.columns else with_text_length(df)


def length_by_rating(df: DataFrame) -> DataFrame:
    """Mean text length in code points per rating, rounded half to even."""
    return (_measured(df).groupBy("rating")
            .agg(F.avg("text_length").alias("_mean"), _count().alias("reviews"))
            .select("rating", star_label(F.col("rating")).alias("star"),
                    F.bround("_mean", 0).alias("avg_length"), "reviews"))


def histogram_width(max_length: int, max_bins: int) -> int:
    """Smallest 1, 2 or 5 times a power of ten that covers ``max_length`` in ``max_bins`` bins."""
    if max_length < 1 or max_bins < 1:
        raise ValueError("max_length and max_bins must be positive")
    exponent = 0
    while True:
        for step in (1, 2, 5):
            width = step * 10 ** exponent
            if math.ceil(max_length / width) <= max_bins:
                return width
        exponent += 1


def length_histogram(df: DataFrame, max_length: int = 3000, max_bins: int = 40) -> DataFrame:
    """Equal-width histogram of text lengths; longer texts are left out, not clamped."""
    width = histogram_width(max_length, max_bins)
    last_start = (math.ceil(max_length / width) - 1) * width
    length = F.col("text_length")
    start = F.least(F.floor(length / width) * width, F.lit(last_start)).cast("long")
    return (_measured(df).filter(length <= max_length)
            .groupBy(start.alias("bin_start")).agg(_count().alias("reviews"))
            .select("bin_start", (F.col("bin_start") + width).cast("long").alias("bin_end"),
                    "reviews"))


def rating_by_verified(df: DataFrame) -> DataFrame:
    """Mean rating per purchase type, rounded half to even to 2 places."""
    return (df.groupBy("verified_purchase")
            .agg(F.avg(F.col("rating").cast("double")).alias("_mean"), _count().alias("reviews"))
            .select(purchase_label(F.col("verified_purchase")).alias("purchase_type"),
                    F.bround("_mean", 2).alias("mean_rating"), "reviews"))


def rating_verified_crosstab(df: DataFrame) -> DataFrame:
    """Rows per observed (rating, purchase type)."""
    return (df.groupBy("rating", "verified_purchase").agg(_count().alias("reviews"))
            .select("rating", star_label(F.col("rating")).alias("star"),
                    purchase_label(F.col("verified_purchase"), long_form=False).alias("purchase"),
                    "reviews"))


def table_schema(df: DataFrame) -> DataFrame:
    """(position, column, type) for each column of ``df``: the schema as a small table."""
    rows = [(i + 1, name, kind) for i, (name, kind) in enumerate(df.dtypes)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def table_profile(df: DataFrame, top_n: int = 20, more_than: int = POWER_USER_MIN) -> DataFrame:
    """Long profile of a raw table: row count, rating mix, top products, power-user count."""
    rows = df.agg(_count().alias("value")).select(
        F.lit("rows").alias("section"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("int").alias("rank"), "value")
    ratings = df.groupBy("rating").agg(_count().alias("value")).select(
        F.lit("rating").alias("section"),
        F.when(F.col("rating").isNotNull(), F.format_string("%.1f", F.col("rating"))).alias("item"),
        F.lit(None).cast("int").alias("rank"), "value")
    top = top_products(df, top_n).select(
        F.lit("top_product").alias("section"), F.col("parent_asin").alias("item"),
        "rank", F.col("reviews").alias("value"))
    heavy = (df.groupBy("user_id").agg(_count().alias("n"))
             .filter(F.col("n") > more_than).agg(_count().alias("value"))
             .select(F.lit("power_users").alias("section"), F.lit(None).cast("string").alias("item"),
                     F.lit(None).cast("int").alias("rank"), "value"))
    return rows.unionByName(ratings).unionByName(top).unionByName(heavy)
