"""One-pass estimates with stated error bounds.

* distinct counts: HyperLogLog++ at 1% relative standard deviation;
* length percentiles: Greenwald-Khanna summaries at 1/10,000 rank error;
* heavy products: a frequent-items sketch per aggregation buffer.

All three are mergeable aggregates, so each split builds a small summary
and only the summaries move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import text_length

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01          # list products above this share of rows ...
HEAVY_TOLERANCE = 0.001     # ... with counts within this share of rows
SKETCH_ITEMS = 100_000      # items tracked by the frequent-items sketch


def approx_distinct_counts(df: DataFrame, by: str = "category") -> DataFrame:
    """Per group: exact rows, estimated distinct users and products."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("parent_asin", DISTINCT_RSD).alias("products"))


def approx_length_percentiles(df: DataFrame, by: str = "category") -> DataFrame:
    """Per group: rows with text and the estimated 50th, 90th and 99th length percentiles."""
    length = text_length(F.col("text")).cast("long")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (df.filter(F.col("text").isNotNull())
            .groupBy(by).agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
            .select(by, "reviews", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_products(df: DataFrame, share: float = HEAVY_SHARE,
                        tolerance: float = HEAVY_TOLERANCE) -> DataFrame:
    """Products holding more than ``share`` of the rows, with estimated counts.

    The sketch's count error stays far below ``tolerance`` of the rows; the
    cut is placed halfway into the tolerance band, so every product above
    ``share`` is listed and none below ``share - tolerance``.
    """
    keyed = df.filter(F.col("parent_asin").isNotNull()).select("parent_asin")
    capacity = int(1.0 / (share - tolerance)) + 1
    found = keyed.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.expr(f"approx_top_k(parent_asin, {capacity}, {SKETCH_ITEMS})").alias("_top"))
    cut = share - tolerance / 2.0
    return (found.select("_rows", F.explode("_top").alias("_hit"))
            .select(F.col("_hit.item").alias("parent_asin"),
                    F.col("_hit.count").cast("long").alias("reviews"), "_rows")
            .filter(F.col("reviews") >= F.col("_rows") * cut)
            .drop("_rows"))
