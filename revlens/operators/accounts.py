"""Groups of accounts that review the same products on the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.reports import with_review_time
from revlens.session import stored

FIRST_DAY = "2005-01-01"
WIDE_VISITS = 200  # accounts with more shared visits are compared directly, not by pairs of visits


def _on_equal(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Join where ``column`` is equal; rows of one very frequent value can go to several tasks.

    The null-safe condition makes Spark deal out an aggregated side again, and only a
    join with an exchange on both sides can be split.
    """
    other = right.withColumnRenamed(column, "_key")
    return left.join(other, F.col(column).eqNullSafe(F.col("_key"))).drop("_key")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for every node of ``links`` (a, b); nodes are of any type with an order.

    ``group_id`` is the smallest node that can be reached.  In every round each
    node's neighbours are linked to the smallest node around it, so chains
    shorten until all nodes hang on their group's smallest.
    """
    def tidy(rows: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(rows.filter("a > b").distinct(), "account-links")
        return kept, tuple(kept.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, seen = tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while seen[0] and seen != before:
        before = seen
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        larger = _on_equal(both, lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "account-links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = _on_equal(larger, lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, seen = tidy(smaller.union(lowest.select("a", F.col("low").alias("b"))))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
            .union(links.select("b", "b").distinct()))


def account_links(visits: DataFrame, wide_visits: int = WIDE_VISITS) -> DataFrame:
    """(a, b) links that join the same accounts into groups as linking every two of them would.

    ``visits`` are distinct (user_id, parent_asin, day).  Two accounts are linked if they
    share visits to two different products.  All accounts with the same two visits
    are linked to the smallest of them, so a crowd costs one link an account.  An account
    with n visits has about n²/2 pairs of them; those few with more than
    ``wide_visits`` are set beside the accounts that they share visits with instead.
    """
    crowds = visits.groupBy("parent_asin", "day").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    # Numbered once and stored: visits that only one account made can't link anything.
    crowds = stored(crowds.filter("first < last").select(
        F.struct("parent_asin", "day").alias("visit"), F.monotonically_increasing_id().alias("number")), "crowds")
    shared = stored(_on_equal(visits.withColumn("visit", F.struct("parent_asin", "day")), crowds, "visit")
                    .select("user_id", "parent_asin", "number"), "shared-visits")
    sizes = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_distinct("parent_asin").alias("products"))
    sized = stored(_on_equal(shared, sizes.filter("products > 1"), "user_id").drop("products"), "sized-visits")

    narrow = sized.filter(F.col("n") <= wide_visits).drop("n")
    later = narrow.select("user_id", F.col("parent_asin").alias("other_asin"), F.col("number").alias("other"))
    pairs = stored(narrow.join(later, "user_id").filter("number < other AND parent_asin <> other_asin")
                   .select("user_id", F.struct("number", "other").alias("both")), "visit-pairs")
    smallest = pairs.groupBy("both").agg(F.min("user_id").alias("b"), F.max("user_id").alias("last"))
    crowded = _on_equal(pairs, smallest.filter("b < last").drop("last"), "both")

    wide = sized.filter(F.col("n") > wide_visits).select(F.col("user_id").alias("b"), "number")
    beside = (sized.join(wide, "number").filter("user_id <> b").groupBy("user_id", "b")
              .agg(F.min("parent_asin").alias("first"), F.max("parent_asin").alias("last"))
              .filter("first < last"))
    return (crowded.filter("user_id <> b").select(F.col("user_id").alias("a"), "b")
            .union(beside.select(F.col("user_id").alias("a"), "b")))


def linked_accounts(raw: DataFrame, wide_visits: int = WIDE_VISITS) -> DataFrame:
    """(user_id, group_id, accounts) of accounts that reviewed two products on the same days as another.

    Each of the two products must have been reviewed by both accounts on one UTC day,
    from 2005 on; the products' days may differ.  Groups hold all accounts that are linked
    directly or through others and are named by their smallest account.  Rows
    without a product, user or time link nothing, nor does the empty user.
    """
    timed = with_review_time(raw.select("user_id", "parent_asin", "ts_epoch"))
    visits = (timed.filter(F.col("parent_asin").isNotNull() & (F.col("user_id") != ""))
              .filter(F.col("review_time") >= F.lit(FIRST_DAY).cast("timestamp"))
              .select("user_id", "parent_asin", F.to_date("review_time").alias("day")).distinct())
    groups = connected_groups(account_links(stored(visits, "visits"), wide_visits))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return _on_equal(groups.withColumnRenamed("node", "user_id"), sizes, "group_id")
