"""Reports for product pages: related products, best rated, featured reviews, complaint words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.ordering import number_within
from revlens.session import stored

TOP_RELATED = 10
WIDE_USERS = 8  # users whose products are not paired one by one
POSITIVE_FROM = 4
Z_95 = 1.96


def _top(df: DataFrame, by: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every ``by`` in ``order``, numbered by ``rank``."""
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def also_reviewed(clean: DataFrame, k: int = TOP_RELATED) -> DataFrame:
    """(parent_asin, rank, other_asin, common_users, overlap): whose reviewers overlap most.

    ``overlap`` is the share of users who reviewed both products among those who
    reviewed either.  Most pairs of products have nobody in common, so pairs are
    counted per user.  That would make very many pairs of the few users who
    reviewed a large part of all products.  These eight are kept as one bit each
    beside the product instead.  Where two products share nobody else, their
    overlap depends on their bits and sizes alone, so per set of bits only the
    smallest products can be among the best.
    """
    seen = stored(clean.select("user_id", "parent_asin").distinct(), "reviewers")
    wide = (seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "user_id").limit(WIDE_USERS)
            .select("user_id", (F.row_number().over(Window.orderBy("user_id")) - 1).alias("bit")))
    marked = seen.join(F.broadcast(wide), "user_id", "left")
    bit = F.coalesce(F.expr("shiftleft(1, bit)"), F.lit(0))
    sizes = marked.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("users"), F.bit_or(bit).alias("bits"))
    # Numbers in the order of the codes stand for the products until the best are found.
    products = stored(number_within(sizes, [], [F.col("parent_asin")], "product"), "product-sizes")

    # Pairs are by far the most rows, so each product brings along what its overlap depends on
    # and no pair is joined again.
    others = marked.filter("bit IS NULL").select("user_id", "parent_asin").join(products, "parent_asin")
    one, other = (others.select("user_id", *[F.col(c).alias(c + side) for c in ("product", "users", "bits")])
                  for side in ("", "_2"))
    sides = [*one.columns[1:], *other.columns[1:]]
    paired = (one.join(other, "user_id").filter("product < product_2").groupBy(*sides)
              .agg(F.count(F.lit(1)).alias("paired")))
    swapped = [F.col(a).alias(b) for a, b in zip(sides[3:] + sides[:3], sides)]
    both_ways = paired.select(F.inline(F.array(F.struct(*sides, "paired"), F.struct(*swapped, "paired"))))

    # There are at most 255 sets of bits, so what is found per pair of sets is small whatever
    # the number of products.  One more than k each, since a product may be in its own list.
    wide_products = products.filter("bits > 0").select("product", "users", "bits")
    smallest = _top(wide_products, ["bits"], [F.col("users"), F.col("product")], k + 1).select(
        F.col("product").alias("product_2"), F.col("users").alias("users_2"), F.col("bits").alias("bits_2"))
    offers = (wide_products.select("bits").distinct().join(F.broadcast(smallest), F.expr("bits & bits_2 > 0"))
              .withColumn("shared", F.expr("bit_count(bits & bits_2)")))
    offers = _top(offers, ["bits", "shared"], [F.col("users_2"), F.col("product_2")], k + 1).drop("shared", "rank")
    by_bits = (wide_products.join(F.broadcast(offers), "bits").filter("product <> product_2")
               .select(*sides, F.lit(0).cast("long").alias("paired")))

    # A pair found both ways has too low a count in the second.  If it is not among the best of
    # the first, k others are better, so the best of each hold the best of all.
    order = [F.desc("overlap"), F.desc("common_users"), F.col("product_2")]
    best = [_top(_with_overlap(pairs), ["product"], order, k) for pairs in (both_ways, by_bits)]
    found = best[0].unionByName(best[1]).groupBy("product", "product_2").agg(
        F.max("common_users").alias("common_users"), F.max("overlap").alias("overlap"))
    codes = products.select("product", "parent_asin")
    return (_top(found, ["product"], order, k).join(codes, "product")
            .join(codes.select(F.col("product").alias("product_2"), F.col("parent_asin").alias("other_asin")), "product_2")
            .select("parent_asin", "rank", "other_asin", "common_users", "overlap"))


def _with_overlap(pairs: DataFrame) -> DataFrame:
    """``common_users`` and ``overlap`` of pairs that carry the sizes and bits of both products."""
    common = F.col("paired") + F.bit_count(F.col("bits").bitwiseAND(F.col("bits_2")))
    return pairs.select("product", "product_2", common.alias("common_users"),
                        (common / (F.col("users") + F.col("users_2") - common)).alias("overlap"))


def best_rated(clean: DataFrame, k: int = 10, z: float = Z_95) -> DataFrame:
    """Per category the products with the highest lower bound of their share of positive reviews.

    The bound is the lower end of the Wilson interval, which is low for products
    with few reviews.  Products without a positive review are left out.
    """
    counts = clean.groupBy("category", "parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("rating") >= POSITIVE_FROM).alias("_good"))
    n, p = F.col("reviews"), F.col("positive_share")
    centre = p + z * z / (2 * n)
    spread = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    scored = (counts.filter("_good > 0").withColumn("positive_share", F.col("_good") / n)
              .withColumn("score", (centre - spread) / (1 + z * z / n)))
    return _top(scored, ["category"], [F.desc("score"), F.col("parent_asin")], k).select(
        "category", "rank", "parent_asin", "reviews", "positive_share", "score")


def with_told(df: DataFrame) -> DataFrame:
    """Add ``told``: whether the text holds more than white space."""
    return df.withColumn("told", F.coalesce(F.col("text").rlike(r"(?U)\S"), F.lit(False)))


def featured_reviews(clean: DataFrame, texts: DataFrame) -> DataFrame:
    """Per product the most helpful positive and the most helpful critical review with a text.

    Ties go to the later review, then to the smaller id.  Winners are found among
    the narrow rows of ``clean`` (with ``told``), and only theirs are looked up in
    ``texts``.  Rows that repeat a review id are copies.
    """
    side = F.when(F.col("rating") >= POSITIVE_FROM, "positive").otherwise("critical")
    rank = F.struct("helpful_vote", F.coalesce("ts_epoch", F.lit(-(1 << 63))).alias("time"),
                    (-F.col("review_id")).alias("id"))
    best = (clean.filter("told").groupBy("parent_asin", side.alias("side")).agg(F.max(rank).alias("best"))
            .select((-F.col("best.id")).alias("review_id"), "side"))
    return (texts.join(best, "review_id").dropDuplicates(["review_id"])
            .select("parent_asin", "side", "review_id", "rating", "helpful_vote", "title", "text"))


def with_words(df: DataFrame) -> DataFrame:
    """Add ``words``, the distinct lower-cased runs of letters of the text."""
    found = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), 0)
    return df.withColumn("words", F.array_distinct(found))


def complaint_words(clean: DataFrame, k: int = 20) -> DataFrame:
    """Per category the words that negative reviews hold more often than positive ones.

    Words are ranked by the difference of the two shares, compared in whole
    numbers, so that equal differences are ties.  A category without positive or
    without negative reviews has no rows.
    """
    good = F.col("rating") >= POSITIVE_FROM
    totals = clean.groupBy("category").agg(F.count_if(good).alias("goods"), F.count_if(~good).alias("bads"))
    counts = (clean.select("category", good.alias("good"), F.explode("words").alias("word"))
              .groupBy("category", "word").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("good", "bad", "goods", "bads")}
    ahead = whole["bad"] * whole["goods"] - whole["good"] * whole["bads"]
    ranked = (counts.join(F.broadcast(totals.filter("goods > 0 AND bads > 0")), "category")
              .withColumn("ahead", ahead).filter("ahead > 0"))
    return _top(ranked, ["category"], [F.desc("ahead"), F.col("word")], k).select(
        "category", "rank", "word", (F.col("bad") / F.col("bads")).alias("negative_share"),
        (F.col("good") / F.col("goods")).alias("positive_share"))
