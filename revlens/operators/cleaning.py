"""The cleaning job: defaults, key checks, typed rating, established users and products.

Activity counts are grouped aggregates joined back to the rows.  Grouping
uses map-side partial aggregation, so a product holding a tenth of all rows
costs one partial count per input split rather than a hot task; the joins
are left to adaptive execution, which broadcasts a count table when its
measured size is small and otherwise splits skewed partitions.

When the rows carry their scan identity (file and row position), the
counts are attached through a narrow key table: only (identity, user,
product) goes through the two joins keyed by user and by product, and the
full rows, text included, are joined once on the identity, a unique and
therefore evenly spread key.  Without it the full rows would be shuffled
twice, each time by a skewed key, whenever the count tables are too large
to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.schema import CLEAN_COLUMNS
from revlens.sources.tables import COPY_NUMBER, ROW_IDENTITY

# Values that replace nulls (and NaN ratings) before anything else.
CLEAN_DEFAULTS = {
    "rating": 3.0,
    "title": "Unknown",
    "text": "",
    "helpful_vote": 0,
    "verified_purchase": False,
}

KEY_COLUMNS = ("user_id", "parent_asin")
MIN_USER_REVIEWS = 5
MIN_PRODUCT_REVIEWS = 5


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls with defaults; a NaN rating counts as null."""
    wanted = defaults or CLEAN_DEFAULTS
    return df.fillna({k: v for k, v in wanted.items() if k in df.columns})


def drop_missing_keys(df: DataFrame, keys: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """Drop rows with a null user or product; empty strings are kept."""
    return df.dropna(subset=list(keys))


def cast_rating(df: DataFrame) -> DataFrame:
    """Store the rating as float, without a range check.

    A rating that cannot be read as a number (possible when ratings arrive
    as text) drops its row rather than failing the job.
    """
    typed = F.col("rating").try_cast("float")
    return (df.filter(F.col("rating").isNull() | typed.isNotNull())
            .withColumn("rating", typed))


def _ordered(df: DataFrame) -> DataFrame:
    lead = [c for c in CLEAN_COLUMNS if c in df.columns]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def with_activity_counts(df: DataFrame, min_user: int = 0, min_product: int = 0,
                         number_copies: bool = False) -> DataFrame:
    """Add rows-per-user and rows-per-product; optionally keep only active keys.

    Counts include repeated rows.  Filtering the count tables before the
    join keeps exactly the rows a filter after the join would keep, and
    makes the tables that are joined smaller.

    ``number_copies`` adds ``copy_number`` to rows with scan identity, for seeded
    samples; it is found on the narrow table, too.
    """
    identity = [c for c in ROW_IDENTITY if c in df.columns]
    narrow = len(identity) == len(ROW_IDENTITY)
    if number_copies and not narrow:
        raise ValueError("copies are numbered by their scan identity, which is missing")
    review = ["review_id"] if number_copies else []
    keyed = df.select(*identity, "user_id", "parent_asin", *review) if narrow else df
    users = keyed.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_review_count"))
    products = keyed.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("product_review_count"))
    if min_user > 0:
        users = users.filter(F.col("user_review_count") >= min_user)
    if min_product > 0:
        products = products.filter(F.col("product_review_count") >= min_product)
    # Null-safe conditions make Spark deal out the count tables again, and only a join
    # with an exchange on both sides can be split where one key has very many rows.
    users = users.withColumnRenamed("user_id", "_user")
    products = products.withColumnRenamed("parent_asin", "_product")
    counted = (keyed.join(users, F.col("user_id").eqNullSafe(F.col("_user")))
               .join(products, F.col("parent_asin").eqNullSafe(F.col("_product")))
               .drop("_user", "_product"))
    if not narrow:
        return _ordered(counted)
    if number_copies:
        copies = Window.partitionBy("review_id").orderBy(*identity)
        counted = counted.withColumn(COPY_NUMBER, F.row_number().over(copies)).drop("review_id")
    return _ordered(df.join(counted.drop("user_id", "parent_asin"), identity))


def filter_cold_start(df: DataFrame, min_user: int = MIN_USER_REVIEWS,
                      min_product: int = MIN_PRODUCT_REVIEWS, number_copies: bool = False) -> DataFrame:
    """Keep rows whose user and product both have enough rows, counted once.

    The counts are not recomputed after filtering, so a kept user can end
    with fewer than ``min_user`` kept rows.
    """
    return with_activity_counts(df, min_user, min_product, number_copies)


def clean_reviews(raw: DataFrame, min_user: int = MIN_USER_REVIEWS,
                  min_product: int = MIN_PRODUCT_REVIEWS, number_copies: bool = False) -> DataFrame:
    """The clean review table.  Repeated rows stay and count; extra columns pass through."""
    return (raw.transform(fill_defaults)
            .transform(drop_missing_keys)
            .transform(cast_rating)
            .transform(lambda df: filter_cold_start(df, min_user, min_product, number_copies)))


def drop_duplicate_reviews(df: DataFrame) -> DataFrame:
    """One row per distinct row: repeated deliveries of a review collapse.

    All columns take part, so two reviews of one product by one user stay.
    Duplicates are removed map-side first, so a heavily repeated row never
    reaches one task in full.
    """
    return df.dropDuplicates()
