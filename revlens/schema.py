"""Column sets and types of the review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw review table as delivered: one row per review line.
RAW_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("ts_epoch", T.LongType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
])

RAW_COLUMNS = [f.name for f in RAW_REVIEW_SCHEMA.fields]

# The clean table adds two activity counts and stores the rating as float.
CLEAN_COLUMNS = RAW_COLUMNS + ["user_review_count", "product_review_count"]

# Keys of one JSON review line and the type each must hold.  The line's
# ``timestamp`` key becomes the ``ts_epoch`` column.
FEED_FIELDS = [
    ("rating", "double"),
    ("title", "string"),
    ("text", "string"),
    ("images", "array<string>"),
    ("asin", "string"),
    ("parent_asin", "string"),
    ("user_id", "string"),
    ("timestamp", "bigint"),
    ("helpful_vote", "bigint"),
    ("verified_purchase", "boolean"),
]

_SPARK_TYPES = {
    "double": T.DoubleType(),
    "string": T.StringType(),
    "array<string>": T.ArrayType(T.StringType()),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}

FEED_JSON_SCHEMA = T.StructType([
    T.StructField(name, _SPARK_TYPES[kind]) for name, kind in FEED_FIELDS
])

# Columns of a loaded feed line, in table order.
FEED_RECORD_COLUMNS = ["category", "user_id", "parent_asin", "asin", "rating", "title",
                       "text", "images", "ts_epoch", "helpful_vote", "verified_purchase"]
