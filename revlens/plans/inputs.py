"""Table loading shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.cleaning import KEY_COLUMNS, clean_reviews
from revlens.session import use_utc
from revlens.sources.tables import drop_row_identity, read_reviews, table_path


def raw_reviews(spark: SparkSession, tables_dir: str, row_identity: bool = False) -> DataFrame:
    """The raw review table."""
    use_utc(spark)
    return read_reviews(spark, table_path(tables_dir, "reviews"), row_identity=row_identity)


def clean_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
               row_identity: bool = False,
               prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean reviews computed from the raw table (lazily; nothing is written).

    With ``columns`` only those are kept.  Such narrow rows, which should not
    include the text, are joined to the activity counts themselves.  What is wanted
    of the text can be computed before, by ``prepare`` on the raw rows.  Whole rows
    are joined through their scan identity, which stays in the result only when
    ``row_identity`` is set.
    """
    if columns is not None:
        needed = [*KEY_COLUMNS, "rating", *columns]
        raw = raw_reviews(spark, tables_dir)
        raw = prepare(raw) if prepare else raw
        return clean_reviews(raw.select(*dict.fromkeys(needed))).select(*columns)
    clean = clean_reviews(raw_reviews(spark, tables_dir, row_identity=True))
    return clean if row_identity else drop_row_identity(clean)


def numbered_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole clean reviews with their scan identity and copy number, to be sampled without a shuffle."""
    return clean_reviews(raw_reviews(spark, tables_dir, row_identity=True), number_copies=True)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
