"""Parquet review tables: read with pruning, write with an explicit layout."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Names of the row-identity columns (file and row position of the scan).
ROW_FILE = "row_file"
ROW_INDEX = "row_index"
ROW_IDENTITY = (ROW_FILE, ROW_INDEX)
# A row's number among the rows with its review_id, in the order of their identity.
COPY_NUMBER = "copy_number"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_reviews(spark: SparkSession, path: str, columns: list[str] | None = None,
                 row_identity: bool = False) -> DataFrame:
    """Scan a Parquet file or folder of reviews.

    ``columns`` keeps only the requested columns that exist, so pruning
    reaches the scan.  ``row_identity`` adds the source file and the row's
    position in it: a stable identity for each physical row, which seeded
    sampling uses so that exact copies are still drawn independently and the
    draw does not depend on how Spark splits the input.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    if row_identity:
        df = df.select("*", F.col("_metadata.file_path").alias(ROW_FILE),
                       F.col("_metadata.row_index").alias(ROW_INDEX))
    return df


def drop_row_identity(df: DataFrame) -> DataFrame:
    return df.drop(*ROW_IDENTITY)


def write_table(df: DataFrame, path: str) -> None:
    """Replace whatever table lies at ``path`` by the rows of ``df``, as Parquet."""
    df.write.mode("overwrite").parquet(path)


def log_schema(df: DataFrame, name: str) -> None:
    """Log a table's schema, as the profiling step reports it."""
    log.info("schema of %s:\n%s", name, df.schema.treeString())
