"""Seeded sampling and splitting that do not depend on partitioning.

Each row gets a uniform number from a hash of the seed, the row's key columns
(by default ``review_id``) and its number among the rows with that key, which
are copies of each other.  Each copy is drawn on its own, and the same seed and
rows give the same sample wherever the table lies and however it is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.tables import COPY_NUMBER, ROW_IDENTITY

KEY = ("review_id",)
_TWO_POW_53 = float(2 ** 53)


def uniform_of(seed: int, identity: list[str], order: list[str] | None = None,
               copy: Column | None = None) -> Column:
    """A number in [0, 1) fixed by the seed, the key columns and the copy's number."""
    if copy is None:
        copy = F.row_number().over(Window.partitionBy(*identity).orderBy(*order or identity))
    hashed = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in identity], copy)
    return F.shiftrightunsigned(hashed, 11).cast("double") / _TWO_POW_53


def _uniform(df: DataFrame, seed: int, identity) -> Column:
    # Copies are equal but for where they were read, which only fixes their order.
    order = [c for c in ROW_IDENTITY if c in df.columns]
    keys = _identity(df, identity)
    # Rows that were numbered before need not be brought together, with all their columns, to be drawn.
    numbered = keys == list(KEY) and COPY_NUMBER in df.columns
    return uniform_of(seed, keys, order, F.col(COPY_NUMBER) if numbered else None)


def _identity(df: DataFrame, identity) -> list[str]:
    cols = list(identity or KEY)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are missing; name the columns that tell rows apart")
    return cols


def sample_fraction(df: DataFrame, fraction: float = 0.12, seed: int = 42,
                    identity=None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return (df.withColumn("_draw", _uniform(df, seed, identity))
            .filter(F.col("_draw") < fraction).drop("_draw"))


def sample_rows(df: DataFrame, n: int = 1000, seed: int = 42, identity=None) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly without replacement."""
    if n < 1:
        raise ValueError("n must be at least 1")
    cols = _identity(df, identity)
    return (df.withColumn("_draw", _uniform(df, seed, identity))
            .orderBy("_draw", *cols).limit(n).drop("_draw"))


def with_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, names=("train", "test"),
               identity=None, column: str = "split") -> DataFrame:
    """Label each row with one split, chosen with the given weights."""
    if len(weights) != len(names) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("need one non-negative weight per split name")
    u = F.col("_draw")
    total = float(sum(weights))
    label = None
    edge = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        edge += weight / total
        label = (F.when(u < edge, name) if label is None else label.when(u < edge, name))
    label = F.lit(names[-1]) if label is None else label.otherwise(names[-1])
    return df.withColumn("_draw", _uniform(df, seed, identity)).withColumn(column, label).drop("_draw")


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42,
                     identity=None) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets covering every row."""
    labelled = with_split(df, (train, 1.0 - train), seed, identity=identity, column="_split")
    return (labelled.filter(F.col("_split") == "train").drop("_split"),
            labelled.filter(F.col("_split") == "test").drop("_split"))
