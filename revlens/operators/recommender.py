"""Explicit-feedback matrix factorisation: fit, predict, recommend, decode.

Users and products are integer indices from ``features.id_index``; the
index tables travel with the model so that any number of users can be
encoded and products decoded by joins, never by driver-side lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.best_products import best_products

RANK = 10
REG_PARAM = 0.1
MAX_ITER = 10
SEED = 42
TOP_K = 10
BLOCKS = 10
# A block keeps about 8 bytes a rating, and a few times that while it is built.
RATINGS_PER_BLOCK = 16_000_000


def fit_als(triples: DataFrame, rank: int = RANK, reg: float = REG_PARAM,
            max_iter: int = MAX_ITER, seed: int = SEED, blocks: int = BLOCKS) -> ALSModel:
    """Fit unconstrained explicit ALS on (user_idx, product_idx, rating).

    Users and products are dealt to ``blocks`` blocks each.  Every iteration sends a
    user's or product's factors to each block that has a rating of it, so fewer blocks
    shuffle less and leave fewer tasks.  The random start depends on their number.
    """
    als = ALS(userCol="user_idx", itemCol="product_idx", ratingCol="rating", rank=rank,
              regParam=reg, maxIter=max_iter, seed=seed, implicitPrefs=False, nonnegative=False,
              coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(triples)


def fewest_blocks(ratings: int) -> int:
    """The fewest blocks, two at least, that hold so many ratings in tasks of bounded size."""
    return max(2, -(-ratings // RATINGS_PER_BLOCK))


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predicted rating per pair; pairs with an untrained user or product are dropped."""
    return model.transform(pairs)


class RatingModel:
    """An ALS model with the user and product index tables it was trained with."""

    def __init__(self, als: ALSModel, user_index: DataFrame, product_index: DataFrame):
        self.als = als
        self.user_index = user_index
        self.product_index = product_index

    def save(self, path: str) -> str:
        self.als.write().overwrite().save(f"{path}/als")
        self.user_index.write.mode("overwrite").parquet(f"{path}/user_index")
        self.product_index.write.mode("overwrite").parquet(f"{path}/product_index")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/user_index"),
                   spark.read.parquet(f"{path}/product_index"))

    def encode_users(self, users: DataFrame) -> DataFrame:
        """Add ``user_idx`` to rows with ``user_id``; unknown users are dropped."""
        idx = self.user_index.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
        return users.join(idx, "user_id")

    def score(self, rows: DataFrame) -> DataFrame:
        """Predict a rating for rows with ``user_id`` and ``parent_asin``; unknown pairs drop."""
        products = self.product_index.select(F.col("id").alias("parent_asin"),
                                             F.col("idx").alias("product_idx"))
        return predict_ratings(self.als, self.encode_users(rows).join(products, "parent_asin"))

    def recommend(self, users: DataFrame | None = None, k: int = TOP_K) -> DataFrame:
        """Top k products per user: (user_id, rank, parent_asin, score), score to 2 places.

        Users absent from training get no rows.  Ranks follow the
        unrounded score, ties broken by product code.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        known = self.user_factors()
        if users is not None:
            known = known.join(users.select("user_id").distinct(), "user_id", "left_semi")
        return best_products(known, self.product_factors(), k).withColumn("score", F.bround("score", 2))

    def user_factors(self) -> DataFrame:
        """(user_id, factors) of every trained user."""
        return self._named(self.als.userFactors, self.user_index, "user_id")

    def product_factors(self) -> DataFrame:
        """(parent_asin, factors) of every trained product."""
        return self._named(self.als.itemFactors, self.product_index, "parent_asin")

    @staticmethod
    def _named(factors: DataFrame, index: DataFrame, name: str) -> DataFrame:
        ids = index.select(F.col("id").alias(name), "idx")
        return factors.join(ids, factors["id"] == ids["idx"]).select(name, F.col("features").alias("factors"))

    def recommend_unknown(self, ratings: DataFrame, k: int = TOP_K, reg: float = REG_PARAM) -> DataFrame:
        """Top k products of users whom the model doesn't know: (user_id, rank, parent_asin, score).

        ``ratings`` has user_id, parent_asin and rating.  A user's factors are those
        that the training would give for these ratings with the products' factors
        as they are.  Users without a rating of a known product get no rows.
        """
        strangers = ratings.join(self.user_factors().select("user_id"), "user_id", "left_anti")
        return best_products(fold_in(strangers, self.product_factors(), self.als.rank, reg),
                             self.product_factors(), k).withColumn("score", F.bround("score", 2))


def fold_in(ratings: DataFrame, products: DataFrame, rank: int, reg: float = REG_PARAM) -> DataFrame:
    """(user_id, factors) that fit the users' ratings best, given the products' factors.

    With n ratings r of products p, factors x minimise the sum of (r - x.p)^2 plus
    reg n |x|^2.  The sums that this needs are added up per user by Spark, in part
    before the shuffle, so a user may have any number of ratings.
    """
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    p = [F.col("factors")[i].cast("double") for i in range(rank)]
    sums = (ratings.join(products, "parent_asin").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(p[i] * p[j]) for i, j in pairs]).alias("squares"),
        F.array(*[F.sum(p[i] * F.col("rating").cast("double")) for i in range(rank)]).alias("rated")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.array(pairs).T
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = np.zeros((batch.num_rows, rank, rank))
            squares[:, rows, columns] = np.array(batch.column("squares").flatten()).reshape(-1, len(pairs))
            squares[:, columns, rows] = squares[:, rows, columns]
            squares += reg * batch.column("n").to_numpy()[:, None, None] * np.eye(rank)
            rated = np.array(batch.column("rated").flatten()).reshape(-1, rank, 1)
            found = np.linalg.solve(squares, rated)[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(found.tolist())],
                                             ["user_id", "factors"])

    return sums.mapInArrow(solve, "user_id string, factors array<double>")
