"""Exact best products for every user by factor product, without scoring every pair.

A score x.p is at most |x||p|.  Products are taken from the longest factors
down, a chunk at a time, and a user is done as soon as the next product's
length can't reach the user's k-th best score.  Product factors are sent to the
tasks in blocks of bounded size; with one block, every user is handled in one
pass, and with more, only users that are not done go on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ordering import number_within
from revlens.session import stored

BLOCK_PRODUCTS = 500_000  # about 60 MB with ten factors
_CHUNK = 2048  # products scored at a time
_USERS = 512   # users scored together
_ROUNDING = 1 + 1e-9  # a bound may fall below its score by rounding
_STATE = "user_id string, factors array<double>, scores array<double>, products array<string>"


def _best(scores: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest entries of every row, highest first, ties by code; rows have k columns at least."""
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
    rows, columns = np.nonzero(scores >= least)
    found, names = scores[rows, columns], codes[rows, columns]
    order = np.lexsort((names, -found, rows))
    starts = np.searchsorted(rows, np.arange(len(scores)))
    take = order[starts[:, None] + np.arange(k)]
    return found[take], names[take]


def _improve(x: np.ndarray, scores: np.ndarray, codes: np.ndarray, factors: np.ndarray,
             lengths: np.ndarray, names: np.ndarray) -> None:
    """Update the users' best scores and codes in place with products sorted by falling length."""
    k, reach = scores.shape[1], np.linalg.norm(x, axis=1) * _ROUNDING
    for start in range(0, len(names), _CHUNK):
        open_ = np.flatnonzero(reach * lengths[start] >= scores[:, -1])
        if not len(open_):
            return
        chunk = slice(start, start + _CHUNK)
        more = x[open_] @ factors[chunk].T
        both = np.concatenate([scores[open_], more], axis=1)
        which = np.concatenate([codes[open_], np.broadcast_to(names[chunk], more.shape)], axis=1)
        scores[open_], codes[open_] = _best(both, which, k)


def best_products(users: DataFrame, products: DataFrame, k: int,
                  block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(user_id, rank, parent_asin, score): each user's k best products, ties by product code.

    ``users`` has user_id and factors, ``products`` parent_asin and factors,
    both unique.  With fewer than k products all of them are listed.
    """
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, f: total + f * f))
    sized = products.select("parent_asin", F.col("factors").cast("array<double>").alias("factors")).withColumn(
        "length", length)
    placed = stored(number_within(sized, [], [F.desc("length"), F.col("parent_asin")], "place"), "factors")
    state = users.select("user_id", F.col("factors").cast("array<double>").alias("factors"),
                         F.array().cast("array<double>").alias("scores"),
                         F.array().cast("array<string>").alias("products"))
    n = placed.count()
    for first in range(1, n + 1, block_products):
        block = placed.filter(F.col("place").between(first, first + block_products - 1)).orderBy("place").toArrow()
        shared = users.sparkSession.sparkContext.broadcast((
            np.array(block["factors"].combine_chunks().flatten()).reshape(len(block), -1),
            block["length"].to_numpy(), np.array([code.encode() for code in block["parent_asin"].to_pylist()])))
        state = state.mapInArrow(_scorer(shared, k), _STATE)
        if first + block_products <= n:
            state = stored(state, "best-so-far")
    best = F.posexplode(F.arrays_zip("products", "scores")).alias("place", "best")
    return state.select("user_id", best).select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("best.products").alias("parent_asin"),
        F.col("best.scores").alias("score"))


def _scorer(shared, k: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, lengths, names = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _USERS):
                part = batch.slice(start, _USERS)
                x = np.array(part.column("factors").flatten()).reshape(part.num_rows, -1)
                scores = np.full((part.num_rows, k), -np.inf)
                known = [[code.encode() for code in row] for row in part.column("products").to_pylist()]
                width = max([names.dtype.itemsize, *(len(code) for row in known for code in row)])
                codes = np.zeros((part.num_rows, k), dtype=f"S{width}")
                for row, (some, values) in enumerate(zip(known, part.column("scores").to_pylist(), strict=True)):
                    codes[row, :len(some)], scores[row, :len(some)] = some, values
                _improve(x, scores, codes, factors, lengths, names)
                real = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays([
                    part.column("user_id"), part.column("factors"),
                    pa.array([row[ok].tolist() for row, ok in zip(scores, real, strict=True)], pa.list_(pa.float64())),
                    pa.array([[code.decode() for code in row[ok].tolist()] for row, ok in
                              zip(codes, real, strict=True)], pa.list_(pa.string()))],
                    ["user_id", "factors", "scores", "products"])

    return score
