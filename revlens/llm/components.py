"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import stored


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes a and b the smaller of their labels, in place and through all nodes."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), null-free numbers.

    ``component`` is the smallest node that can be reached.  Each round links
    every node to the smallest of its neighbours, first for the larger
    neighbours of a node and then for the smaller ones, until all nodes hang
    on their component's smallest.  A node's neighbours are never gathered:
    only their minimum is, which is computed in part before the shuffle.
    """
    def tidy(rows: DataFrame) -> DataFrame:
        return stored(rows.filter("a > b").distinct(), "links")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = state(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = (both.join(low, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = tidy(links.join(low, "a").select(
            F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                             F.struct("a", F.col("low").alias("b"))))))
        before, seen = seen, state(links)
        if seen == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
