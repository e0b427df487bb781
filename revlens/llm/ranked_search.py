"""Ranked lexical search of a batch of queries over whole texts.

A document's terms are hashed to the columns of a small sketch that keeps the
largest impact in each.  One look at a query's columns then bounds the
document's score from above.  Documents are scored exactly from the highest
bound down, and the rest are left alone once no bound reaches the query's
k-th best score.  The sketches of a few thousand documents and all queries of a
batch are compared by one matrix product, and each task returns no more than k
documents a query.

A score sums ``weight * impact`` over the query's terms, a BM25-like formula in whole numbers.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import pieces, texts_of

TOP_K = 10
COLUMNS = 1 << 16     # of a sketch; a task keeps those that its queries look at
BATCH_QUERIES = 500  # scored together; more take further passes over the documents
_BLOCK_DOCS = 500  # whose sketches are held at a time, about 60 MB at most
# In UTF-8 every byte of a non-ASCII character is 0x80 or above.
_TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters; only A-Z are lower-cased."""
    return _TERMS.findall((text or "").encode().lower())


@dataclass
class Batch:
    """Queries of one pass: their terms by number, and the weight of each."""

    items: list
    terms: list[list[bytes]]
    weights: dict[bytes, int] = field(default_factory=dict)
    n_docs: int = 0
    n_terms: int = 0

    def length_part(self, size: int) -> int:
        """What a document's length adds below the line: 10 + 90 times its share of the mean length."""
        return 10 + 90 * size * self.n_docs // self.n_terms


def impact(times, length_part):
    """What a term adds to a score for each unit of its weight, for numbers or arrays."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_part)


def _statistics(docs: DataFrame, batch: Batch) -> None:
    """Fill in the corpus counts: documents with terms, all terms, and documents per query term."""
    wanted = {term: i for i, term in enumerate(sorted({t for some in batch.terms for t in some}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, n_terms = np.zeros(len(wanted) + 2, np.int64), 0, 0
        for part in pieces(batches, "text"):
            for text in part.column("text").to_pylist():
                words = terms(text)
                n_docs += bool(words)
                n_terms += len(words)
                found[[wanted[word] for word in wanted.keys() & set(words)]] += 1
        found[-2:] = n_docs, n_terms
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(wanted) + 2, np.int64)
    counts[sums["term"].to_numpy()] = sums["n"].to_numpy()
    batch.n_docs, batch.n_terms = map(int, counts[-2:])
    batch.weights = {term: math.floor(1000 * math.log((2 * batch.n_docs + 2) / (2 * int(counts[i]) + 1)))
                     for term, i in wanted.items()}


class _Ranking:
    """The best documents of every query of a batch, as far as a task has seen."""

    def __init__(self, batch: Batch, k: int):
        self.batch, self.k = batch, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in batch.items]  # (score, -doc_id) heaps
        used = sorted({crc32(term) % COLUMNS for term in batch.weights})
        self.place = np.full(COLUMNS, -1)
        self.place[used] = np.arange(len(used))
        self.columns = np.zeros((len(used), len(batch.items)))
        for query, some in enumerate(batch.terms):
            for term in some:
                self.columns[self.place[crc32(term) % COLUMNS], query] += batch.weights[term]

    def sketches(self, counts: list[Counter], length_parts: np.ndarray) -> np.ndarray:
        """Largest impact per document and column."""
        docs = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        hashes = np.fromiter(chain.from_iterable(map(crc32, c) for c in counts), np.int64, len(docs))
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, len(docs))
        columns = self.place[hashes % COLUMNS]
        looked_at = columns >= 0
        docs = docs[looked_at]
        out = np.zeros((len(counts), len(self.columns)))
        np.maximum.at(out, (docs, columns[looked_at]), impact(times[looked_at], length_parts[docs]))
        return out

    def add(self, ids: list[int], texts: list[str]) -> None:
        found = [(i, Counter(words), len(words)) for i, text in zip(ids, texts, strict=True)
                 if i is not None and (words := terms(text))]
        if not found:
            return
        counts = [c for _, c, _ in found]
        parts = np.array([self.batch.length_part(n) for _, _, n in found], np.int64)
        # All products and sums are below 2 ** 53, so floating point keeps them exact.
        bounds = self.sketches(counts, parts) @ self.columns
        for query, best in enumerate(self.best):
            column = bounds[:, query]
            least = best[0][0] if len(best) == self.k else 1
            able = np.flatnonzero(column >= least)
            weights = [(term, self.batch.weights[term]) for term in self.batch.terms[query]]
            for at in able[np.argsort(-column[able], kind="stable")].tolist():
                if len(best) == self.k and column[at] < best[0][0]:
                    break
                has, part = counts[at], int(parts[at])
                score = sum(w * impact(has[t], part) for t, w in weights if t in has)
                if score > 0:
                    entry = score, -found[at][0]
                    if len(best) < self.k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)


def _rank(docs: DataFrame, batch: Batch, k: int) -> DataFrame:
    """(query, doc_id, score): up to k documents a query from every task."""
    shared = docs.sparkSession.sparkContext.broadcast(batch)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(shared.value, k)
        for part in pieces(batches, "text"):
            for start in range(0, part.num_rows, _BLOCK_DOCS):
                block = part.slice(start, _BLOCK_DOCS)
                ranking.add(block.column("doc_id").to_pylist(), block.column("text").to_pylist())
        rows = [(query, -doc, value) for query, best in enumerate(ranking.best) for value, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64())
                                          for i in range(3)], ["query", "doc_id", "score"])

    return docs.mapInArrow(score, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = TOP_K, batch_queries: int = BATCH_QUERIES,
           id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each query.

    Only scores above 0 count; equal ones rank by ascending doc_id.  Query rows
    that share an id are one query with the terms of all of them.  Null and empty
    texts have no terms: such a query finds nothing, and such a document is not
    found.  Documents without an id count in the corpus but are not ranked.
    Queries are taken ``batch_queries`` or so at a time, each batch over all documents.
    """
    documents = texts_of(docs, id_col, text_col)
    items = queries.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    n_batches = max(1, -(-items.count() // batch_queries))
    results = []
    for number in range(n_batches):
        asked: dict = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_batches)) == number).collect():
            asked.setdefault(row["item_id"], set()).update(terms(row["text"]))
        batch = Batch(list(asked), [sorted(some) for some in asked.values()])
        _statistics(documents, batch)
        names = docs.sparkSession.createDataFrame(
            list(enumerate(batch.items)), f"query long, item_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        results.append(_rank(documents, batch, k).withColumn("rank", F.row_number().over(order))
                       .filter(F.col("rank") <= k).join(names, "query")
                       .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)
