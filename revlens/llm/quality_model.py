"""A text quality classifier on learned vectors of hashed n-grams.

Each word, word pair and run of four bytes has a vector.  A document is the
mean of its n-grams' vectors, and a softmax layer turns that into class
probabilities.  Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import map_texts, texts_of
from revlens.llm.ngrams import BUCKETS, buckets, number_words

TRAINING_DOCS = 4_000  # labelled documents in the sample
THRESHOLD = 0.3        # score from which a document counts as good
_DIMENSIONS = 8
_EPOCHS = 12
_RATE = 1.0


def training_sample(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
                    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Labels and n-gram shares of ``size`` labelled documents, drawn by a hash of their id.

    The ids of the sample are few, so they are sent to the documents instead
    of moving any text.
    """
    drawn = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("bigint").alias("doc_id"),
                     F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size))
    chosen = texts_of(docs, id_col, text_col).join(F.broadcast(drawn), "doc_id")

    def work(ids: pa.Array, texts: list[str]) -> dict:
        found = [np.unique(text_buckets(t), return_counts=True) for t in texts]
        return {"doc_id": ids, "at": [b.astype("<u4").tobytes() for b, _ in found],
                "n": [n.astype("<u4").tobytes() for _, n in found]}

    grams = map_texts(chosen, "doc_id", "text", "doc_id long, at binary, n binary", work)
    rows = grams.join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id"), "label", "at")
    table = rows.select("label", "at", "n").toArrow()
    shares = []
    for at, n in zip(table["at"].to_pylist(), table["n"].to_pylist(), strict=True):
        counts = np.frombuffer(n, "<u4").astype(np.float32)
        shares.append((np.frombuffer(at, "<u4"), counts / counts.sum()))
    return table["label"].to_numpy(), shares


def text_buckets(text: str) -> np.ndarray:
    data = text.encode()
    return buckets(data, *number_words(data))


def train(labels: np.ndarray, shares: list[tuple[np.ndarray, np.ndarray]], epochs: int = _EPOCHS,
          rate: float = _RATE, dimensions: int = _DIMENSIONS, seed: int = 7
          ) -> tuple[np.ndarray, float]:
    """Weights of a document's n-gram shares and a constant, whose logistic is P(label 1).

    The softmax of a mean of vectors depends on each n-gram only through its
    vector's product with the layer, so this product is all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    layer = np.zeros((dimensions, 2), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    targets = np.eye(2, dtype=np.float32)[np.asarray(labels, dtype=int)]
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            at, share = shares[i]
            step = rate * (1 - done / steps)
            mean = share @ vectors[at]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum() - targets[i]
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * error
            # A vector's own step isn't shrunk by the text's length as a whole.
            vectors[at] -= step * np.sqrt(share)[:, None] * back
            done += 1
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, from 0 to 1; null texts score as empty ones."""
    weights, constant = model

    def work(ids: pa.Array, texts: list[str]) -> dict:
        means = np.array([weights[text_buckets(t)].mean(dtype=np.float64) for t in texts])
        return {"doc_id": ids, "score": 1 / (1 + np.exp(-np.clip(means + constant, -50, 50)))}

    return map_texts(docs, id_col, text_col, "doc_id long, score double", work)
