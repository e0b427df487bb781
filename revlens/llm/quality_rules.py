"""Rules that keep the documents which read like trusted text.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus.  A document's score is the mean of
log(trusted share / corpus share) over its n-grams, so its length doesn't
matter, and every document below a fixed threshold goes.  A base check on
length and repetition comes first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import free_worker, map_texts, pieces, texts_of
from revlens.llm.ngrams import BUCKETS, buckets, number_words

# Ordinary text scores near 0 whatever its language; symbol-laden, shouting or
# list-like text is much rarer in trusted documents and scores below -1.
THRESHOLD = -0.25
# Trusted documents that the target side is counted from.  Their ids are sent to the texts,
# which stay where they are; the corpus side counts every document.
MAX_TRUSTED = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]")


def count_ngrams(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", max_trusted: int = MAX_TRUSTED) -> tuple[np.ndarray, np.ndarray]:
    """n-gram counts per bucket over all documents and over those whose id is in ``trusted``.

    Of more than ``max_trusted`` trusted ids a fixed random choice counts.  Each
    task sums its own documents first; only its non-empty buckets move.
    """
    ids = trusted.select(F.col(id_col).cast("bigint").alias("doc_id")).distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = texts_of(docs, id_col, text_col).join(
        F.broadcast(chosen.withColumn("trusted", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        sums = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in pieces(batches, "text"):
            found: tuple[list, list] = ([], [])
            for text, good in zip(batch.column("text").to_pylist(),
                                  batch.column("trusted").to_pylist(), strict=True):
                data = text.encode()
                found[bool(good)].append(buckets(data, *number_words(data)))
            for good, some in enumerate(found):
                if some:
                    sums[:good + 1] += np.bincount(np.concatenate(some), minlength=BUCKETS)
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0, some]),
                                          pa.array(sums[1, some])], ["bucket", "n", "n_trusted"])

    found = (marked.select("text", "trusted")
             .mapInArrow(count, "bucket long, n long, n_trusted long")
             .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
             .toArrow())
    sums = np.zeros((2, BUCKETS), dtype=np.int64)
    sums[:, found["bucket"].to_numpy()] = found["n"].to_numpy(), found["n_trusted"].to_numpy()
    return sums[0], sums[1]


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """log(trusted share / corpus share) per bucket; zeros if nothing is trusted.

    One is added to every count.  That weighs little once the trusted texts have more
    n-grams than there are buckets, from some hundred documents on; with fewer, ratios
    lean towards the plain quotient of counts and good texts can fail.
    """
    if not trusted.any():
        return np.zeros(len(corpus))
    return (np.log((trusted + 1) / (trusted.sum() + len(trusted)))
            - np.log((corpus + 1) / (corpus.sum() + len(corpus))))


def measure(text: str, ratios: np.ndarray, threshold: float = THRESHOLD) -> tuple:
    """The fields of ``judge`` for one text."""
    data = text.encode()
    numbers, distinct = number_words(data)
    n_words = len(numbers)
    repeated = repeated_words(numbers)
    seen: set[str] = set()
    n_dup_lines = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
        elif _WORD.search(line):
            seen.add(line)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n_words
    score = float(ratios[buckets(data, numbers, distinct)].mean())
    return (n_words, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            n_dup_lines, repeated, failed, score, not failed and score >= threshold)


def repeated_words(numbers: np.ndarray) -> int:
    """Words in three-word windows that the text has twice or more."""
    if len(numbers) < 4:
        return 0
    width = int(numbers.max()) + 1
    pairs = np.unique(numbers[:-1] * width + numbers[1:], return_inverse=True)[1]
    _, kind, times = np.unique(pairs[:-1] * width + numbers[2:], return_inverse=True,
                               return_counts=True)
    again = times[kind] > 1
    covered = np.zeros(len(numbers), dtype=bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, score double, kept boolean")


def judge(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every document; a null or empty text has no words and fails."""
    names = [field.split()[0] for field in _FIELDS.split(", ")]

    def work(ids: pa.Array, texts: list[str]) -> dict:
        rows = zip(*(measure(t, ratios, threshold) for t in texts), strict=True)
        return {"doc_id": ids} | dict(zip(names, rows, strict=True))

    return map_texts(docs, id_col, text_col, "doc_id long, " + _FIELDS, work)


def keep_good(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD,
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            yield batch.filter(pa.array([measure(t or "", ratios, threshold)[-1] for t in texts],
                                        pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
