"""Removal of word passages that an earlier document has too.

Repeated passages are found level by level: windows of one length that occur
twice are joined with their neighbours to windows of twice that length, and
those that stay alone are given up, until the wanted length is reached or
nothing is left.  The first level runs over the whole corpus on sampled
windows of half the length; only what repeats there is looked into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.batches import pieces
from revlens.llm.ngrams import number_words
from revlens.llm.repeats import covered_places, repeated_spans, with_spans

WINDOW_WORDS = 50
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def word_codes(text: str) -> np.ndarray:
    """A 64-bit hash per word."""
    import xxhash

    numbers, distinct = number_words(text.encode())
    codes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    return codes[numbers]


def windows_by_doubling(codes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each place whether its window of ``length`` codes is also a smaller owner's."""
    found = np.zeros(len(codes), dtype=bool)
    names = np.unique(codes, return_inverse=True)[1]
    places, size = np.arange(len(codes)), 1
    while len(places):
        times = np.bincount(names[places])
        places = places[times[names[places]] > 1]
        if size == length or not len(places):
            break
        step = min(size, length - size)
        alive = np.zeros(len(codes) + step, dtype=bool)
        alive[places] = True
        places = places[alive[places + step]]
        pairs = names[places].astype(np.int64) * (int(names.max()) + 1) + names[places + step]
        names = np.zeros(len(codes), dtype=np.int64)
        names[places] = np.unique(pairs, return_inverse=True)[1]
        size += step
    if len(places):
        first = np.full(int(names.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, names[places], owners[places])
        found[places] = first[names[places]] < owners[places]
    return found


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every text.

    A word goes if a window of ``window`` words over it also starts in a
    document with a smaller id; windows are judged on the texts as given.
    ``kept`` has the other words, parted by one space.  Rows without an id
    keep all words and take none from others; texts under one id are one text.
    """
    spans = repeated_spans(docs, word_codes, lambda codes: codes, window // 2, window,
                           windows_by_doubling, id_col, text_col)
    source = with_spans(docs.select(id_col, text_col), spans, id_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(text_col).to_pylist(),
                                   batch.columns[-1].to_pylist(), strict=True):
                words = _WORDS.findall(text or "")
                if spans:
                    gone = covered_places(len(words), spans)
                    left = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                else:
                    left = words
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return source.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
