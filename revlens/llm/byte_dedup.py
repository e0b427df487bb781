"""Removal of byte strings that an earlier document has too, by suffix sorting.

Suffixes are sorted as deep as the wanted length by bucket-pointer refinement:
they start in buckets of equal q-grams, and each bucket is divided by the
bucket numbers that its suffixes have further on.  Numbers from one round
serve the next, so the depth doubles each time.  Suffixes that end in one
bucket start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.batches import pieces
from revlens.llm.repeats import covered_places, repeated_spans, with_spans

STRING_BYTES = 50
_GRAM = 20  # bytes of the strings under which suffixes of different documents meet
_DEPTH = 8  # of the first buckets
# A fixed random code for each byte.
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _CODES[data]


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """Bucket numbers of all suffixes of a byte array, in the order of their first bytes.

    Suffixes share a number if they start with the same ``depth`` bytes; past
    the end there are zeros.
    """
    padded = np.concatenate([data, np.zeros(_DEPTH - 1, dtype=np.uint8)])
    grams = np.lib.stride_tricks.sliding_window_view(padded, _DEPTH)
    buckets = np.unique(np.ascontiguousarray(grams).view(">u8").ravel().astype(np.uint64),
                        return_inverse=True)[1] + 1
    size = _DEPTH
    while size < depth:
        # Only suffixes that still share their bucket need the later bucket's number.
        step = min(size, depth - size)
        later = np.concatenate([buckets[step:], np.zeros(step, dtype=buckets.dtype)])
        shared = np.bincount(buckets)[buckets] > 1
        width = int(buckets.max()) + 1
        order = buckets * width
        order[shared] += later[shared]
        buckets = np.unique(order, return_inverse=True)[1] + 1
        size += step
    return buckets


def windows_by_suffix_buckets(data: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each place whether its string of ``length`` bytes is also a smaller owner's."""
    buckets = suffix_buckets(data, length)
    first = np.full(int(buckets.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, buckets, owners)
    return first[buckets] < owners


def _found_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    spans = repeated_spans(docs, text_bytes, byte_codes, _GRAM, length, windows_by_suffix_buckets,
                           id_col, text_col)
    return with_spans(docs, spans, id_col)


def remove_repeated_bytes(docs: DataFrame, length: int = STRING_BYTES, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every text as UTF-8 bytes.

    A byte goes if a string of ``length`` bytes over it also starts in a
    document with a smaller id; strings are judged on the texts as given.
    ``n_spans`` counts the removed runs, ``kept`` joins the bytes between
    them.  Rows without an id keep all bytes and take none from others; texts
    under one id are one text.
    """
    source = _found_spans(docs.select(id_col, text_col), length, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            rows = [_cut(text or "", spans) for text, spans in zip(
                batch.column(text_col).to_pylist(), batch.columns[-1].to_pylist(),
                strict=True)]
            sizes, removed, runs, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col).cast(pa.int64())]
                + [pa.array(x, pa.int64()) for x in (sizes, removed, runs)]
                + [pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return source.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cut(text: str, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    data = text.encode()
    if not spans:
        return len(data), 0, 0, data
    gone = covered_places(len(data), spans)
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return len(data), len(data) - len(kept), runs, kept


def drop_repeated_bytes(docs: DataFrame, length: int = STRING_BYTES, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated strings cut out of the text column.

    Bytes of a character that is cut in two are dropped; null texts stay null.
    """
    source = _found_spans(docs, length, id_col, text_col)
    names = docs.columns
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            texts = [text if not spans else _cut(text, spans)[3].decode(errors="ignore")
                     for text, spans in zip(batch.column(text_col).to_pylist(),
                                            batch.columns[-1].to_pylist(), strict=True)]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(cut, docs.schema)
