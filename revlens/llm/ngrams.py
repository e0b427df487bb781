"""Hashed word and character n-grams of whole texts, as numpy bucket numbers."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

BITS = 16  # of a bucket number; word and character n-grams have 2 ** BITS buckets each
BUCKETS = 2 << BITS
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def number_words(data: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The text's words as numbers from 0 by first appearance, and the words by number."""
    seen: dict[bytes, int] = {}
    numbers = [seen.setdefault(word, len(seen)) for word in _WORDS.findall(data)]
    return np.array(numbers, dtype=np.int64), list(seen)


def buckets(data: bytes, numbers: np.ndarray, distinct: list[bytes]) -> np.ndarray:
    """Buckets of all words, pairs of neighbouring words and runs of four bytes.

    Two equal neighbours fall in one bucket whatever the word is, which makes
    a text's repetition visible to a model.
    """
    if len(data) < 4:
        data = data.ljust(4)
    quads = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 4)
    letters = np.ascontiguousarray(quads).view("<u4").ravel() * np.uint32(2654435769)
    hashes = np.fromiter(map(crc32, distinct), np.uint32, len(distinct))[numbers]
    words = np.concatenate([hashes, hashes[:-1] ^ hashes[1:]]) * np.uint32(2246822519)
    shift = np.uint32(32 - BITS)
    return np.concatenate([letters >> shift, (words >> shift) + np.uint32(1 << BITS)])
