"""Near-duplicate texts by 64-bit SimHash and a trie self-join.

Texts are alike when their fingerprints differ in few bits.  Two such
fingerprints agree in at least one of ``max_bits + 1`` bands of bits, so
fingerprints are dealt out by band value, and each bucket is joined with
itself along a binary trie: pairs of nodes go down together, count the bits
in which they differ, and are given up when these exceed ``max_bits``.
A bucket passes on how it is connected, not its pairs, so a large group of
copies stays as small as its members.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import map_texts, whole_groups
from revlens.llm.components import component_labels, merge_labels
from revlens.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LARGE_BUCKET = 20_000  # fingerprints; larger buckets are divided by a second band
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_LEAF = 64          # node pairs with at most so many code pairs are compared directly
_AT_ONCE = 1 << 20  # node or code pairs held in memory together


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; 0 without words."""
    import xxhash

    words = _WORDS.findall(text.encode().lower())
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    digest = functools.partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, shingles), dtype="<u8", count=len(words) - k + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(),
                          "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, code) with the fingerprint of every whole text as a signed 64-bit number."""
    def work(ids: pa.Array, texts: list[str]) -> dict:
        codes = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"doc_id": ids, "code": codes.view(np.int64)}

    return map_texts(docs, id_col, text_col, "doc_id long, code long", work)


def close_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct codes that differ in at most ``max_bits`` bits.

    A trie node is a range of codes.  The stack holds arrays of node pairs of
    one depth: range of the first, range of the second, differing bits so far.
    """
    n = len(codes)
    stack = [(63, np.array([[0, n, 0, n, 0]]))]
    while stack:
        bit, nodes = stack.pop()
        sizes = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        small = sizes <= _LEAF if bit >= 0 else np.ones(len(nodes), bool)
        yield from _compare(codes, nodes[small], sizes[small], max_bits)
        nodes = nodes[~small]
        if len(nodes) > _AT_ONCE:
            stack += [(bit, half) for half in np.array_split(nodes, 2)]
        elif len(nodes):
            ones = np.concatenate([[0], np.cumsum(codes >> np.uint64(bit) & np.uint64(1))]
                                  ).astype(np.int64)
            a, a_end, b, b_end, bits = nodes.T
            a_mid = a_end - (ones[a_end] - ones[a])
            b_mid = b_end - (ones[b_end] - ones[b])
            other = a != b  # a node beside itself has the mixed pair of children once
            below = np.concatenate([
                np.stack([a, a_mid, b, b_mid, bits], 1), np.stack([a_mid, a_end, b_mid, b_end, bits], 1),
                np.stack([a, a_mid, b_mid, b_end, bits + 1], 1),
                np.stack([a_mid, a_end, b, b_mid, bits + 1], 1)[other]])
            stack.append((bit - 1, below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
                                         & (below[:, 4] <= max_bits)]))


def _compare(codes: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, max_bits: int
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.cumsum(sizes)
    start = 0
    while start < len(nodes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _AT_ONCE, "right")))
        a, _, b, b_end, _ = nodes[start:stop].T
        size = sizes[start:stop]
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = np.repeat(b_end - b, size)
        i, j = np.repeat(a, size) + nth // width, np.repeat(b, size) + nth % width
        close = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= max_bits)
        yield i[close], j[close]
        start = stop


def _classes(masks: list[int]) -> F.Column:
    """The code's bits under each mask, with the mask's number."""
    return F.explode(F.array(*[F.struct(F.lit(i).alias("class"), F.col("code").bitwiseAND(
        F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits"))
        for i, mask in enumerate(masks)]))


def links_between(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all codes within ``max_bits`` bits of each other.

    ``codes`` has distinct values in ``code``.  The links join each bucket's
    connected codes to the first of them.
    """
    # Any division of the bits into max_bits + 1 classes leaves one class without a
    # difference.  Bands of neighbouring bits make the buckets; classes of every
    # (max_bits + 1)-th bit divide the large ones again.
    n = max_bits + 1
    bands = [sum(1 << i for i in range(64) if i * n // 64 == k) for k in range(n)]
    combs = [sum(1 << i for i in range(64) if i % n == k) for k in range(n)]
    dealt = codes.select("code", _classes(bands).alias("band"))
    large = (dealt.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > LARGE_BUCKET).select("band"))
    whole = dealt.join(large, "band", "left_anti").select(
        "code", F.xxhash64("band").alias("bucket"))
    again = dealt.join(large, "band", "left_semi").select(
        "code", "band", _classes(combs).alias("comb")).select(
        "code", F.xxhash64("band", "comb").alias("bucket"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket = table["bucket"].to_numpy()
            values = table["code"].to_numpy().view(np.uint64)
            order = np.lexsort((values, bucket))
            bucket, values = bucket[order], values[order]
            labels = np.arange(len(values))
            for i, j in _bucket_pairs(bucket, values, max_bits):
                merge_labels(labels, i, j)
            moved = np.flatnonzero(labels != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[moved].view(np.int64)),
                 pa.array(values[labels[moved]].view(np.int64))], ["a", "b"])

    return (whole.union(again).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(connect, "a long, b long"))


def _bucket_pairs(bucket: np.ndarray, codes: np.ndarray, max_bits: int
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs within each bucket; a few codes are a leaf, more of them a trie."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(bucket)))
    small = sizes * sizes <= _LEAF
    a, a_end = starts[small], (starts + sizes)[small]
    leaves = np.stack([a, a_end, a, a_end, np.zeros_like(a)], 1)
    yield from _compare(codes, leaves, sizes[small] ** 2, max_bits)
    for start, size in zip(starts[~small], sizes[~small], strict=True):
        for i, j in close_pairs(codes[start:start + size], max_bits):
            yield i + start, j + start


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS,
                    shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, code, component_id) of every row, by SimHash of its whole text.

    Rows are in one component when a chain of fingerprints joins them, each
    within ``max_bits`` bits of the next; ``component_id`` is its smallest
    doc_id.  Texts without words all have fingerprint zero.  A row without an
    id keeps its place in its component, whose id is then that of other rows,
    or null if none has one.
    """
    found = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = found.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(links_between(codes.select("code"), max_bits))
    placed = codes.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(placed.join(first, "component").select("code", "component_id"), "code") \
        .select("doc_id", "code", "component_id")
