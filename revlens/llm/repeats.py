"""Search for runs of symbols that also start in a document with a smaller id.

A text is a sequence of symbols (bytes or words), and a *window* is ``length``
of them in a row.  Every window is represented by one *gram* inside it, the one
with the smallest hash, which depends on the window's content alone.  Windows
next to each other mostly share their gram, so a text sends one row per gram
instead of one per symbol, and equal windows meet under equal grams.

1. Each row also has a hash of the whole stretch that its windows cover.
   Stretches that a smaller document has too are covered as a whole.
2. Only where equal grams stand in different stretches, at the ends of shared
   passages, are windows compared one by one, by the caller's method.
3. Where very many documents meet, the method runs on parts of them.  Each part
   leaves the smallest document of every window, and these are compared last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.batches import bounded_groups, pieces, texts_of, whole_groups
from revlens.session import stored

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
PART_ROWS = 5000  # rows compared at a time, about 5 KB of arrays each
_ROWS = "key long, stretch long, doc_id long, at int, first int, last int"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Hashes of any stretch of a symbol sequence, from running sums."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        powers = np.full(n, _BASE)
        powers[:1] = 1
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes * np.multiply.accumulate(powers), out=self.sums[1:])
        powers = np.full(n + 1, _INVERSE)
        powers[0] = 1
        self.inverse = np.multiply.accumulate(powers)

    def stretches(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        last = len(self.sums) - size
        return self.stretches(slice(0, last), slice(size, None))


def gram_runs(codes: np.ndarray, ends: np.ndarray, gram: int, length: int) -> dict[str, np.ndarray]:
    """One row per gram that represents windows, over texts that lie side by side in ``codes``.

    ``text`` is the text's number; ``at``, ``first`` and ``last`` are the places
    of the gram and of the first and last window it represents.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    names = ("key", "stretch", "text", "at", "first", "last")
    if len(codes) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in names}
    hasher = Hasher(codes)
    grams = hasher.grams(gram)
    # Hash above, place below: the minimum is the leftmost gram of the smallest hash.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, step = length - gram + 1, 1
    while step < width:
        shift = min(step, width - step)
        least = np.minimum(least[:-shift], least[shift:])
        step += shift
    inside = np.zeros(len(codes) + 1, dtype=np.int8)  # windows that don't cross texts
    long = ends - starts >= length
    inside[starts[long]] += 1
    inside[ends[long] - length + 1] -= 1
    inside = np.cumsum(inside[:len(least)], dtype=np.int8).astype(bool)
    breaks = np.ones(len(least) + 1, dtype=bool)
    breaks[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    texts_begin = starts[long]
    breaks[texts_begin[texts_begin < len(least)]] = True
    edges = np.flatnonzero(breaks)
    first, last = edges[:-1], edges[1:] - 1
    valid = inside[first]
    first, last = first[valid], last[valid]
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return dict(zip(names, (grams[at].view(np.int64), hasher.stretches(first, last + length)
                            .view(np.int64), np.searchsorted(ends, first, "right"), at, first, last),
                    strict=True))


def repeated_spans(docs: DataFrame, symbols: Callable[[str], np.ndarray],
                   codes: Callable[[np.ndarray], np.ndarray], gram: int, length: int,
                   shared_windows: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
                   id_col: str, text_col: str) -> DataFrame:
    """(doc_id, start, end) stretches covered by windows that a smaller document has too.

    ``symbols`` turns a text into an array and ``codes`` such an array into
    random-looking 64-bit numbers, equal for equal symbols.
    ``shared_windows(symbols, owners, length)`` gets symbols side by side with
    the document of each window and says for each place whether its window
    also starts in a smaller document.  Rows without an id take no part.
    """
    texts = texts_of(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    part_rows = PART_ROWS

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids = batch.column("doc_id").to_numpy()
            parts = [symbols(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(part) for part in parts])
            found = gram_runs(codes(np.concatenate(parts)), ends, gram, length)
            start = np.concatenate([[0], ends[:-1]])[found["text"]]
            owner = ids[found["text"]]
            # Of equal stretches the smallest document's goes on; the others are settled here.
            order = np.lexsort((found["first"], owner, found["stretch"]))
            same = found["stretch"][order]
            lead = np.concatenate([[True], same[1:] != same[:-1]])[:len(order)]
            leader = owner[order][np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
            settled = np.zeros(len(order), dtype=bool)
            settled[order] = leader < owner[order]
            # Settled neighbours become one row, which needs no partner and goes anywhere.
            row = np.arange(len(order))
            joined = settled[1:] & settled[:-1] & (found["text"][1:] == found["text"][:-1])
            heads = np.flatnonzero(np.concatenate([[True], ~joined])[:len(row)])
            last = found["last"][np.concatenate([heads[1:], [len(row)]])[:len(heads)] - 1]
            done = settled[heads]
            key = np.where(done, _mixed(row[heads].astype(np.uint64)).view(np.int64),
                           found["key"][heads])
            at = np.where(done, -1, (found["at"] - start)[heads])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(found["stretch"][heads]), pa.array(owner[heads])]
                + [pa.array(x.astype(np.int32)) for x in (
                    at, (found["first"] - start)[heads], last - start[heads])],
                ["key", "stretch", "doc_id", "at", "first", "last"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered stretches get ``at`` -1; the rest stay if they must be looked into."""
        before = None  # the last stretch and its smallest document, if its group goes on
        for table, part in bounded_groups(batches, "key", part_rows):
            key, stretch, owner, at = (table[n].to_numpy() for n in ("key", "stretch", "doc_id", "at"))
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new = new_key | np.concatenate([[True], stretch[1:] != stretch[:-1]])
            group = np.cumsum(new_key) - 1
            leader = owner[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            if before and before[:2] == (key[0], stretch[0]):
                leader[np.cumsum(new) == 1] = before[2]
            before = key[-1], stretch[-1], leader[-1]
            at = np.where(leader < owner, -1, at)
            kinds = np.bincount(group[new])
            heads = np.flatnonzero(new_key)
            several = np.minimum.reduceat(owner, heads) < np.maximum.reduceat(owner, heads)
            # What else a divided group has is not known here, so it all stays open.
            open_ = (leader == owner) & (((kinds > 1) & several)[group] | (part > 0))
            keep = (at < 0) | open_
            rows = table.filter(pa.array(keep))
            yield from rows.select(["doc_id", "first", "last"]).append_column(
                "at", pa.array(at[keep])).combine_chunks().to_batches()

    rows = texts.mapInArrow(sample, _ROWS)
    found = stored(rows.repartition("key").sortWithinPartitions("key", "stretch", "doc_id")
                   .mapInArrow(settle, "doc_id long, first int, last int, at int"), "stretches")
    covered = found.filter("at < 0").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    half = (length - gram) // 2

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Symbols around each open gram, under a hash that reaches beyond the gram itself.

        A window stretches at least ``half`` symbols to one side of its gram.  It
        goes with the others that share these, so common grams part early.
        """
        for batch in pieces(batches, "text"):
            out: tuple[list, ...] = ([], [], [], [])
            for doc_id, text, places in zip(*(batch.column(n).to_pylist() for n in
                                              ("doc_id", "text", "places")), strict=True):
                found = symbols(text)
                hasher = Hasher(codes(found))
                at, first, last = (np.array([p[n] for p in places]) for n in ("at", "first", "last"))
                middle = np.clip(at - half, first, last + 1)
                for a, b, low, high in ((middle, last, at, at + length - half),
                                        (first, middle - 1, at - half, at + gram)):
                    some = a <= b
                    hashes = hasher.stretches(low[some], high[some]).view(np.int64)
                    for bucket, i, j in zip(hashes.tolist(), a[some].tolist(), b[some].tolist(),
                                            strict=True):
                        for column, value in zip(out, (bucket, doc_id, i,
                                                       found[i:j + length].tobytes()), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                 pa.array(out[2], pa.int32()), pa.array(out[3], pa.binary())],
                ["bucket", "doc_id", "start", "symbols"])

    def compared(table: pa.Table, divided: bool) -> Iterator[pa.RecordBatch]:
        """Spans of windows that a smaller document has too, in rows sorted by ``bucket``.

        If the buckets are parts of larger ones, the other windows follow, each
        under its hash in ``bucket``.
        """
        kind = symbols("").dtype
        bucket, owner = table["bucket"].to_numpy(), table["doc_id"].to_numpy()
        heads = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        several = np.minimum.reduceat(owner, heads) < np.maximum.reduceat(owner, heads)
        some = np.flatnonzero(np.repeat(several | divided, np.diff(np.append(heads, len(bucket)))))
        if not len(some):
            return
        rows = [np.frombuffer(x, kind) for x in table["symbols"].take(pa.array(some)).to_pylist()]
        owner, start = owner[some], table["start"].to_numpy()[some].astype(np.int64)
        sizes = np.array([len(r) for r in rows])
        row = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = place + length <= sizes[row]
        # A window that runs into the next row belongs to no document.
        owners = np.where(inside, owner[row], np.iinfo(np.int64).max)
        joined = np.concatenate(rows)
        shared = shared_windows(joined, owners, length) & inside

        def spans(a: np.ndarray, b: np.ndarray, bucket: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [bucket, pa.array(owner[row[a]]), pa.array((start[row[a]] + place[a]).astype(np.int32)),
                 pa.array((start[row[b]] + place[b] + length).astype(np.int32)),
                 pa.nulls(len(a), pa.binary())], ["bucket", "doc_id", "start", "end", "symbols"])

        hit = np.flatnonzero(shared)
        if len(hit):
            cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(row[hit]) != 0)) + 1
            a, b = hit[np.concatenate([[0], cut])], hit[np.concatenate([cut - 1, [len(hit) - 1]])]
            yield spans(a, b, pa.nulls(len(a), pa.int64()))
        if divided:
            first = np.flatnonzero(inside & ~shared)
            hashes = Hasher(codes(joined)).stretches(first, first + length)
            yield spans(first, first, pa.array(hashes.view(np.int64)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans from small buckets; rows of large ones go on, under a bucket for each part."""
        for table, part in bounded_groups(batches, "bucket", part_rows):
            small = table.filter(pa.array(part == 0))
            if small.num_rows:
                yield from compared(small, False)
            if small.num_rows < table.num_rows:
                rest, part = table.filter(pa.array(part > 0)), part[part > 0].astype(np.uint64)
                bucket = _mixed(rest["bucket"].to_numpy().view(np.uint64) + part).view(np.int64)
                yield from pa.table(
                    [pa.array(bucket), rest["doc_id"], rest["start"],
                     pa.nulls(len(part), pa.int32()), rest["symbols"]],
                    ["bucket", "doc_id", "start", "end", "symbols"]).combine_chunks().to_batches()

    def compare_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            yield from compared(table, True)

    places = found.filter("at >= 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "first", "last")).alias("places"))
    columns = "bucket long, doc_id long, start int, end int, symbols binary"
    ends = stored(texts.join(places, "doc_id")
                  .mapInArrow(unfold, "bucket long, doc_id long, start int, symbols binary")
                  .repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(compare, columns), "ends")
    parts = (ends.filter("symbols IS NOT NULL").repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(compare_parts, columns))
    # Spans without a window's hash are settled; a number of their own spreads them.
    window = F.coalesce("bucket", F.xxhash64("doc_id", "start", "end"))
    least = F.min("doc_id").over(Window.partitionBy(window))
    merged = (parts.withColumn("least", least).filter("bucket IS NULL OR doc_id > least"))
    return covered.union(ends.filter("symbols IS NULL").select("doc_id", "start", "end")).union(
        merged.select("doc_id", "start", "end"))


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with one more column, the last: its (start, end) pairs, or null."""
    name = "repeated_spans"
    while name in map(str.lower, docs.columns):
        name += "_"
    by_text = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias(name))
    return docs.join(by_text.withColumnRenamed("doc_id", id_col), id_col, "left").select(*docs.columns, name)


def covered_places(n: int, spans: list[dict] | None) -> np.ndarray:
    """For each of n symbols whether a span covers it."""
    steps = np.zeros(n + 1, dtype=np.int64)
    for span in spans or []:
        steps[min(span["start"], n)] += 1
        steps[min(span["end"], n)] -= 1
    return np.cumsum(steps[:n]) > 0
