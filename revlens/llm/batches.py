"""Small helpers shared by the jobs that run numpy code on Arrow batches."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text handled at a time in a Python worker, which bounds the worker's memory
# whatever the number and length of the texts that Arrow delivers together.
PIECE_BYTES = 4 << 20


_kept: list = []


def kept_in_worker(make: Callable) -> Callable:
    """Keep the last result of ``make`` in the Python worker, for its later tasks of the same kind."""
    _kept.append(functools.lru_cache(maxsize=1)(make))
    return _kept[-1]


def free_worker() -> None:
    """Give up what earlier tasks of other kinds have kept; workers live on between jobs."""
    for kept in _kept:
        kept.cache_clear()


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, one row at least."""
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start = size = 0
        for row, n in enumerate(sizes.to_pylist()):
            if size and size + n > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
        del batch
        pool.release_unused()  # workers stay alive between tasks, and Arrow would keep it


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              work: Callable[[pa.Array, list[str]], dict]) -> DataFrame:
    """Run ``work(ids, texts)`` on pieces of the table; it returns columns by name.

    Only the two columns reach Python, as ``doc_id`` and ``text``; a null text
    is an empty one.
    """
    names = [field.strip().split(" ")[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = work(batch.column("doc_id"), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found[n]) if not isinstance(
                found[n], pa.Array) else found[n] for n in names], names)

    return texts_of(docs, id_col, text_col).mapInArrow(run, schema)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id bigint, text string) of a table, with null texts as empty ones."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Join and cut batches of rows sorted by ``column`` so that no value is in two of them."""
    free_worker()
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        if held and held[-1].column(column)[-1].as_py() != values[0].item():
            yield pa.Table.from_batches(held)
            held = []
        cut = int((values != values[-1]).nonzero()[0][-1]) + 1 if values[0] != values[-1] else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def bounded_groups(batches: Iterator[pa.RecordBatch], column: str,
                   limit: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Like ``whole_groups``, but no more than about ``limit`` rows of a group are held at a time.

    With each table comes the part of its group that each row is in: 0 in
    groups that are whole, and 1, 2, ... by ``limit`` rows in larger ones, which
    may go on in the next table.
    """
    free_worker()
    held: list[pa.RecordBatch] = []
    last, seen = None, 0  # the value held last and its rows in earlier tables

    def numbered() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        values = table[column].to_numpy()
        heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        sizes = np.diff(np.append(heads, len(values)))
        place = np.arange(len(values)) - np.repeat(heads, sizes)
        place[:sizes[0]] += seen
        totals = sizes.copy()
        totals[0] += seen
        return table, np.where(np.repeat(totals, sizes) > limit, 1 + place // limit, 0)

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        if last != values[0]:
            if held:
                yield numbered()
            held, seen = [], 0
        cut = int((values != values[-1]).nonzero()[0][-1]) + 1 if values[0] != values[-1] else 0
        if cut:
            held.append(batch.slice(0, cut))
            yield numbered()
            held, seen = [], 0
        held.append(batch.slice(cut))
        last = values[-1]
        size = sum(part.num_rows for part in held)
        if size > limit:
            yield numbered()
            held, seen = [], seen + size
    if held:
        yield numbered()
