"""Tokenised documents as binary blocks with Elias-Fano document boundaries.

A token table is a Parquet folder of blocks in ascending document order.  A
block joins the token ids of its documents in one array of 16- or 32-bit
integers and codes where each document ends, so a reader finds document i of
a block by two select operations and no table of 64-bit offsets is stored.
Blocks are written by Spark's own committer: a lost executor costs its
unfinished blocks only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import elias_fano
from revlens.llm.batches import pieces, texts_of
from revlens.llm.unit_encoder import unit_encoder

BLOCK_TOKENS = 1 << 20
_BLOCKS = ("part int, tokens_before long, n_docs long, n_tokens long, n_unnamed long, first_id long, "
           "id_steps binary, ends binary, width int, ids binary")


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each and write blocks to ``path``.

    A null text is an empty one: its document holds the end id alone.  Rows
    that repeat an id are kept side by side; rows without an id come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (texts_of(docs, id_col, text_col).repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        wide = max(encoder.tokenizer.get_vocab_size(), end_id) > 1 << 16
        part, before, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        tokens: list[bytes] = []

        def full() -> pa.RecordBatch:
            named = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
            first = int(named[0]) if len(named) else 0
            ids = np.frombuffer(b"".join(tokens), "<u4")
            row = {"part": part, "tokens_before": before, "n_docs": len(doc_ids), "n_tokens": len(ids),
                   "n_unnamed": len(doc_ids) - len(named), "first_id": first,
                   "id_steps": elias_fano.encode(named.view(np.uint64)
                                                 - np.array(first).view(np.uint64)),
                   "ends": elias_fano.encode(np.cumsum([len(t) // 4 for t in tokens])),
                   "width": 4 if wide else 2, "ids": ids.astype("<u4" if wide else "<u2").tobytes()}
            return pa.RecordBatch.from_pylist([row], _block_schema())

        for batch in pieces(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text)
                doc_ids.append(doc_id)
                tokens.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= block_tokens:
                    yield full()
                    before += size
                    doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield full()

    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _block_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (field.split() for field in _BLOCKS.split(", "))])


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a token table.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id and ``ids`` holds little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # Blocks know the tokens before them in their part; parts are as few as the tasks
    # that wrote them, so their offsets fit a broadcast.
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size"))
                     .alias("part_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(at["ids"], f"<u{at['width']}").astype("<u4")
                ends = elias_fano.EliasFano(at["ends"]).values().astype(np.int64)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                named = (elias_fano.EliasFano(at["id_steps"]).values()
                         + np.array(at["first_id"]).view(np.uint64)).view(np.int64)
                doc_ids = [None] * at["n_unnamed"] + named.tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(begins + at["part_start"] + at["tokens_before"]),
                    pa.array(ends - begins),
                    pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)],
                             pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.drop("n_docs", "n_tokens").join(F.broadcast(parts), "part")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
