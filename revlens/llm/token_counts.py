"""Token counts of whole texts without encoding them all.

Counting needs only the length of each text unit.  The lengths of the units
that are frequent in the corpus go to every worker as one compact table; the
rest are encoded once per worker and cached there.  No unit is shuffled: the
frequent ones are found by a mergeable sketch, of which each task sends one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import kept_in_worker, map_texts, texts_of
from revlens.llm.unit_encoder import UnitEncoder

FREQUENT_UNITS = 20_000
_SKETCH_UNITS = 100_000  # tracked by the sketch of one task
_GROUPS = 32  # of sketches that are merged apart
_UNIT_CHARS = 24


def frequent_units(docs: DataFrame, text_col: str = "text", k: int = FREQUENT_UNITS) -> list[str]:
    """About the ``k`` most frequent space-separated units of all texts.

    Sketches are merged in groups first, so no task reads more than a few dozen of them.
    """
    unit = F.explode(F.split(F.col(text_col), "[ \n]")).alias("unit")
    short = docs.select(unit).filter(F.length("unit").between(1, _UNIT_CHARS))
    if short.isEmpty():
        return []
    merged = (short.groupBy((F.spark_partition_id() % _GROUPS).alias("part"))
              .agg(F.expr(f"approx_top_k_accumulate(unit, {_SKETCH_UNITS})").alias("sketch"))
              .repartition(1)  # combining fails on partitions without a sketch
              .agg(F.expr(f"approx_top_k_combine(sketch, {_SKETCH_UNITS})").alias("sketch")))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")).first()["top"]
    return [hit["item"] for hit in top]


@kept_in_worker
def _lengths(tokenizer_path: str) -> UnitEncoder:
    return UnitEncoder(tokenizer_path, value=len, total=sum)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", frequent: int = FREQUENT_UNITS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; a null text counts as an empty one."""
    encoder = UnitEncoder(tokenizer_path, value=len, total=sum)
    table = docs.sparkSession.sparkContext.broadcast({
        unit: encoder.words[unit] for unit in frequent_units(texts_of(docs, id_col, text_col), k=frequent)
        if unit == unit.strip()})

    def work(ids: pa.Array, texts: list[str]) -> dict:
        lengths = _lengths(tokenizer_path)
        lengths.words.always = table.value
        return {"doc_id": ids, "n_bytes": np.array([len(t.encode()) for t in texts], dtype=np.int64),
                "n_tokens": np.array(list(map(lengths.encode, texts)), dtype=np.int64)}

    return map_texts(docs, id_col, text_col, "doc_id long, n_bytes long, n_tokens long", work)
