"""File listings and storage footprints of the landing, raw and clean layers.

Listings use Spark's ``binaryFile`` source with only the path and length
selected, so no file content is read, and the listing itself is done by
Spark's file index on any Hadoop-compatible file system.  Files whose names
start with ``_`` or ``.`` (markers, checksums) are not data and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import bytes_to_gib

LAYER_GLOBS = {"jsonl": "*.jsonl", "raw": "*.parquet", "clean": "*.parquet"}


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """(path, bytes) of every file under ``folder`` whose name matches ``glob``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", F.col("length").alias("bytes")))


def file_inventory(spark: SparkSession, folder: str, glob: str = "*.jsonl",
                   relative_to: str | None = None) -> DataFrame:
    """(path, bytes, gib) per file; ``gib`` is rounded half to even to 4 places.

    With ``relative_to`` the path is given relative to that folder.
    """
    files = list_files(spark, folder, glob)
    path = F.col("path")
    if relative_to:
        root = relative_to.rstrip("/") + "/"
        path = F.regexp_replace(path, "^.*?" + _regex_quote(root), "")
    return files.select(path.alias("path"), "bytes", bytes_to_gib(F.col("bytes"), 4).alias("gib"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def storage_footprint(spark: SparkSession, layers: dict[str, str],
                      globs: dict[str, str] | None = None) -> DataFrame:
    """(layer, files, bytes, gib) for each named folder; gib to 3 places."""
    patterns = {**LAYER_GLOBS, **(globs or {})}
    parts = []
    for layer, folder in layers.items():
        listed = list_files(spark, folder, patterns.get(layer, "*"))
        parts.append(listed.agg(F.count(F.lit(1)).alias("files"),
                                F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
                     .select(F.lit(layer).alias("layer"), "files", "bytes"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("gib", bytes_to_gib(F.col("bytes"), 3))
