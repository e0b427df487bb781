"""The statistics service's dataset summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import star_number
from revlens.sources.storage import storage_footprint


def dataset_stats(spark: SparkSession, clean: DataFrame, clean_dir: str, raw_dir: str,
                  landing_dir: str) -> DataFrame:
    """One row: reviews, mean rating, rows per star 1-5, and GiB of clean, raw and landing data."""
    star = star_number(F.col("rating"))
    sizes = storage_footprint(spark, {"clean": clean_dir, "raw": raw_dir, "jsonl": landing_dir})

    def gib_of(layer: str):
        return sizes.filter(F.col("layer") == layer).select("gib").scalar()

    return clean.agg(F.count(F.lit(1)).alias("reviews"),
                     F.avg(F.col("rating").cast("double")).alias("mean_rating"),
                     *[F.count_if(star == s).alias(f"stars_{s}") for s in range(1, 6)]) \
        .select("*", gib_of("clean").alias("clean_gib"), gib_of("raw").alias("raw_gib"),
                gib_of("jsonl").alias("jsonl_gib"))
