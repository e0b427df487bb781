"""Continuous ingest of landing files and running review volumes.

Both jobs read the landing folder as a file stream with a fixed line
format, so Spark records which files each micro-batch holds in the
checkpoint before the batch runs.  After a restart, an unfinished batch is
replayed with exactly the same files.

* ``start_feed_ingest`` writes each batch with dynamic partition overwrite
  into ``batch=<id>/category=<name>`` folders of the raw table.  A replayed
  batch replaces its own folders, so no line is loaded twice; other
  batches are untouched.  Quarantined lines go the same way.
* ``start_review_volume`` keeps counts per (category, review day) in the
  checkpointed state store and rewrites the small result table after every
  batch.  There is no watermark: reviews that arrive days or years after
  their review time still count in their own day, so state holds one entry
  per (category, day) seen, which grows with calendar days, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.epochs import MAX_MILLIS
from revlens.sources.feed import RAW_TABLE_SCHEMA, category_of, check_lines, loaded_records

FILES_PER_BATCH = 200


def landing_stream(spark: SparkSession, landing_dir: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines of ``*.jsonl`` files as they appear under ``landing_dir``, oldest first."""
    return (spark.readStream.format("text").option("lineSep", "\n")
            .option("pathGlobFilter", "*.jsonl").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch).load(landing_dir)
            .select(F.col("value").alias("body"),
                    F.col("_metadata.file_path").alias("source_file")))


def streamed_review_id(batch_id: int):
    """Row key unique across batches: batch, partition and row position packed in 64 bits.

    A batch of 4,096 partitions or a partition of 2^28 rows does not fit and
    stops the stream with an error; ``files_per_batch`` keeps batches smaller.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    part = F.spark_partition_id().cast("long")
    packed = F.lit(batch_id).cast("long") * F.lit(1 << 40) + part * F.lit(1 << 28) + row
    return F.when((part < 1 << 12) & (row < 1 << 28), packed).otherwise(
        F.raise_error(F.lit("too many rows in one batch; lower files_per_batch")).cast("long"))


def _batch_writer(raw_dir: str, quarantine_dir: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch).withColumn("category", category_of(F.col("source_file")))
        checked.persist()
        loaded = loaded_records(checked, ["category"])
        rows = loaded.select(
            streamed_review_id(batch_id).alias("review_id"),
            *[c for c in RAW_TABLE_SCHEMA.fieldNames() if c != "review_id"],
            F.lit(batch_id).cast("long").alias("batch"))
        if quarantine_dir:
            (checked.filter(F.col("reason").isNotNull())
             .select("source_file", "reason", "body", F.lit(batch_id).cast("long").alias("batch"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(quarantine_dir))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "category").parquet(raw_dir))
        checked.unpersist()
    return write


def start_feed_ingest(spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str,
                      quarantine_dir: str | None = None, available_now: bool = True,
                      files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the continuous ingest; ``available_now`` processes what is there and stops."""
    writer = (landing_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(_batch_writer(raw_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_streamed_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table written by the continuous ingest (with its ``batch`` column)."""
    schema = T.StructType(RAW_TABLE_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(raw_dir)


def review_day_counts(lines: DataFrame) -> DataFrame:
    """Running count of loaded lines per (category, UTC review day).

    Lines without a time, or with one beyond what a timestamp holds (as
    nanoseconds are), belong to no day and are skipped.
    """
    checked = check_lines(lines).withColumn("category", category_of(F.col("source_file")))
    loaded = loaded_records(checked, ["category"]).filter(
        F.col("ts_epoch").between(-MAX_MILLIS, MAX_MILLIS))
    day = F.date_from_unix_date(F.floor(F.col("ts_epoch") / F.lit(86_400_000)).cast("int"))
    return loaded.groupBy("category", day.alias("day")).agg(F.count(F.lit(1)).alias("reviews"))


def start_review_volume(spark: SparkSession, landing_dir: str, result_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the running volume; after each batch the full result table is rewritten."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = (review_day_counts(landing_stream(spark, landing_dir, files_per_batch))
              .writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()
