"""Continuous sentiment scoring of posted texts.

Posted texts arrive as Parquet files in an inbox folder.  The stream scores
each row with the lexicon rule and appends the answers through Spark's
file sink, which commits every batch in its own log: a restart neither
loses nor repeats a row, and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.sentiment import score_sentiment

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

FILES_PER_BATCH = 50


def score_stream(spark: SparkSession, inbox_dir: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    posted = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(inbox_dir))
    return score_sentiment(posted).select("request_id", "received_at", "sentiment", "confidence")


def start_sentiment_scoring(spark: SparkSession, inbox_dir: str, answers_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    writer = (score_stream(spark, inbox_dir, files_per_batch).writeStream.format("parquet")
              .option("path", answers_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()
