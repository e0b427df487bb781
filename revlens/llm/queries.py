"""The jobs of this package over the tables of one folder, each with its usual settings.

Every function takes the session and the folder, reads the whole table it is
meant for, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    byte_dedup,
    decontamination,
    main_text,
    passage_dedup,
    quality_model,
    quality_rules,
    ranked_search,
    simhash,
    token_counts,
    token_files,
    word_bpe,
)
from revlens.session import new_run_dir

TOKEN_LIMIT = 1024  # context length that over_limit compares with
END_OF_TEXT = 0     # id that closes each document in token files


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def token_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as a token table, read it back and check-sum each document's ids."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_table(table(spark, sf_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_token_table(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the word vocabulary; digests of both results."""
    coded = word_bpe.encode_decode(table(spark, sf_dir, "documents"),
                                   tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        "component_id")


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context length."""
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"),
                                       tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels").filter(~held_out)
    model = quality_model.train(*quality_model.training_sample(docs, labels))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, sf_dir, "pages")
    return main_text.extract_main_text(pages, carry=["url"]).select(
        "page_id", "url", "text", "n_chars")


def trusted_ratios(docs: DataFrame, sf_dir: str):
    """n-gram log ratios between documents labelled as good and all of ``docs``."""
    good = table(docs.sparkSession, sf_dir, "labels").filter("quality = 1")
    return quality_rules.log_ratios(*quality_rules.count_ngrams(docs, good))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, sf_dir, "documents")
    return quality_rules.judge(docs, trusted_ratios(docs, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, also with some words replaced."""
    return decontamination.find_leaks(table(spark, sf_dir, "documents"),
                                      table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that earlier documents have too, and a digest of the rest."""
    found = passage_dedup.remove_repeated_passages(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents have too, and a digest of the rest."""
    found = byte_dedup.remove_repeated_bytes(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare terms."""
    return ranked_search.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
