"""Prepare the document table for training a language model.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; the last one returns token ids.

A document is known by its ``doc_id``.  Rows that repeat an id are kept or
dropped together.  Rows without an id pass the quality rules and are encoded like any
other, but can't be named as copies or leaks, so these stages keep them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_dedup, decontamination, quality_rules, simhash, word_bpe
from revlens.llm.queries import table, tokenizer_file, trusted_ratios
from revlens.session import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike trusted text."""
    return quality_rules.keep_good(docs, trusted_ratios(docs, sf_dir))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings out that an earlier document has too."""
    return byte_dedup.drop_repeated_bytes(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return word_bpe.encode_decode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
