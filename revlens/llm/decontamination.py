"""Training documents that hold benchmark passages, found by spaced seeds.

A seed is the hash of the words at a mask's positions; the others are ignored,
so a replaced word doesn't hide what surrounds it.  Seeds of benchmark items
are joined with seeds of documents.  Each hit aligns an item with a place
in a document, and counts if most words of the item, or of a long enough
stretch of it, stand there.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word positions that a seed hashes.  Whatever three words of a fifteen-word
# passage are replaced, or two of thirteen, one of the masks still fits between them.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4))
# Shorter items need these too; they hit more often by chance.
SHORT_MASKS = ((0, 1, 3, 4), (0, 1, 2, 3))
SHORT_WORDS = 12
MIN_WORDS = 6  # shorter items are found by all their words at once
MIN_OVERLAP = 0.8
STRETCH_WORDS = 15  # an excerpt this long is a leak, however long its item is
MAX_SHIFT = 2  # words that may be inserted or missing before a word that still counts
MAX_BROADCAST_SEEDS = 1_000_000  # about 50 MB; more seeds are joined by shuffling


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _starts(n_words: Column, mask: tuple[int, ...]) -> Column:
    """How many words of a text a mask can start at."""
    return F.greatest(n_words - mask[-1], F.lit(0))


def seeds(hashes: Column, masks: tuple[tuple[int, ...], ...] = MASKS) -> Column:
    """Seeds of a text from its word hashes: one per mask and starting word, masks in turn."""
    def under(mask: tuple[int, ...]) -> Column:
        starts = _starts(F.size(hashes), mask)
        return F.when(starts > 0, F.transform(F.sequence(F.lit(0), starts - 1), lambda i: F.xxhash64(
            F.lit(str(mask)), *[F.get(hashes, i + at) for at in mask]))).otherwise(
            F.array().cast("array<bigint>"))
    return F.concat(*[under(mask) for mask in masks])


def _seed_rows(texts: DataFrame, key: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """(key, seed, at) with the starting word of every seed."""
    hashes = F.transform(words(F.col("text")), lambda word: F.xxhash64(word))
    # A generator keeps the optimiser from repeating the hashing wherever a hash is used.
    found = (texts.select(key, F.explode(F.array(hashes)).alias("hashes"))
             .select(key, F.size("hashes").alias("n_words"), seeds(F.col("hashes"), masks).alias("seeds")))
    before, earlier = F.lit(0), [F.lit(0), F.lit(0)]  # seeds of the masks before each one
    for mask in masks[:-1]:
        before = before + _starts(F.col("n_words"), mask)
        earlier.append(F.when(F.col("nth") >= before, before))
    # posexplode alone would compute the seeds twice, to leave out texts without any.
    return (found.select(key, "n_words", F.posexplode_outer("seeds").alias("nth", "seed"))
            .filter(F.col("seed").isNotNull())
            .select(key, "seed", (F.col("nth") - F.greatest(*earlier)).alias("at")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, at, n_words, overlap) per document and item it holds.

    ``at`` is the word where the item starts (negative if its start is
    missing).  ``overlap`` is the share of words found in place, in the whole
    item or in its fullest stretch of fifteen words, whichever is larger; it is
    ``min_overlap`` at least.  A word up to two places off is in place, so an
    inserted or missing word doesn't part what surrounds it.  Of several places
    the one with the largest overlap, then with most words, then the earliest
    counts.  Null texts hold nothing, and items without words are nowhere.  An
    item of fewer than six words must stand there whole; of several places the
    first one counts.  Rows with the same id are searched as one document each
    and reported together; rows without an id are not reported.
    """
    documents = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    n_words = F.size(words(F.col("text")))
    lengths = [row["n"] for row in items.select(n_words.alias("n")).filter(F.col("n").between(1, SHORT_WORDS))
               .distinct().orderBy("n").collect()]
    whole = {n: (tuple(range(n)),) for n in lengths if n < MIN_WORDS}
    masks = MASKS
    wanted = _seed_rows(items.filter(n_words >= MIN_WORDS), "item_id", MASKS)
    if len(lengths) > len(whole):
        masks += SHORT_MASKS
        short = items.filter(n_words.between(MIN_WORDS, SHORT_WORDS))
        wanted = wanted.union(_seed_rows(short, "item_id", SHORT_MASKS))
    wanted = wanted.withColumn("whole", F.lit(False))
    for n, mask in whole.items():
        masks += tuple(m for m in mask if m not in masks)
        wanted = wanted.union(_seed_rows(items.filter(n_words == n), "item_id", mask)
                              .withColumn("whole", F.lit(True)))
    wanted = wanted.withColumnRenamed("at", "item_at")
    if wanted.count() <= MAX_BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (_seed_rows(documents, "doc_id", masks).join(wanted, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("at"), "whole")
            # A short item can stand in many places, all alike: one is enough.
            .groupBy("doc_id", "item_id", F.when(~F.col("whole"), F.col("at")).alias("place"))
            .agg(F.min("at").alias("at")).drop("place"))
    item_words = items.select("item_id", words(F.col("text")).alias("item_words"))
    placed = hits.join(item_words, "item_id").join(
        documents.select("doc_id", words(F.col("text")).alias("doc_words")), "doc_id")

    def in_place(word: Column, i: Column) -> Column:
        near = [word == F.get(F.col("doc_words"), F.col("at") + i + shift)
                for shift in sorted(range(-MAX_SHIFT, MAX_SHIFT + 1), key=abs)]
        return F.when(reduce(or_, near), 1).otherwise(0)

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda found, flag: found + flag)

    # A generator again, so that the words are compared once.
    compared = (placed.select("doc_id", "item_id", "at", F.explode(F.array(
        F.transform("item_words", in_place))).alias("flags"))
        .select("doc_id", "item_id", "at", "flags", F.size("flags").alias("n_words"),
                F.explode(F.array(total(F.col("flags")))).alias("same")))
    stretch = F.least(F.col("n_words"), F.lit(STRETCH_WORDS))
    fullest = F.array_max(F.transform(F.sequence(F.lit(1), F.col("n_words") - stretch + 1),
                                      lambda i: total(F.slice("flags", i, stretch))))
    checked = (compared.filter(F.col("same") / stretch >= min_overlap)
               .select("doc_id", "item_id", "at", "n_words", "same", F.greatest(
                   F.col("same") / F.col("n_words"), fullest / stretch).alias("overlap")))
    best = F.max_by(F.struct("at", "n_words", "overlap"), F.struct("overlap", "same", -F.col("at")))
    return (checked.filter(F.col("overlap") >= min_overlap).groupBy("doc_id", "item_id")
            .agg(best.alias("best")).select("doc_id", "item_id", "best.*"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Items of fewer than ``min_words`` words drop nothing: phrases that short also stand
    in texts that never saw the benchmark.  ``find_leaks`` reports them.  Rows that
    repeat an id go together; rows without an id stay.
    """
    leaks = find_leaks(docs, benchmark, id_col=id_col, text_col=text_col)
    found = leaks.filter(F.col("n_words") >= min_words).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti")
