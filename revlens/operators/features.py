"""Text and ID features for the rating, text and clustering models.

* ``index_ids`` numbers users and products densely, most frequent first,
  with the range-partitioned numbering of ``ordering``: no label list is
  collected on the driver, however many IDs there are.
* Tokens, stop words and hashed term counts use MLlib's transformers, so
  the slots are MLlib's (MurmurHash3, seed 42, over UTF-8 bytes).
* Long-form outputs (one row per review and slot) read the sparse vectors'
  indices and values inside the JVM; nothing is densified.
* Inverse document frequency is a grouped count over at most
  ``num_features`` slots, a table whose size is bounded by the parameter,
  so it is broadcast to the term rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ordering import number_within
from revlens.sources.tables import ROW_IDENTITY

NUM_FEATURES = 10_000
MIN_DOC_FREQ = 5
POSITIVE_FROM = 4.0
STOP_WORD_LOCALE = "en_US"


def label_positive(df: DataFrame, threshold: float = POSITIVE_FROM) -> DataFrame:
    """``label`` = 1.0 when rating >= threshold, else 0.0."""
    return df.withColumn("label", F.when(F.col("rating") >= threshold, 1.0).otherwise(0.0))


def training_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Model input: the named columns of rows where none of them is null."""
    return df.select(*columns).na.drop()


def id_index(df: DataFrame, column: str) -> DataFrame:
    """(id, idx, rows): dense 0-based index of ``column``'s values, most rows first.

    Ties are ordered by the ID in code-point order; null IDs get no index.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    numbered = number_within(counts, [], [F.desc("rows"), F.asc(column)], name="_n")
    return numbered.select(F.col(column).alias("id"), (F.col("_n") - 1).alias("idx"), "rows")


def index_ids(df: DataFrame) -> DataFrame:
    """User and product indices in one long table: (kind, id, idx, rows)."""
    users = id_index(df, "user_id").select(F.lit("user").alias("kind"), "*")
    products = id_index(df, "parent_asin").select(F.lit("product").alias("kind"), "*")
    return users.unionByName(products)


def attach_indices(df: DataFrame, user_index: DataFrame, product_index: DataFrame,
                   how: str = "inner") -> DataFrame:
    """Add ``user_idx`` and ``product_idx`` by joining the index tables.

    Rows that carry their scan identity are indexed through a narrow
    (identity, user, product) table, so the full rows are joined once on
    the unique identity rather than twice on skewed user and product keys.
    """
    users = user_index.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    products = product_index.select(F.col("id").alias("parent_asin"),
                                    F.col("idx").alias("product_idx"))
    if not all(c in df.columns for c in ROW_IDENTITY):
        return df.join(users, "user_id", how).join(products, "parent_asin", how)
    keys = df.select(*ROW_IDENTITY, "user_id", "parent_asin")
    indexed = keys.join(users, "user_id", how).join(products, "parent_asin", how)
    return df.join(indexed.drop("user_id", "parent_asin"), list(ROW_IDENTITY), how)


def rating_triples(clean: DataFrame, user_index: DataFrame, product_index: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """(user_idx, product_idx, rating) per clean row, plus any ``keep`` columns."""
    indexed = attach_indices(clean, user_index, product_index)
    return indexed.select("user_idx", "product_idx", "rating", *(keep or []))


def tokenizer(text: str = "text", out: str = "tokens") -> Tokenizer:
    """Lower-case, then split at each single white-space character."""
    return Tokenizer(inputCol=text, outputCol=out)


def stop_word_remover(tokens: str = "tokens", out: str = "filtered") -> StopWordsRemover:
    """MLlib's default English stop words, with the locale pinned."""
    return StopWordsRemover(inputCol=tokens, outputCol=out, locale=STOP_WORD_LOCALE)


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    return tokenizer(text, out).transform(df)


def remove_stop_words(df: DataFrame, tokens: str = "tokens", out: str = "filtered") -> DataFrame:
    return stop_word_remover(tokens, out).transform(df)


def hashing(tokens: str = "tokens", out: str = "raw_features",
            num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features)


def sparse_entries(df: DataFrame, vector: str, index: str = "slot",
                   value: str = "value") -> DataFrame:
    """One row per stored entry of a sparse vector column, read inside the JVM."""
    parsed = F.unwrap_udt(F.col(vector))
    rest = [c for c in df.columns if c != vector]
    entries = df.select(*rest, F.explode(F.arrays_zip(parsed["indices"].alias("i"),
                                                      parsed["values"].alias("x"))).alias("_e"))
    return entries.select(*rest, F.col("_e.i").alias(index), F.col("_e.x").alias(value))


def hashed_term_counts(df: DataFrame, tokens: str = "tokens", key: str = "review_id",
                       num_features: int = NUM_FEATURES) -> DataFrame:
    """(key, slot, tf) for every slot a row's tokens hash to."""
    hashed = hashing(tokens, "_tf", num_features).transform(df.select(key, tokens))
    return sparse_entries(hashed.select(key, "_tf"), "_tf", "slot", "tf")


def tfidf_weights(term_counts: DataFrame, documents=None,
                  min_doc_freq: int = MIN_DOC_FREQ, key: str = "review_id") -> DataFrame:
    """(key, slot, weight) with weight = tf * ln((m + 1) / (df + 1)), 0 below ``min_doc_freq``.

    ``term_counts`` has one row per (document, slot).  ``documents`` (an
    int or a scalar column) is ``m``, the number of documents, which must
    include documents without any slot; by default it is the number of
    distinct keys.
    """
    if documents is None:
        m = term_counts.select(F.count_distinct(key)).scalar()
    elif isinstance(documents, int):
        m = F.lit(documents)
    else:
        m = documents
    doc_freq = term_counts.groupBy("slot").agg(F.count(F.lit(1)).alias("_df"))
    idf = doc_freq.select("slot", F.when(F.col("_df") >= min_doc_freq,
                                         F.log((m + 1.0) / (F.col("_df") + 1.0)))
                          .otherwise(0.0).alias("_idf"))
    weighted = term_counts.join(F.broadcast(idf), "slot")
    return (weighted.select(key, "slot", (F.col("tf") * F.col("_idf")).alias("weight"))
            .filter(F.col("weight") > 0))


def assembled_entries(weights: DataFrame, indexed: DataFrame, num_features: int = NUM_FEATURES,
                      key: str = "review_id") -> DataFrame:
    """Long form of [tf-idf weights, user idx, product idx]: (key, position, value), non-zero only.

    ``weights`` and ``indexed`` describe the same rows.
    """
    ids = indexed.select(key, "user_idx", "product_idx")
    tail = ids.select(key, F.explode(F.array(
        F.struct(F.lit(num_features).alias("position"),
                 F.col("user_idx").cast("double").alias("value")),
        F.struct(F.lit(num_features + 1).alias("position"),
                 F.col("product_idx").cast("double").alias("value")))).alias("_p"))
    tail = tail.select(key, "_p.position", "_p.value").filter(F.col("value") != 0)
    head = weights.select(key, F.col("slot").alias("position"), F.col("weight").alias("value"))
    return head.unionByName(tail)


class ReviewFeaturizer:
    """Fitted feature transformer: ID indices plus a TF-IDF text pipeline and assembly.

    ``transform`` yields the seven-column feature table: user_id,
    parent_asin, rating, user_id_index, product_id_index, tfidf_features
    (``num_features`` wide) and features (``num_features`` + 2 wide).
    Rows whose user or product has no index are dropped.
    """

    def __init__(self, text_model: PipelineModel, user_index: DataFrame,
                 product_index: DataFrame):
        self.text_model = text_model
        self.user_index = user_index
        self.product_index = product_index

    @staticmethod
    def text_pipeline(num_features: int = NUM_FEATURES,
                      min_doc_freq: int = MIN_DOC_FREQ) -> Pipeline:
        return Pipeline(stages=[
            tokenizer("text", "tokens"),
            stop_word_remover("tokens", "filtered"),
            hashing("filtered", "raw_features", num_features),
            IDF(inputCol="raw_features", outputCol="tfidf_features", minDocFreq=min_doc_freq),
            VectorAssembler(inputCols=["tfidf_features", "user_id_index", "product_id_index"],
                            outputCol="features", handleInvalid="skip"),
        ])

    @classmethod
    def fit(cls, clean: DataFrame, num_features: int = NUM_FEATURES,
            min_doc_freq: int = MIN_DOC_FREQ) -> "ReviewFeaturizer":
        # Every transform joins the index tables, so they are kept; they are
        # deterministic, and a lost cached block is recomputed.
        user_index = id_index(clean, "user_id").persist(StorageLevel.MEMORY_AND_DISK)
        product_index = id_index(clean, "parent_asin").persist(StorageLevel.MEMORY_AND_DISK)
        # Only the texts are learned from.  The assembler asks for the index columns,
        # but not for their values, so the texts are not joined with them here.
        texts = clean.filter("user_id IS NOT NULL AND parent_asin IS NOT NULL").select(
            "text", F.lit(0.0).alias("user_id_index"), F.lit(0.0).alias("product_id_index"))
        model = cls.text_pipeline(num_features, min_doc_freq).fit(texts)
        return cls(model, user_index, product_index)

    @staticmethod
    def _with_indices(df: DataFrame, user_index: DataFrame, product_index: DataFrame,
                      how: str = "inner") -> DataFrame:
        indexed = attach_indices(df, user_index, product_index, how)
        return (indexed.withColumn("user_id_index", F.col("user_idx").cast("double"))
                .withColumn("product_id_index", F.col("product_idx").cast("double")))

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        indexed = self._with_indices(df, self.user_index, self.product_index)
        out = self.text_model.transform(indexed)
        return out.select("user_id", "parent_asin", "rating", "user_id_index",
                          "product_id_index", "tfidf_features", "features", *(keep or []))

    def transform_new(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with both feature vectors and both indices, also where user or product is unknown.

        Such rows have a null index and an assembled vector that is not a number there.
        ``key`` tells rows apart; indices are looked up without the text.  Both sides of
        that join are as long as ``df``, and Spark takes texts parsed from JSON for much
        smaller than they are, so the join is never left to a broadcast.
        """
        ids = self._with_indices(df.select(key, "user_id", "parent_asin"), self.user_index, self.product_index,
                                 "left").select(key, "user_id_index", "product_id_index")
        *text_stages, assembler = self.text_model.stages
        found = df
        for stage in text_stages:
            found = stage.transform(found)
        found = found.drop("tokens", "filtered", "raw_features").join(ids.hint("merge"), key)
        return assembler.copy({assembler.handleInvalid: "keep"}).transform(found)

    def save(self, path: str) -> str:
        """Save the text pipeline and both index tables under ``path``, replacing them."""
        self.text_model.write().overwrite().save(f"{path}/text_model")
        self.user_index.write.mode("overwrite").parquet(f"{path}/user_index")
        self.product_index.write.mode("overwrite").parquet(f"{path}/product_index")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewFeaturizer":
        return cls(PipelineModel.load(f"{path}/text_model"),
                   spark.read.parquet(f"{path}/user_index"),
                   spark.read.parquet(f"{path}/product_index"))
