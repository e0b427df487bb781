"""Jobs that load saved models in a session of their own and apply them to newly delivered reviews.

Nothing is fitted on the new rows.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import cleaning, evaluation, features, sentiment
from revlens.operators.recommender import RatingModel
from revlens.plans.inputs import raw_reviews, table
from revlens.plans.models import (
    classifier_runs,
    cluster_rows,
    sampled_rows,
    train_rating_model,
)
from revlens.session import new_run_dir, stored
from revlens.sources import feed
from revlens.sources.tables import write_table

CLASSIFIERS = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "naive_bayes": NaiveBayesModel,
}
KEYWORD_RULE = "keyword_rule"


def save_text_models(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Train the three classifiers and the clustering on clean reviews and save them under ``run``.

    Beside them go the feature transformer and the held-out accuracy of each
    classifier and of the keyword rule, on the same held-out reviews.
    """
    rows, featurizer = sampled_rows(spark, tables_dir)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    featurizer.save(os.path.join(run, "feature_model"))
    metrics, _ = classifier_runs(spark, rows, run)
    if not metrics:
        raise ValueError("there are too few clean reviews to train text classifiers")
    cluster_rows(rows, run)
    rows.unpersist()
    held_out = spark.read.parquet(os.path.join(run, "pred_logistic_regression")).select("review_id", "label")
    labels = keyword_labels(raw_reviews(spark, tables_dir).select("review_id", "text"))
    ruled = held_out.join(labels.dropDuplicates(["review_id"]), "review_id")
    rule = evaluation.classification_metrics(ruled, prediction=KEYWORD_RULE).first()
    accuracies = [(name, accuracy) for name, _, accuracy, _ in metrics] + [(KEYWORD_RULE, rule["accuracy"])]
    write_table(spark.createDataFrame(accuracies, "model string, heldout_accuracy double"),
                os.path.join(run, "heldout"))


def keyword_labels(df: DataFrame) -> DataFrame:
    """``df`` with 1.0 for texts that the lexicon calls positive, else 0.0, instead of the text."""
    scored = sentiment.score_sentiment(df)
    return scored.withColumn(KEYWORD_RULE, F.when(F.col("sentiment") == "Positive", 1.0).otherwise(0.0)).drop(
        "text", "pos_hits", "neg_hits", "sentiment", "confidence")


def label_reviews(lines: DataFrame, run: str) -> DataFrame:
    """Add each saved classifier's label (true for positive) and the nearest saved cluster.

    ``lines`` has line_id, user_id, parent_asin and text.  The cluster is null
    where the feature transformer doesn't know the user or the product.
    """
    spark = lines.sparkSession
    featurizer = features.ReviewFeaturizer.load(spark, os.path.join(run, "feature_model"))
    found = featurizer.transform_new(lines.fillna({"text": ""}), "line_id")
    for name, kind in CLASSIFIERS.items():
        model = kind.load(os.path.join(run, name)).setPredictionCol(name).setProbabilityCol("").setRawPredictionCol("")
        found = model.transform(found).withColumn(name, F.col(name) == 1.0)
    clusters = KMeansModel.load(os.path.join(run, "kmeans")).setPredictionCol("cluster")
    known = F.col("user_id_index").isNotNull() & F.col("product_id_index").isNotNull()
    return clusters.transform(found).withColumn("cluster", F.when(known, F.col("cluster")).cast("int")).drop(
        "tfidf_features", "features", "user_id_index", "product_id_index")


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the models need of every newly delivered review, parsed once and stored."""
    lines = feed.read_review_json(table(spark, tables_dir, "review_feed"))
    return stored(lines.select("line_id", "user_id", "parent_asin", "rating", "text"), "delivered-lines")


def classify_new_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the three saved classifiers and the saved cluster of every newly delivered review."""
    run = new_run_dir(spark, "text-models")
    save_text_models(spark, tables_dir, run)
    return label_reviews(delivered_lines(spark.newSession(), tables_dir), run).select(
        "line_id", "rating", F.col("logistic_regression").alias("logistic"),
        F.col("random_forest").alias("forest"), F.col("naive_bayes").alias("bayes"), "cluster")


def monitor_text_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly accuracy of the saved classifiers and the keyword rule on newly delivered reviews."""
    run = new_run_dir(spark, "text-models")
    save_text_models(spark, tables_dir, run)
    later = spark.newSession()
    lines = delivered_lines(later, tables_dir).filter(F.col("rating").isNotNull())
    arrivals = table(later, tables_dir, "review_feed").select("line_id", "received_at")
    return weekly_accuracy(with_arrival(keyword_labels(label_reviews(lines, run)), arrivals),
                           later.read.parquet(os.path.join(run, "heldout")))


def with_arrival(labelled: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Labelled lines with their ``received_at``, the keyword rule's label as true or false.

    Both sides are as long as the feed, so neither is broadcast.
    """
    return (labelled.withColumn(KEYWORD_RULE, F.col(KEYWORD_RULE) == 1.0)
            .join(arrivals.hint("merge"), "line_id"))


def weekly_accuracy(labelled: DataFrame, heldout: DataFrame) -> DataFrame:
    """(week, model, reviews, positive_share, accuracy, heldout_accuracy) per Monday and model."""
    truth = F.col("rating") >= features.POSITIVE_FROM
    models = [*CLASSIFIERS, KEYWORD_RULE]
    per_week = labelled.groupBy(F.date_trunc("week", "received_at").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(truth).alias("good"),
        *[F.count_if(F.col(name) == truth).alias(name) for name in models])
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("right")) for name in models]))
    return (per_week.select("week", "reviews", "good", each).join(heldout, "model")
            .select("week", "model", "reviews", (F.col("good") / F.col("reviews")).alias("positive_share"),
                    (F.col("right") / F.col("reviews")).alias("accuracy"), "heldout_accuracy"))


def recommend_unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer whom the saved rating model doesn't know, from their ratings."""
    run = new_run_dir(spark, "rating-model")
    train_rating_model(spark, tables_dir, run)
    later = spark.newSession()
    model = RatingModel.load(later, os.path.join(run, "rating_model"))
    columns = ["user_id", "parent_asin", "rating"]
    delivered = feed.read_review_json(table(later, tables_dir, "review_feed")).select(*columns)
    ratings = raw_reviews(later, tables_dir).select(*columns).unionByName(delivered)
    for step in (cleaning.fill_defaults, cleaning.drop_missing_keys, cleaning.cast_rating):
        ratings = ratings.transform(step)
    return model.recommend_unknown(stored(ratings, "all-ratings"))
