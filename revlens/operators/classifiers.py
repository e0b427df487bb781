"""Text classifiers that predict a positive review from its TF-IDF vector."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parameters of each model, as recorded in the run table.
LOGISTIC_PARAMS = {"maxIter": 40}
FOREST_PARAMS = {"numTrees": 40, "maxDepth": 12}
BAYES_PARAMS = {"smoothing": 1.0}
FOREST_SEED = 42


def logistic_regression(features: str = "tfidf_features") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="label", family="multinomial",
                              maxIter=LOGISTIC_PARAMS["maxIter"], regParam=0.0)


def random_forest(features: str = "tfidf_features", seed: int = FOREST_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol="label",
                                  numTrees=FOREST_PARAMS["numTrees"],
                                  maxDepth=FOREST_PARAMS["maxDepth"], seed=seed)


def naive_bayes(features: str = "tfidf_features") -> NaiveBayes:
    return NaiveBayes(featuresCol=features, labelCol="label", modelType="multinomial",
                      smoothing=BAYES_PARAMS["smoothing"])


ESTIMATORS = {
    "logistic_regression": logistic_regression,
    "random_forest": random_forest,
    "naive_bayes": naive_bayes,
}

PARAMS = {
    "logistic_regression": LOGISTIC_PARAMS,
    "random_forest": FOREST_PARAMS,
    "naive_bayes": BAYES_PARAMS,
}


def predictions_of(model, test: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, label, prediction, probability of label 1) for held-out rows."""
    scored = model.transform(test)
    # A model trained on one class only (label 0) has a one-entry probability vector.
    p_positive = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    return scored.select(key, "label", "prediction", p_positive.alias("probability"))
