"""Model metrics as aggregates: RMSE, accuracy and class-weighted F1, silhouette.

Classification metrics aggregate (label, prediction) counts first, a table
of at most (classes x classes) rows, then derive per-class precision and
recall from it.  Silhouette uses MLlib's evaluator, which needs only
per-cluster sums and so never pairs points.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction",
         copies: str | None = None) -> DataFrame:
    """(rows, rmse) over rows with a non-null prediction.

    ``copies`` names a column that says how many rows each row stands for.
    """
    scored = predictions.filter(F.col(prediction).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    if copies is None:
        return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
    rows = F.sum(copies)
    return scored.agg(F.coalesce(rows, F.lit(0)).alias("rows"),
                      F.sqrt(F.sum(err * err * F.col(copies)) / rows).alias("rmse"))


def classification_metrics(predictions: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """(rows, accuracy, f1) with F1 weighted by each label class's share of rows."""
    pairs = predictions.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")) \
        .agg(F.count(F.lit(1)).alias("n"))
    actual = pairs.groupBy(F.col("l").alias("c")).agg(
        F.sum("n").alias("actual"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n"))
                                          .otherwise(0)).alias("tp"))
    predicted = pairs.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = actual.join(predicted, "c", "left").fillna({"predicted": 0})
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("actual")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return per_class.agg(
        F.sum("actual").alias("rows"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(f1 * F.col("actual")) / F.sum("actual")).alias("f1"))


def silhouette(assigned: DataFrame, features: str = "features", cluster: str = "cluster") -> float:
    """Mean squared-Euclidean silhouette; a point alone in its cluster scores 0.

    Undefined (NaN) when fewer than two clusters are present.
    """
    if len(assigned.select(cluster).distinct().take(2)) < 2:
        return float("nan")
    evaluator = ClusteringEvaluator(featuresCol=features, predictionCol=cluster,
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    return evaluator.evaluate(assigned)


def silhouette_of_columns(df: DataFrame, columns: list[str], cluster: str) -> DataFrame:
    """One row (points, silhouette) for points given as numeric columns."""
    points = VectorAssembler(inputCols=columns, outputCol="_point").transform(
        df.select(*[F.col(c).cast("double") for c in columns],
                  F.col(cluster).cast("double").alias("_cluster")))
    value = silhouette(points, "_point", "_cluster")
    return points.agg(F.count(F.lit(1)).alias("points")).withColumn("silhouette", F.lit(value))
