"""K-means over assembled review vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KMEANS_PARAMS = {"k": 5, "maxIter": 30}
KMEANS_SEED = 42


def fit_kmeans(train: DataFrame, features: str = "features", k: int = KMEANS_PARAMS["k"],
               max_iter: int = KMEANS_PARAMS["maxIter"], seed: int = KMEANS_SEED) -> KMeansModel:
    return KMeans(featuresCol=features, k=k, maxIter=max_iter, seed=seed,
                  distanceMeasure="euclidean", predictionCol="cluster").fit(train)


def assign_clusters(model: KMeansModel, rows: DataFrame) -> DataFrame:
    """Add ``cluster`` = the nearest centre's number."""
    return model.transform(rows).withColumn("cluster", F.col("cluster").cast("int"))
