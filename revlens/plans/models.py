"""Model jobs: rating model, recommendations, text classifiers, clustering, run records.

Jobs that fit models write their small outputs (metrics, assignments) under
a fresh run folder and return them read back, so a result is computed once
even when it is both recorded and returned.  Splits and samples hash each
row's scan identity, so they are reproducible for the same input.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators import classifiers, clustering, evaluation, features, sampling, sentiment
from revlens.operators.recommender import MAX_ITER, RANK, REG_PARAM, RatingModel, fit_als
from revlens.plans.inputs import clean_rows, numbered_clean_rows, table
from revlens.plans.sentiment import hits_sql, scored_rows
from revlens.plans.sql import over_clean
from revlens.session import new_run_dir, stored
from revlens.sources.tables import drop_row_identity, write_table

log = logging.getLogger(__name__)

RATING_SPLIT_SEED = 42
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.12
CLASSIFIER_SPLIT_SEED = 43
CLUSTER_SPLIT_SEED = 44

# Columns of the run table: one parameter or metric of one model run per row.
RUN_SCHEMA = "run string, kind string, name string, value double"


def _materialize(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    path = os.path.join(run_dir, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def run_records(spark: SparkSession, run: str, params: dict, metrics: dict) -> DataFrame:
    """Parameters and metrics of one run in long form: (run, kind, name, value)."""
    rows = [(run, "param", k, float(v)) for k, v in params.items()]
    rows += [(run, "metric", k, float(v)) for k, v in metrics.items()]
    return spark.createDataFrame(rows, RUN_SCHEMA)


# ---------------------------------------------------------------- rating model

class RatingSetup:
    """Clean rows as indexed triples, split 80/20, with the index tables.

    ``clean`` must carry the ``identity`` columns that seed the split (by
    default the scan identity, read with ``row_identity``).
    """

    def __init__(self, clean: DataFrame, seed: int = RATING_SPLIT_SEED, identity=sampling.KEY):
        # The index tables are joined several times (triples, decoding); they
        # are deterministic, so a lost cached block is simply recomputed.
        self.user_index = features.id_index(clean, "user_id").persist(StorageLevel.MEMORY_AND_DISK)
        self.product_index = features.id_index(clean, "parent_asin").persist(
            StorageLevel.MEMORY_AND_DISK)
        keep = ["user_id", "parent_asin", *[c for c in identity if c not in ("user_id",
                                                                              "parent_asin")]]
        triples = features.rating_triples(clean, self.user_index, self.product_index, keep=keep)
        split = sampling.with_split(triples, (0.8, 0.2), seed, identity=identity)
        self.train = split.filter(F.col("split") == "train").drop("split")
        self.test = split.filter(F.col("split") == "test").drop("split")

    def fit(self) -> RatingModel:
        model = fit_als(features.training_rows(self.train, ["user_idx", "product_idx", "rating"]))
        return RatingModel(model, self.user_index, self.product_index)


def rating_setup(spark: SparkSession, tables_dir: str) -> RatingSetup:
    """The training and test rows of the rating model over the clean reviews of a folder."""
    clean = clean_rows(spark, tables_dir, ["review_id", "user_id", "parent_asin", "rating"])
    return RatingSetup(stored(clean, "rating-rows"))


def rating_model_metrics(setup: RatingSetup, model: RatingModel) -> DataFrame:
    """One row: train_rows, test_rows, scored_rows, rmse, baseline_rmse."""
    mean_rating = F.lit(setup.train.agg(F.avg(F.col("rating").cast("double"))).first()[0])
    scored = model.als.transform(setup.test)
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    base = F.col("rating").cast("double") - mean_rating
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    ).select(setup.train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
             setup.test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
             "scored_rows", "rmse", "baseline_rmse")


def rating_bias_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the mean rating plus product and user biases, on the model's own split.

    One row: train_rows, test_rows, scored_rows, rmse, mean_rmse.
    """
    setup = rating_setup(spark, tables_dir)
    rating = F.col("rating").cast("double")
    mean = F.lit(setup.train.agg(F.avg(rating)).first()[0])
    products = setup.train.groupBy("product_idx").agg((F.avg(rating) - mean).alias("product_bias"))
    users = (setup.train.join(products, "product_idx").groupBy("user_idx")
             .agg(F.avg(rating - mean - F.col("product_bias")).alias("user_bias")))
    off = rating - mean
    error = off - F.col("product_bias") - F.col("user_bias")
    scored = setup.test.join(products, "product_idx").join(users, "user_idx")
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(error * error)).alias("rmse"),
                      F.sqrt(F.avg(off * off)).alias("mean_rmse")).select(
        setup.train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        setup.test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
        "scored_rows", "rmse", "mean_rmse")


ALS_PARAMS = {"rank": RANK, "regParam": REG_PARAM, "maxIter": MAX_ITER}


def train_rating_model(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Fit the rating model, save it with its index tables, record the run, return metrics."""
    run = out_dir or new_run_dir(spark, "rating-model")
    setup = rating_setup(spark, tables_dir)
    model = setup.fit()
    model.save(os.path.join(run, "rating_model"))
    metrics = _materialize(rating_model_metrics(setup, model), run, "metrics")
    rmse = metrics.first()["rmse"]
    write_table(run_records(spark, "als", ALS_PARAMS, {"rmse": rmse}), os.path.join(run, "runs"))
    log.info("rating model rmse %.4f saved under %s", rmse, run)
    return metrics


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted rating of every held-out pair whose user and product were trained."""
    setup = rating_setup(spark, tables_dir)
    model = setup.fit()
    return model.als.transform(setup.test).select("user_id", "parent_asin", "rating", "prediction")


def recommend_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten best-scoring products for every trained user."""
    return rating_setup(spark, tables_dir).fit().recommend(None, k)


def recommend_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request's top predicted products; k = top_k clamped to 5..20, 10 when null."""
    from revlens.operators.customers import resolve_requests

    requests = resolve_requests(table(spark, tables_dir, "profile_requests")) \
        .filter(F.col("user_id").isNotNull()) \
        .withColumn("k", F.least(F.greatest(F.coalesce(F.col("top_k"), F.lit(10)), F.lit(5)),
                                 F.lit(20)))
    recs = rating_setup(spark, tables_dir).fit().recommend(requests, 20)
    return (requests.select("request_id", "user_id", "k").join(recs, "user_id")
            .filter(F.col("rank") <= F.col("k"))
            .select("request_id", "user_id", "rank", "parent_asin", "score"))


def score_with_saved_models(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Save the feature transformer and rating model, reload both in a new session, score.

    The new session shares the cluster but none of the first session's
    state, as a later job would.
    """
    run = out_dir or new_run_dir(spark, "saved-models")
    clean = stored(clean_rows(spark, tables_dir, row_identity=True), "clean-rows")
    features.ReviewFeaturizer.fit(clean).save(os.path.join(run, "feature_model"))
    RatingSetup(clean).fit().save(os.path.join(run, "rating_model"))

    later = spark.newSession()
    featurizer = features.ReviewFeaturizer.load(later, os.path.join(run, "feature_model"))
    model = RatingModel.load(later, os.path.join(run, "rating_model"))
    rows = clean_rows(later, tables_dir, ["user_id", "parent_asin", "rating"])
    indexed = features.attach_indices(rows, featurizer.user_index, featurizer.product_index)
    return model.als.transform(indexed).select("user_id", "parent_asin", "rating", "prediction")


# ---------------------------------------------------------------- text models

def classifier_rows(clean: DataFrame, featurizer=None, identity=sampling.KEY):
    """The 12% sample of clean rows as labelled feature rows, and the featurizer used.

    ``clean`` must carry the ``identity`` columns that seed sampling and
    splitting; the featurizer, when not given, is fitted on all clean rows.
    """
    featurizer = featurizer or features.ReviewFeaturizer.fit(drop_row_identity(clean))
    sample = sampling.sample_fraction(clean, SAMPLE_FRACTION, SAMPLE_SEED, identity)
    keep = ["review_id", *[c for c in identity if c != "review_id"]]
    rows = featurizer.transform(sample, keep=keep)
    return features.label_positive(rows).withColumn("_identity", F.struct(*identity)), featurizer


def sampled_rows(spark: SparkSession, tables_dir: str):
    """``classifier_rows`` of the clean reviews of a folder, which are stored first."""
    return classifier_rows(stored(numbered_clean_rows(spark, tables_dir), "text-rows"))


def _split(rows: DataFrame, seed: int, vector: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with one feature vector, cached for iterative fits."""
    parts = sampling.train_test_split(rows.select("review_id", "label", vector, "_identity"),
                                      0.8, seed, identity=["_identity"])
    train, test = [part.drop("_identity").persist(StorageLevel.MEMORY_AND_DISK) for part in parts]
    return train, test


def _train_one(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Fit one classifier, save it beside its feature transformer, return held-out predictions."""
    rows, featurizer = sampled_rows(spark, tables_dir)
    train, test = _split(rows, CLASSIFIER_SPLIT_SEED, "tfidf_features")
    model = classifiers.ESTIMATORS[name]().fit(train)
    run = out_dir or new_run_dir(spark, name)
    featurizer.save(os.path.join(run, "feature_model"))
    model.save(os.path.join(run, name))
    out = _materialize(classifiers.predictions_of(model, test), run, "predictions")
    train.unpersist()
    test.unpersist()
    return out


def train_logistic(spark: SparkSession, tables_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Held-out predictions of multinomial logistic regression on TF-IDF."""
    return _train_one(spark, tables_dir, "logistic_regression", out_dir)


def train_random_forest(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Held-out predictions of a 40-tree random forest on TF-IDF."""
    return _train_one(spark, tables_dir, "random_forest", out_dir)


def train_naive_bayes(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Held-out predictions of multinomial naive Bayes on TF-IDF."""
    return _train_one(spark, tables_dir, "naive_bayes", out_dir)


def _has_rows(df: DataFrame) -> bool:
    return len(df.take(1)) > 0


def classifier_runs(spark, rows, run_dir):
    """Fit and save all three classifiers on one split; return (metrics rows, run records).

    With no training or no test rows nothing is fitted and nothing is recorded.
    """
    train, test = _split(rows, CLASSIFIER_SPLIT_SEED, "tfidf_features")
    metric_parts, records = [], []
    if not (_has_rows(train) and _has_rows(test)):
        log.warning("classifiers skipped: the sample has no training or no test rows")
        train.unpersist()
        test.unpersist()
        return metric_parts, records
    for name, build in classifiers.ESTIMATORS.items():
        model = build().fit(train)
        model.save(os.path.join(run_dir, name))
        preds = _materialize(classifiers.predictions_of(model, test), run_dir, f"pred_{name}")
        m = evaluation.classification_metrics(preds).first()
        metric_parts.append((name, int(m["rows"]), float(m["accuracy"]), float(m["f1"])))
        records.append(run_records(spark, name, classifiers.PARAMS[name],
                                   {"accuracy": m["accuracy"], "f1": m["f1"]}))
    train.unpersist()
    test.unpersist()
    return metric_parts, records


def train_review_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and class-weighted F1 of the three text classifiers."""
    run = new_run_dir(spark, "classifiers")
    rows, featurizer = sampled_rows(spark, tables_dir)
    featurizer.save(os.path.join(run, "feature_model"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    metric_parts, records = classifier_runs(spark, rows, run)
    rows.unpersist()
    if records:
        runs = records[0]
        for r in records[1:]:
            runs = runs.unionByName(r)
        write_table(runs, os.path.join(run, "runs"))
    metrics = spark.createDataFrame(metric_parts, "model string, test_rows bigint, "
                                                  "accuracy double, f1 double")
    return _materialize(metrics, run, "metrics")


def cluster_rows(rows: DataFrame, run_dir: str):
    """Fit and save the clustering; return held-out rows with their cluster, and the silhouette."""
    train, test = _split(rows, CLUSTER_SPLIT_SEED, "features")
    model = clustering.fit_kmeans(train)
    model.save(os.path.join(run_dir, "kmeans"))
    assigned = _materialize(clustering.assign_clusters(model, test)
                            .select("review_id", "cluster", "features"), run_dir, "assigned")
    score = evaluation.silhouette(assigned, "features", "cluster")
    train.unpersist()
    test.unpersist()
    return assigned, score


def cluster_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means clusters of the sampled feature vectors; held-out rows assigned."""
    run = new_run_dir(spark, "clusters")
    rows, featurizer = sampled_rows(spark, tables_dir)
    featurizer.save(os.path.join(run, "feature_model"))
    assigned, score = cluster_rows(rows, run)
    write_table(run_records(spark, "kmeans", clustering.KMEANS_PARAMS, {"silhouette": score}),
                os.path.join(run, "runs"))
    log.info("held-out silhouette %.4f", score)
    return assigned.select("review_id", "cluster")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and score all five models in one run; write and return the run table."""
    clean = stored(numbered_clean_rows(spark, tables_dir), "compare-rows")
    return compare_model_runs(spark, clean, new_run_dir(spark, "compare"))


def compare_model_runs(spark: SparkSession, clean: DataFrame, run: str,
                       featurizer=None, identity=sampling.KEY) -> DataFrame:
    """All five models on one clean table (with row identity); the run table, written under ``run``.

    The classifiers share one split; all models are saved under ``run``.
    """
    rated = clean.select(*dict.fromkeys(["user_id", "parent_asin", "rating", *identity]))
    setup = RatingSetup(rated, identity=identity)
    records = []
    if _has_rows(setup.train):
        rating_model = setup.fit()
        rating_model.save(os.path.join(run, "rating_model"))
        rmse = rating_model_metrics(setup, rating_model).first()["rmse"]
        records.append(run_records(spark, "als", ALS_PARAMS, {"rmse": rmse}))
    else:
        log.warning("rating model skipped: no training rows")

    rows, featurizer = classifier_rows(clean, featurizer, identity)
    featurizer.save(os.path.join(run, "feature_model"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    _, classifier_records = classifier_runs(spark, rows, run)
    records += classifier_records
    if classifier_records:
        _, score = cluster_rows(rows, run)
        records.append(run_records(spark, "kmeans", clustering.KMEANS_PARAMS,
                                   {"silhouette": score}))
    rows.unpersist()
    if not records:
        return spark.createDataFrame([], RUN_SCHEMA)

    runs = records[0]
    for r in records[1:]:
        runs = runs.unionByName(r)
    return _materialize(runs, run, "runs")


# ---------------------------------------------------------------- metric checks

def rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of product-mean predictions over all clean rows (a check of the metric).

    Rows are counted per product and rating first, so a product with very many
    rows is a handful of counts by the time its mean is taken.
    """
    counts = (clean_rows(spark, tables_dir, ["parent_asin", "rating"])
              .groupBy("parent_asin", "rating").agg(F.count(F.lit(1)).alias("n")))
    product = Window.partitionBy("parent_asin")
    mean = (F.sum(F.col("rating").cast("double") * F.col("n")).over(product)
            / F.sum("n").over(product))
    return evaluation.rmse(counts.withColumn("prediction", mean), copies="n")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of lexicon sentiment as a predictor of the positive label."""
    scored = sentiment.score_sentiment(features.label_positive(scored_rows(spark, tables_dir, ["rating"])))
    preds = scored.withColumn("prediction",
                              F.when(F.col("sentiment") == "Positive", 1.0).otherwise(0.0))
    return evaluation.classification_metrics(preds)


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of clean reviews as points (rating, verified) clustered by rating."""
    clean = clean_rows(spark, tables_dir).select(
        "rating", F.col("verified_purchase").cast("int").alias("verified"))
    return evaluation.silhouette_of_columns(clean.withColumn("cluster", F.col("rating")),
                                            ["rating", "verified"], "cluster")


# ---------------------------------------------------------------- reference SQL

PRODUCT_MEAN_RMSE_SQL = over_clean("""
SELECT count(*) AS rows, sqrt(avg((c.rating::DOUBLE - m.mean) ^ 2)) AS rmse
FROM clean c JOIN (SELECT parent_asin, avg(rating::DOUBLE) AS mean FROM clean GROUP BY parent_asin) m
  ON c.parent_asin = m.parent_asin
""")

LEXICON_CLASSIFIER_METRICS_SQL = over_clean("""
SELECT sum(actual) AS rows, sum(tp)::DOUBLE / sum(actual) AS accuracy,
       sum(f1 * actual) / sum(actual) AS f1
FROM (
  SELECT a.c, a.actual, a.tp,
         CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1
  FROM (
    SELECT a.c, a.actual, a.tp,
           CASE WHEN coalesce(p.predicted, 0) > 0 THEN a.tp::DOUBLE / p.predicted ELSE 0 END AS prec,
           a.tp::DOUBLE / a.actual AS rec
    FROM (SELECT label AS c, count(*) AS actual, count(*) FILTER (WHERE label = pred) AS tp
          FROM labelled GROUP BY label) a
    LEFT JOIN (SELECT pred AS c, count(*) AS predicted FROM labelled GROUP BY pred) p ON a.c = p.c
  ) a
)
""", hits_sql("clean", "rating") + """,
labelled AS (
  SELECT CASE WHEN key >= 4 THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN pos_hits > neg_hits THEN 1.0 ELSE 0.0 END AS pred
  FROM hits)
""")

# Brute force over distinct points weighted by multiplicity: exact, and
# independent of the per-cluster sums the evaluator uses.
RATING_CLUSTER_SILHOUETTE_SQL = over_clean("""
SELECT sum(m) AS points,
       sum(m * CASE WHEN own_size = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) / sum(m)
         AS silhouette
FROM (
  SELECT x.r, x.v, x.m, own.size AS own_size,
         max(CASE WHEN s.c = x.r AND own.size > 1 THEN s.total END) / (own.size - 1) AS a,
         min(CASE WHEN s.c <> x.r THEN s.total / cs.size END) AS b
  FROM pts x
  JOIN sizes own ON own.c = x.r
  JOIN sums s ON s.r = x.r AND s.v = x.v
  JOIN sizes cs ON cs.c = s.c
  GROUP BY x.r, x.v, x.m, own.size)
""", """
pts AS (
  SELECT rating::DOUBLE AS r, CASE WHEN verified_purchase THEN 1.0 ELSE 0.0 END AS v,
         count(*) AS m
  FROM clean GROUP BY 1, 2),
sizes AS (SELECT r AS c, sum(m) AS size FROM pts GROUP BY r),
sums AS (
  SELECT x.r, x.v, y.r AS c, sum(y.m * ((x.r - y.r) ^ 2 + (x.v - y.v) ^ 2)) AS total
  FROM pts x JOIN pts y ON true GROUP BY x.r, x.v, y.r)
""")
