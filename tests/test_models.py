"""Laws of the model jobs on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import approx, classifiers, evaluation
from revlens.plans import models as jobs
from revlens.plans.inputs import clean_rows, raw_reviews


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    setup = jobs.rating_setup(spark, sf_dir)
    return setup, setup.fit()


def factors(model):
    users = {r["id"]: np.array(r["features"]) for r in model.als.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.als.itemFactors.collect()}
    return users, items


def test_rating_model_laws(spark, sf_dir):
    m = jobs.train_rating_model(spark, sf_dir).first()
    assert m["train_rows"] + m["test_rows"] == clean_rows(spark, sf_dir).count()
    assert m["scored_rows"] <= m["test_rows"]
    assert m["rmse"] > 0 and m["baseline_rmse"] > 0


def test_bias_baseline_scores_the_models_rows(spark, sf_dir):
    biases = jobs.rating_bias_baseline(spark, sf_dir).first()
    model = jobs.train_rating_model(spark, sf_dir).first()
    for name in ("train_rows", "test_rows", "scored_rows"):
        assert biases[name] == model[name]
    assert biases["mean_rmse"] == pytest.approx(model["baseline_rmse"])


def test_model_learns_planted_tastes(spark):
    # Made-up ratings: users and products of two kinds, five stars where the kinds agree.
    rows = [(f"u{u}", f"p{p}", 5.0 if u % 2 == p % 2 else 1.0, u * 100 + p)
            for u in range(60) for p in range(40) if (u * 7 + p * 3) % 4]
    clean = spark.createDataFrame(rows, "user_id string, parent_asin string, rating double, "
                                        "review_id long")
    setup = jobs.RatingSetup(clean)
    m = jobs.rating_model_metrics(setup, setup.fit()).first()
    assert m["rmse"] < 0.5 * m["baseline_rmse"]


def test_predictions_are_factor_products_of_known_pairs(spark, fitted):
    setup, model = fitted
    preds = model.als.transform(setup.test).collect()
    train = setup.train.select("user_idx", "product_idx").collect()
    users_seen = {r["user_idx"] for r in train}
    items_seen = {r["product_idx"] for r in train}
    test = setup.test.select("user_idx", "product_idx").collect()
    assert len(preds) == sum(1 for r in test if r["user_idx"] in users_seen
                             and r["product_idx"] in items_seen)
    users, items = factors(model)
    for r in preds[:200]:
        dot = float(users[r["user_idx"]] @ items[r["product_idx"]])
        assert math.isclose(r["prediction"], dot, rel_tol=1e-4, abs_tol=1e-4)


def test_recommendations(spark, fitted):
    _, model = fitted
    recs = model.recommend(None, 10).collect()
    users, items = factors(model)
    uidx = {r["id"]: r["idx"] for r in model.user_index.collect()}
    pidx = {r["id"]: r["idx"] for r in model.product_index.collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user) == len(users)
    for user, rows in list(by_user.items())[:100]:
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert len({r["parent_asin"] for r in rows}) == 10
        scores = [r["score"] for r in rows]
        assert scores == sorted(scores, reverse=True)
        for r in rows:
            dot = float(users[uidx[user]] @ items[pidx[r["parent_asin"]]])
            assert abs(r["score"] - dot) <= 0.005 + 1e-6


def test_unknown_users_get_nothing(spark, fitted):
    _, model = fitted
    # Made-up user ids that no review carries.
    asked = spark.createDataFrame([("NOBODY",), ("A-NOT-A-USER",)], "user_id string")
    assert model.recommend(asked, 5).count() == 0


def test_requests_get_clamped_lists(spark, sf_dir):
    out = jobs.recommend_for_requests(spark, sf_dir)
    sizes = {r["request_id"]: r["n"] for r in out.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sizes and all(5 <= n <= 20 for n in sizes.values())


def test_saved_models_predict_the_same(spark, sf_dir, fitted):
    setup, model = fitted
    import tempfile, os
    path = os.path.join(tempfile.mkdtemp(prefix="revlens-model-"), "m")
    model.save(path)
    reloaded = jobs.RatingModel.load(spark.newSession(), path)
    rows = clean_rows(spark, sf_dir).select("user_id", "parent_asin", "rating")
    before = {(r["user_id"], r["parent_asin"], r["prediction"]) for r in model.score(rows).collect()}
    after = {(r["user_id"], r["parent_asin"], r["prediction"])
             for r in reloaded.score(rows).collect()}
    assert before == after and before


@pytest.fixture(scope="module")
def classifier_split(spark, sf_dir):
    rows, _ = jobs.sampled_rows(spark, sf_dir)
    return jobs._split(rows, jobs.CLASSIFIER_SPLIT_SEED, "tfidf_features")


@pytest.mark.parametrize("name", ["logistic_regression", "naive_bayes", "random_forest"])
def test_classifiers_beat_the_majority(spark, classifier_split, name):
    train, test = classifier_split
    model = classifiers.ESTIMATORS[name]().fit(train)
    preds = classifiers.predictions_of(model, test)
    m = evaluation.classification_metrics(preds).first()
    positives = test.filter("label = 1.0").count()
    majority = max(positives, test.count() - positives) / test.count()
    assert preds.filter((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)) \
        .filter(F.col("probability") != 0.5).count() == 0
    assert m["accuracy"] > majority, (name, m["accuracy"], majority)


def test_saved_classifier_scores_new_reviews(spark, sf_dir, tmp_path):
    from pyspark.ml.classification import NaiveBayesModel
    from revlens.operators.features import ReviewFeaturizer

    out = {r["review_id"]: r["probability"]
           for r in jobs.train_naive_bayes(spark, sf_dir, str(tmp_path)).collect()}
    later = spark.newSession()
    featurizer = ReviewFeaturizer.load(later, str(tmp_path / "feature_model"))
    model = NaiveBayesModel.load(str(tmp_path / "naive_bayes"))
    reviews = clean_rows(later, sf_dir).filter(F.col("review_id").isin(list(out)[:50]))
    rows = featurizer.transform(reviews, keep=["review_id"]).withColumn("label", F.lit(0.0))
    again = classifiers.predictions_of(model, rows).collect()
    assert again
    for r in again:
        assert r["probability"] == pytest.approx(out[r["review_id"]])


def test_metrics_equal_mllib_evaluators(spark, classifier_split):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    train, test = classifier_split
    scored = classifiers.ESTIMATORS["naive_bayes"]().fit(train).transform(test)
    ours = evaluation.classification_metrics(scored).first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    f1 = MulticlassClassificationEvaluator(metricName="f1").evaluate(scored)
    assert math.isclose(ours["accuracy"], acc) and math.isclose(ours["f1"], f1)


def test_clusters_are_nearest_centres(spark, sf_dir):
    rows, _ = jobs.sampled_rows(spark, sf_dir)
    train, test = jobs._split(rows, jobs.CLUSTER_SPLIT_SEED, "features")
    from revlens.operators import clustering

    model = clustering.fit_kmeans(train)
    centres = [np.array(c) for c in model.clusterCenters()]
    assigned = clustering.assign_clusters(model, test).select("features", "cluster").collect()
    assert len({r["cluster"] for r in assigned}) <= 5
    for r in assigned[:100]:
        v = r["features"].toArray()
        d = [float(((v - c) ** 2).sum()) for c in centres]
        assert d[r["cluster"]] <= min(d) + 1e-6


def test_run_table_records_parameters(spark, sf_dir):
    runs = {(r["run"], r["kind"], r["name"]): r["value"]
            for r in jobs.compare_models(spark, sf_dir).collect()}
    assert runs[("als", "param", "rank")] == 10 and runs[("als", "param", "regParam")] == 0.1
    assert runs[("random_forest", "param", "numTrees")] == 40
    assert runs[("kmeans", "param", "k")] == 5
    assert ("als", "metric", "rmse") in runs and ("kmeans", "metric", "silhouette") in runs


def test_estimates_within_bounds(spark, sf_dir):
    raw = raw_reviews(spark, sf_dir)
    exact = {r["category"]: r for r in raw.groupBy("category").agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("parent_asin").alias("p"))
        .collect()}
    for r in approx.approx_distinct_counts(raw).collect():
        e = exact[r["category"]]
        assert abs(r["users"] - e["u"]) <= 0.05 * e["u"]
        assert abs(r["products"] - e["p"]) <= 0.05 * e["p"]
    keyed = raw.filter(F.col("parent_asin").isNotNull())
    n = keyed.count()
    counts = {r["parent_asin"]: r["count"] for r in keyed.groupBy("parent_asin").count().collect()}
    listed = {r["parent_asin"]: r["reviews"] for r in approx.approx_top_products(raw).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * n} <= set(listed)
    assert all(counts[p] >= 0.009 * n and abs(c - counts[p]) <= 0.001 * n
               for p, c in listed.items())
    lengths = {}
    for r in raw.filter(F.col("text").isNotNull()).select(
            "category", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r["category"], []).append(r["n"])
    for r in approx.approx_length_percentiles(raw).collect():
        values = sorted(lengths[r["category"]])
        size = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first = values.index(v)
            last = size - 1 - values[::-1].index(v)
            assert first <= (q + 0.01) * size and last + 1 >= (q - 0.01) * size
