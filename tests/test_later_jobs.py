"""Saved models in later sessions, choice of rating models and hit rates."""

import os

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from revlens.operators import features, recommender
from revlens.plans import later_jobs, rating_studies
from revlens.plans.models import RatingSetup
from revlens.session import new_run_dir

LABELS = [*later_jobs.CLASSIFIERS]


@pytest.fixture(scope="module")
def saved(spark, sf_dir):
    run = new_run_dir(spark, "test-text-models")
    later_jobs.save_text_models(spark, sf_dir, run)
    return run


def test_saved_models_label_held_out_reviews_as_before(spark, sf_dir, saved):
    held_out = spark.read.parquet(f"{saved}/pred_logistic_regression").dropDuplicates(["review_id"])
    reviews = (spark.read.parquet(f"{sf_dir}/reviews.parquet").dropDuplicates(["review_id"])
               .withColumnRenamed("review_id", "line_id"))
    labelled = later_jobs.label_reviews(reviews.select("line_id", "user_id", "parent_asin", "text"), saved)
    both = held_out.join(labelled, held_out["review_id"] == labelled["line_id"]).collect()
    assert len(both) == held_out.count() > 50
    assert all((row["prediction"] == 1.0) == row["logistic_regression"] for row in both)
    assert all(row["cluster"] in range(5) for row in both)


def test_equal_texts_get_equal_labels_and_strangers_no_cluster(spark, sf_dir, saved):
    known = features.ReviewFeaturizer.load(spark, f"{saved}/feature_model")
    user, product = known.user_index.first()["id"], known.product_index.first()["id"]
    # Made-up deliveries.
    rows = [(1, user, product, "Great quality, I LOVE it"), (2, "nobody", product, "great quality, i love it"),
            (3, user, None, "Great quality, I LOVE it"), (4, None, None, None), (5, user, product, "")]
    lines = spark.createDataFrame(rows, "line_id long, user_id string, parent_asin string, text string")
    found = {row["line_id"]: row for row in later_jobs.label_reviews(lines, saved).collect()}
    assert len(found) == 5
    for name in LABELS:
        assert found[1][name] == found[2][name] == found[3][name] and found[4][name] == found[5][name]
    assert [found[i]["cluster"] is None for i in range(1, 6)] == [False, True, True, True, False]


def test_new_texts_are_not_broadcast(spark, saved):
    # Made-up deliveries.  Spark estimates so few rows to be small enough for any broadcast.
    lines = spark.createDataFrame([(1, "u", "p", "good")], "line_id long, user_id string, parent_asin string, text string")
    plan = later_jobs.label_reviews(lines, saved)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [line_id" in plan


def test_labels_meet_arrival_times_without_a_broadcast(spark):
    # Made-up labels.
    labelled = spark.createDataFrame([(1, 1.0), (2, 0.0)], ["line_id", later_jobs.KEYWORD_RULE])
    arrivals = spark.createDataFrame([(1, "monday"), (2, "tuesday")], ["line_id", "received_at"])
    joined = later_jobs.with_arrival(labelled, arrivals)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(row) for row in joined.collect()) == [(1, True, "monday"), (2, False, "tuesday")]


def test_weekly_accuracy_counts_lines(spark):
    # Made-up labels: Monday 2 October to Monday 9 October 2023.
    rows = [("2023-10-02 00:00:00", 5.0, True, True, False, True), ("2023-10-08 23:59:59", 2.0, True, False, False, True),
            ("2023-10-09 00:00:00", 4.0, True, True, True, False)]
    names = [*LABELS, later_jobs.KEYWORD_RULE]
    table = spark.createDataFrame(rows, ["received_at", "rating", *names]).withColumn(
        "received_at", F.to_timestamp("received_at"))
    heldout = spark.createDataFrame([(name, 0.5) for name in names], "model string, heldout_accuracy double")
    found = {(str(r["week"]), r["model"]): (r["reviews"], r["positive_share"], r["accuracy"])
             for r in later_jobs.weekly_accuracy(table, heldout).collect()}
    assert len(found) == 8
    assert [found["2023-10-02", name] for name in names] == [(2, 0.5, 0.5), (2, 0.5, 1.0), (2, 0.5, 0.5), (2, 0.5, 0.5)]
    assert found["2023-10-09", later_jobs.KEYWORD_RULE] == (1, 1.0, 0.0)


def planted(spark):
    # Made-up ratings: users and products of two kinds, five stars where the kinds agree.
    rows = [(f"u{u}", f"p{p:02}", 5.0 if u % 2 == p % 2 else 1.0, u * 100 + p, 10 ** 12 + 1 + (u * 31 + p * 17) % 97)
            for u in range(40) for p in range(30) if (u * 7 + p * 3) % 4]
    return spark.createDataFrame(rows, "user_id string, parent_asin string, rating float, review_id long, ts_epoch long")


def test_setting_is_chosen_by_validation_error_alone(spark):
    run = new_run_dir(spark, "test-settings")
    setup = RatingSetup(planted(spark))
    rows = rating_studies.choose_setting(setup, run, ranks=(2, 3), regularisations=(0.1, 5.0)).collect()
    [chosen] = [row for row in rows if row["chosen"]]
    assert len(rows) == 4 and chosen["validation_rmse"] == min(row["validation_rmse"] for row in rows)
    assert chosen["regularisation"] == 0.1 and chosen["test_rmse"] < 1
    assert all(row["test_rmse"] is None for row in rows if not row["chosen"])
    setup.test = setup.test.withColumn("rating", F.lit(-50.0))
    again = rating_studies.choose_setting(setup, run, ranks=(2, 3), regularisations=(0.1, 5.0)).collect()
    assert [row[:4] for row in again] == [row[:4] for row in rows]
    assert spark.read.parquet(f"{run}/runs").select("run").distinct().count() == 4
    assert os.path.isdir(f"{run}/rating_model/user_index")


def test_settings_are_fitted_in_few_blocks(spark, monkeypatch):
    models = []

    def fit(*args, **kwargs):
        models.append(recommender.fit_als(*args, **kwargs))
        return models[-1]

    monkeypatch.setattr(rating_studies, "fit_als", fit)
    rating_studies.choose_setting(RatingSetup(planted(spark)), new_run_dir(spark, "test-blocks"), (2,), (0.1, 5.0))
    assert [model.userFactors.rdd.getNumPartitions() for model in models] == [2, 2, 2]
    size = recommender.RATINGS_PER_BLOCK
    assert [recommender.fewest_blocks(n) for n in (0, 2 * size, 2 * size + 1, 9 * size)] == [2, 2, 3, 9]


def test_hit_rate_holds_out_the_last_product(spark):
    rows = planted(spark)
    extra = [("single", "p01", 5.0, 1, 5), ("single", "p01", 4.0, 2, 9), ("untimed", "p01", 5.0, 3, None),
             ("untimed", "p02", 5.0, 4, None), ("new", "only once", 5.0, 5, 9), ("new", "p01", 5.0, 6, 3)]
    clean = rows.union(spark.createDataFrame(extra, rows.schema))
    by_user: dict = {}
    for row in clean.collect():
        by_user.setdefault(row["user_id"], []).append(row)
    held = {user: max((r["ts_epoch"], r["parent_asin"]) for r in mine if r["ts_epoch"] is not None)[1]
            for user, mine in by_user.items()
            if len({r["parent_asin"] for r in mine}) > 1 and any(r["ts_epoch"] is not None for r in mine)}
    assert {r["user_id"]: r["parent_asin"] for r in rating_studies.last_products(clean).collect()} == held
    counts: dict = {}
    for user, mine in by_user.items():
        for row in mine:
            if held.get(user) != row["parent_asin"]:
                counts[row["parent_asin"]] = counts.get(row["parent_asin"], 0) + 1
    popular = sorted(counts, key=lambda p: (-counts[p], p))[:10]
    found = rating_studies.hit_rate(clean).first()
    assert found["users"] == len(held) == 41
    assert found["popular_hits"] == sum(product in popular for product in held.values())
    assert 0 < found["factor_hits"] <= 40


def test_unknown_customers_are_not_known_ones(spark, sf_dir):
    rows = later_jobs.recommend_unknown_customers(spark, sf_dir).collect()
    lists: dict = {}
    for row in rows:
        lists.setdefault(row["user_id"], {})[row["rank"]] = row["score"]
    assert lists and all(sorted(ranks) == list(range(1, 11)) for ranks in lists.values())
    assert all(ranks[i] >= ranks[i + 1] for ranks in lists.values() for i in range(1, 10))
