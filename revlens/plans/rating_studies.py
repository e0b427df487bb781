"""Jobs that judge and choose rating models: settings by validation error, hits of held-out products."""

from __future__ import annotations

import logging
import os
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluation, features, sampling
from revlens.operators.recommender import MAX_ITER, TOP_K, RatingModel, fewest_blocks, fit_als
from revlens.operators.reports import top_products, with_review_time
from revlens.plans.inputs import clean_rows
from revlens.plans.models import RatingSetup, rating_setup, run_records
from revlens.session import new_run_dir, stored
from revlens.sources.tables import write_table

log = logging.getLogger(__name__)

RANKS = (10, 20)
REGULARISATIONS = (0.1, 0.2, 0.4, 0.8)
VALIDATION_SEED = 45
FITS_AT_ONCE = 4
_TRIPLE = ["user_idx", "product_idx", "rating"]


def select_rating_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit eight settings, choose by validation error, save the chosen model; one row per setting.

    The chosen setting is fitted again on all training rows and measured on the
    test rows, which play no part before that.
    """
    return choose_setting(rating_setup(spark, tables_dir), out_dir or new_run_dir(spark, "chosen-rating-model"))


def choose_setting(setup: RatingSetup, run: str, ranks=RANKS, regularisations=REGULARISATIONS) -> DataFrame:
    """(rank, regularisation, validation_rmse, chosen, test_rmse) over all settings.

    The model is saved under ``run`` with its index tables, and every setting is
    recorded there as a run.  Without validation rows that can be scored, errors
    are null and the first setting by rank and falling regularisation is chosen.

    Each fit uses few blocks, which shuffles least; several settings are fitted side
    by side instead, so that the cluster is busy all the same.
    """
    spark = setup.train.sparkSession
    labelled = sampling.with_split(setup.train, (0.8, 0.2), VALIDATION_SEED, ("fit", "validate"), column="part")
    # Stored together, so that the joins below both are computed once; in order of users, ratings compress well.
    tested = setup.test.select(*_TRIPLE, F.lit("test").alias("part"))
    parts = stored(labelled.select(*_TRIPLE, "part").unionByName(tested).sortWithinPartitions("user_idx"), "settings")
    fit, validate, test = (parts.filter(F.col("part") == part).select(*_TRIPLE) for part in ("fit", "validate", "test"))
    train = parts.filter("part <> 'test'").select(*_TRIPLE)
    blocks = fewest_blocks(train.count())

    def error(model, rows: DataFrame) -> float | None:
        return evaluation.rmse(model.transform(rows)).first()["rmse"]

    def tried_setting(setting: tuple[int, float]) -> tuple[int, float, float | None]:
        return *setting, error(fit_als(fit, *setting, blocks=blocks), validate)

    with ThreadPool(FITS_AT_ONCE) as pool:
        tried = pool.map(inheritable_thread_target(spark)(tried_setting), list(product(ranks, regularisations)))
    best = min(tried, key=lambda t: (t[2] is None, t[2] or 0.0, t[0], -t[1]))
    model = fit_als(train, best[0], best[1], blocks=blocks)
    RatingModel(model, setup.user_index, setup.product_index).save(os.path.join(run, "rating_model"))
    rows = [(*setting, setting == best, error(model, test) if setting == best else None)
            for setting in tried]
    records = None
    for rank, reg, found, _, tested in rows:
        metrics = {"validation_rmse": found, "test_rmse": tested}
        record = run_records(spark, f"als-{rank}-{reg}", {"rank": rank, "regParam": reg, "maxIter": MAX_ITER},
                             {name: value for name, value in metrics.items() if value is not None})
        records = record if records is None else records.unionByName(record)
    write_table(records, os.path.join(run, "runs"))
    log.info("chosen rating model: rank %d, regularisation %s", *best[:2])
    return spark.createDataFrame(rows, "rank int, regularisation double, validation_rmse double, "
                                       "chosen boolean, test_rmse double")


def recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users' last reviewed product is recommended, by the model and by popularity."""
    return hit_rate(clean_rows(spark, tables_dir, ["user_id", "parent_asin", "rating", "ts_epoch"]))


def last_products(clean: DataFrame) -> DataFrame:
    """(user_id, parent_asin): the last product in time of every user with two products or more.

    Ties in time go to the later product code, as in the user's timeline.
    """
    timed = with_review_time(clean, by="user_id")
    last = F.max(F.when(F.col("review_time").isNotNull(), F.struct("review_time", "parent_asin")))
    return (timed.groupBy("user_id").agg(last.alias("last"), F.min("parent_asin").alias("low"),
                                         F.max("parent_asin").alias("high"))
            .filter("last IS NOT NULL AND low <> high").select("user_id", F.col("last.parent_asin")))


def hit_rate(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """(users, popular_hits, factor_hits) over the held-out last products.

    All rows of a user and the held-out product leave the training rows.  The
    model is fitted on the others; the popular list has the k products with most
    of them and is the same for everyone.
    """
    clean = stored(clean, "hit-rate-rows")
    held = stored(last_products(clean), "held-out")
    train = stored(clean.join(held, ["user_id", "parent_asin"], "left_anti"), "hit-rate-training")
    popular = top_products(train, k).select("parent_asin")
    popular_hits = held.join(F.broadcast(popular), "parent_asin", "left_semi").count()
    users, products = features.id_index(train, "user_id"), features.id_index(train, "parent_asin")
    factor_hits = 0
    if not train.isEmpty():
        triples = features.rating_triples(train, users, products)
        model = RatingModel(fit_als(features.training_rows(triples, _TRIPLE)), users, products)
        listed = model.recommend(held, k).select("user_id", "parent_asin")
        factor_hits = held.join(listed, ["user_id", "parent_asin"], "left_semi").count()
    return clean.sparkSession.createDataFrame([(held.count(), popular_hits, factor_hits)],
                                              "users long, popular_hits long, factor_hits long")
