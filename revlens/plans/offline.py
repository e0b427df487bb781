"""The offline chain: ingest, profile, clean, build features, train and compare models.

Each stage reads the previous stage's written output, so a stage can be
rerun on its own and a failure leaves completed stages in place.  The
ingest is the re-runnable one: it does nothing when a complete raw table
exists.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import cleaning, features, reports
from revlens.plans.models import compare_model_runs
from revlens.sources.feed import read_raw_table, resume_ingest
from revlens.sources.tables import drop_row_identity, log_schema, read_reviews, write_table

log = logging.getLogger(__name__)


def run_offline_chain(spark: SparkSession, landing_dir: str, work_dir: str) -> DataFrame:
    """Run all stages under ``work_dir``; return (stage, path, rows) per stage."""
    paths = {name: os.path.join(work_dir, name) for name in
             ("raw", "quarantine", "profile", "clean", "feature_model", "features", "models")}
    stages = []

    ingested = resume_ingest(spark, landing_dir, paths["raw"], paths["quarantine"])
    stages.append(("ingest", paths["raw"], ingested.agg(F.sum("rows")).first()[0] or 0))

    raw = read_raw_table(spark, paths["raw"])
    log_schema(raw, "raw reviews")
    write_table(reports.table_profile(raw), paths["profile"])
    stages.append(("profile", paths["profile"], spark.read.parquet(paths["profile"]).count()))

    identified = read_raw_table(spark, paths["raw"], row_identity=True)
    write_table(drop_row_identity(cleaning.clean_reviews(identified)), paths["clean"])
    clean = read_reviews(spark, paths["clean"])
    stages.append(("clean", paths["clean"], clean.count()))

    featurizer = features.ReviewFeaturizer.fit(clean)
    featurizer.save(paths["feature_model"])
    write_table(featurizer.transform(clean), paths["features"])
    stages.append(("features", paths["features"], spark.read.parquet(paths["features"]).count()))

    # The ingest numbers every loaded line, so review_id seeds samples and splits.
    runs = compare_model_runs(spark, clean, paths["models"], featurizer, identity=("review_id",))
    stages.append(("models", paths["models"], runs.count()))
    for stage in stages:
        log.info("stage %s wrote %s (%d rows)", *stage)
    return spark.createDataFrame(stages, "stage string, path string, rows bigint")
