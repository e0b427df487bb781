"""Session settings and the shared work folder.

Jobs that write intermediate tables (the clean table, saved models, run
records, stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors; a local
temporary folder would not survive the loss of the machine that wrote it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC time and adaptive execution, which picks
# broadcast or sort-merge joins from measured sizes and splits skewed
# partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "revlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; review times are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all machines share.

    Spark fixes that setting when the session starts.  A local session may
    leave it out: a fresh local folder then takes its place.  On a cluster a
    missing setting is an error, since no other folder is known to be shared.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir")
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured
    if context.getCheckpointDir() is None:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("start the session with spark.checkpoint.dir set to a folder "
                             "that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder for one run of one job; its first writer creates it."""
    return f"{shared_dir(spark).rstrip('/')}/revlens-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor, with no
    lineage behind them and without computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
