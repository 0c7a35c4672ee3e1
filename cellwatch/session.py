"""Spark session and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and coalesces or
# splits partitions from runtime sizes; the session time zone is pinned so that
# zoneless timestamps print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cellwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables there to cut long lineages; the folder must be
    visible to every executor, so a machine-local default is never invented here.
    """
    context = spark.sparkContext
    in_use = context._jsc.sc().getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or (in_use.get() if in_use.isDefined() else None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    # Spark opens a new subfolder each time the folder is set, so it is set once.
    if not in_use.isDefined():
        context.setCheckpointDir(folder)
    return folder


def store_in_place(df: DataFrame) -> DataFrame:
    """Checkpoint a table so that Spark still knows by which key its rows are partitioned.

    Adaptive execution settles partitions as it runs, so a table stored under it
    counts as unpartitioned and is shuffled again by every window and join.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cellwatch/{name}-{uuid.uuid4().hex[:12]}"
