"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC dates, adaptive execution for runtime join
# choice (a broadcast only once the measured side is small) and skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a running session (runtime-settable keys)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "pricewise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and stored results.

    This is the folder the cluster names in ``spark.checkpoint.dir``. A local
    session without one uses its warehouse folder. On a cluster that folder may
    be each machine's own, so there the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = spark.conf.get("spark.sql.warehouse.dir")
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/pricewise-runs/{name}-{uuid.uuid4().hex}"
