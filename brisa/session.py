"""Spark session settings and the shared work folder.

Jobs that write (loads, staging, work tables, stream checkpoints) do so under
the shared folder the cluster names in ``spark.checkpoint.dir``, never under a
machine-local temporary folder, so a lost executor or a restarted driver finds
every intermediate table again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "brisa", **extra: str) -> SparkSession:
    """A session with the library's settings; ``extra`` settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
