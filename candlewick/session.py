"""Session settings and shared storage locations.

Every entry point pins the session time zone to UTC: all instants in the
bar tables are UTC, and New York local time is only derived explicitly.
Tables the jobs write (marts, the bar store, staging copies) live below the
folder the cluster names in ``spark.checkpoint.dir``, which is shared by all
executors and survives the loss of any of them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder already set
    on the SparkContext). A job never invents a machine-local folder: if the
    cluster names none, it stops with an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def mart_dir(spark: SparkSession, base_dir: str) -> str:
    """The lasting folder of the marts built from the tables in ``base_dir``."""
    base_dir = base_dir.rstrip("/")
    digest = hashlib.sha256(base_dir.encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/candlewick/marts/{base_dir.rsplit('/', 1)[-1]}-{digest}"


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/candlewick/{purpose}-{uuid.uuid4().hex[:12]}"
