"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, AQE for runtime re-planning (broadcast
# of small sides after measuring them, coalescing and skew splitting), table jobs that
# share the cluster evenly, and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "lakesync", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``.

    When the session names none (a laptop or a test), a private folder is made and set
    as the context's checkpoint folder, so ``DataFrame.checkpoint`` and this function
    agree for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        # The context names a per-application subfolder; job state goes beside it.
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        root = tempfile.mkdtemp(prefix="lakesync-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/lakesync/{purpose}-{uuid.uuid4().hex[:12]}"
