"""Session helpers: a tuned SparkSession for local runs and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock (all log times are UTC), adaptive
# execution for skewed keys and small shuffles, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "reelscope", **conf) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder); falls back to
    the SQL warehouse folder, which a cluster also keeps on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/reelscope/{name}-{uuid.uuid4().hex[:12]}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a folder under the shared root when none is set."""
    if _context_checkpoint_dir(spark):
        return
    named = spark.conf.get("spark.checkpoint.dir", None)
    folder = named or f"{shared_root(spark)}/reelscope/checkpoints"
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        if not named:
            spark.conf.set("spark.checkpoint.dir", folder)
