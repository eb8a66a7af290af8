"""Spark session settings and shared storage locations.

Every job in the library runs on a plain ``SparkSession``.  The helpers here
pin the settings the jobs rely on (UTC session time, adaptive execution) and
resolve the shared folders used for checkpoints and warehouse tables from the
session itself, so the same code runs on a laptop and on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "pitchside.warehouse.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pitchside",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    sc = _context(spark)
    value = sc.getConf().get(key, None) if sc is not None else None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset the
    folder falls back to a subfolder of the SQL warehouse directory, which a
    cluster keeps on shared storage as well, and it is set as the context's
    checkpoint folder so ``DataFrame.checkpoint`` can use it.
    """
    root = _conf(spark, CHECKPOINT_CONF)
    if root is None:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables the ingest jobs write."""
    root = _conf(spark, WAREHOUSE_CONF)
    if root is None:
        root = checkpoint_root(spark) + "/pitchside_warehouse"
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
