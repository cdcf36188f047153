"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "stockpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the reports are tuned for.

    AQE stays on so that shuffle partitions are coalesced for small inputs and
    skewed partitions are split for large ones; the session time zone is UTC
    because all calendar months in the reports are UTC months.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; the value is
    read from the session.  Only a local-mode session that names none gets a
    fresh local folder; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="stockpulse-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the checkpoint root for intermediate tables of one job."""
    return os.path.join(checkpoint_root(spark), name)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run, below the shared checkpoint root."""
    import uuid
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
