"""Session construction and shared run settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on.

    Every job formats and compares instants in UTC, so the session zone is
    pinned.  Adaptive execution stays on so shuffle partitions coalesce and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and intermediate snapshots go there, so
    every executor can reach them and they survive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/tessera/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))
