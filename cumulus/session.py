"""Session construction and the shared workspace folder.

Jobs that persist intermediate tables (snapshots, versions, bucketed tables,
stream checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so written
tables survive the loss of any executor.  Each job run takes a fresh
sub-folder, so runs never read each other's partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_SUBDIR = "cumulus"


def build_session(app_name: str = "cumulus", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are read without a zone, so the session zone is pinned to UTC
    to keep calendar dates and epoch-aligned windows independent of the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return f"{workspace_root(spark)}/{WORKSPACE_SUBDIR}/{job}/run-{uuid.uuid4().hex}"
