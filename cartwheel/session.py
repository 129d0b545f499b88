"""Session construction and the shared work folder.

Jobs that write tables (feature tables, archives, checkpoints) put them under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage on a cluster; only a local session may fall back to a fresh
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without a checkpoint setting keeps its work folder.
LOCAL_ROOT_CONF = "cartwheel.localWorkDir"


def build_session(master: str = "local[*]", app: str = "cartwheel",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session is
    local, a new temporary folder is made and registered; on a cluster an
    unset setting is an error, because executors need a shared path.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    master = spark.sparkContext.master
    if not root and (not master.startswith("local") or master.startswith("local-cluster")):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = root or spark.conf.get(LOCAL_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    root = tempfile.mkdtemp(prefix="cartwheel-")
    spark.conf.set(LOCAL_ROOT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
