"""Session construction and the shared work folder.

Jobs that cut lineage (range ranks, sequential control arms) or persist
intermediate tables (trained models, merged histories) write under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local-mode session without it gets a fresh temporary
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "audience_engine",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, configuring it if needed.

    ``spark.checkpoint.dir`` wins. Without it, a local-mode session gets a new
    temporary folder; a cluster session raises, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="audience-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", configured)
        except Exception:
            pass  # a core setting may be read-only at run time; the context setting below suffices
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The shared folder itself, which later applications find again.

    Spark's own checkpoint folder inside it has a new name in each application.
    """
    checkpoint_dir(spark)
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path under the shared work folder: a new one, or with ``unique=False`` the same in every application."""
    root = os.path.join(checkpoint_dir(spark) if unique else shared_dir(spark), "work")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if unique else name
    return os.path.join(root, leaf)
