"""Session helpers: where jobs keep durable intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and exported files go below it, so
    every executor (and a restarted driver) can reach them.  A local session
    without the setting gets a fresh private folder, registered as its
    checkpoint directory; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local context (Spark Connect)
        sc = None
    if root:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="reconcile-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a named job."""
    return f"{shared_root(spark)}/reconcile/{name}-{uuid.uuid4().hex[:12]}"
