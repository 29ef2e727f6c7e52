"""Shared storage of the session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    On a cluster it raises when the setting is absent: intermediate tables
    must never land on a machine-local temporary folder.  A local-mode
    session without one gets a fresh temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: its own
        # temporary folder is as safe as any, and it is made fresh per session.
        path = tempfile.mkdtemp(prefix="chunkwise-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for this run."""
    return os.path.join(shared_dir(spark), f"chunkwise-{name}-{uuid.uuid4().hex[:12]}")
