"""Scratch space for jobs that write intermediate or target tables.

On a cluster every executor must see the folder, so the jobs use the shared
folder named by `spark.checkpoint.dir`. Only in local mode, where that
setting is often unset, is a fresh local folder taken and registered as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; jobs write "
            "their scratch tables and stream checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="barforge-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")
