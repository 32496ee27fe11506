"""Where jobs write their outputs, checkpoints and quarantined rows.

Jobs that write tables (medalist tables, collections, quarantines, stream
state) put them under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh temporary folder of its own; on a cluster the
setting is required, because a machine-local folder is not visible to the
other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="podium-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/podium/{purpose}-{uuid.uuid4().hex}"
