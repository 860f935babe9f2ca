"""Where jobs keep the files they write when the caller names no location.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can reach it and lost executors can be replaced without
losing outputs.  Only a local-mode session without that setting gets a fresh
private folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; cluster jobs need a shared folder for their outputs"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"
