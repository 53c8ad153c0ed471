"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session (``local[...]`` master, as in
tests) that names none gets a fresh local folder instead; on a cluster a
machine-local folder would not be shared by the executors, so a missing
setting is an error there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder on shared storage (HDFS, object store) "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tablewatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tablewatch-{label}-{uuid.uuid4().hex}"
