"""Where jobs keep what they write: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage).  Jobs that persist tables, models or streaming state
without an explicit location put them under it.  Only a local session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="creditlab-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the work root for one run's output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fixed_location(spark: SparkSession, name: str) -> str:
    """A stable location under the work root, shared by jobs of this session."""
    return f"{work_root(spark)}/{name}"
