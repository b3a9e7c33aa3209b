"""Session settings and the shared folder for stored tables and checkpoints.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``; that setting is read from the session and
only filled in here when it is missing on a local session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local session without the setting a fresh folder is made and
    registered; on a cluster the setting is required, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tradelake-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tradelake/{name}-{uuid.uuid4().hex[:12]}"
