"""Session settings the jobs rely on: where to checkpoint and write scratch state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder that reliable checkpoints go to.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session, where the driver machine is the whole cluster,
    gets a fresh temporary folder when neither is set; a cluster session
    without one is an error, since executors need a folder they all share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smallarea-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/smallarea-{name}-{uuid.uuid4().hex}"
