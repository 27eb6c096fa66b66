"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Tables, quarantine folders and streaming checkpoints written by the jobs go
under the folder the session names in ``spark.checkpoint.dir`` (or the
SparkContext's checkpoint directory), never under a machine-local temporary
folder: on a cluster every executor must see them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    On a cluster the session must name one (``spark.checkpoint.dir``); in
    local mode, where every task runs on this machine, a missing setting is
    filled with a new temporary folder, also used for checkpoints.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-local-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/feedlens/{job}/{uuid.uuid4().hex}"
