"""Where jobs keep the tables they write.

Jobs write layer tables, run folders and stream checkpoints under the
shared folder named by ``spark.checkpoint.dir``, which on a cluster must be
a distributed file system every executor can reach.  Layers have one
fixed folder each, in which every run adds a folder of its own; other work
takes a new folder per call.  No job ever removes or overwrites files it did
not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def layer_root(spark: SparkSession, name: str) -> str:
    """The one folder in which all runs of layer ``name`` are published."""
    return f"{checkpoint_root(spark)}/crashflow/layers/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/crashflow/{name}/{uuid.uuid4().hex}"
