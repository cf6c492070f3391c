"""Where jobs keep their stores and stream checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Each run takes its
own sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoCheckpointDir(RuntimeError):
    """The session names no checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoCheckpointDir("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shopflow/{job}-{uuid.uuid4().hex}"
