"""Session settings and the shared folder jobs write their working tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and working tables.

    Read from ``spark.checkpoint.dir``, the folder every executor can reach.
    Only a local session without that setting gets a fresh temporary folder
    of its own, which is then set as its checkpoint folder; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="searchlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under :func:`shared_dir` for one job run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to a fresh folder under :func:`shared_dir` and read back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
