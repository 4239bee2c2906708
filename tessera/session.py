"""Session helpers: where jobs keep intermediate and output files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream progress and written tables below it, so it must be
    a folder every executor can reach (HDFS, S3, a shared mount). It is read from the
    session and never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, e.g. ``work_path(spark, "tags", "top")``."""
    return "/".join([checkpoint_root(spark), "tessera", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for one run below the checkpoint root; never reused."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def freeze(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a derived table feeds several passes (a design matrix read by the solver
    and then scored), so the upstream work runs once and a lost executor does not force
    a recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
