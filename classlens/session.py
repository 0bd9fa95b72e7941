"""Session helpers: the shared work folder and results kept in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their own tables under it."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return "/".join([work_root(spark), "classlens", *parts, uuid.uuid4().hex])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, with its lineage cut.

    Use it when several branches of one job read the same expensive result:
    they then read the written copy instead of recomputing it, and a lost
    executor costs a re-read rather than a re-run.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession) + "/classlens/rdd-checkpoints")
    return df.checkpoint(eager=True)
