"""Shared output folders for jobs.

Jobs that write tables, checkpoints or streams put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Each run takes a fresh sub-folder so reruns never clash, and a job
only ever removes folders it created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext.  Raises when
    neither is set, since a machine-local folder is wrong on a cluster.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return conf.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: set the SparkContext folder from the
    session setting when it has not been set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/marketlake/{job}/{uuid.uuid4().hex}"


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of ``job`` and read from there, for results
    that are used several times; unlike cached data, nothing stays in memory."""
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
