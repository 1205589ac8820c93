"""Where jobs keep checkpoints and intermediate tables.

The shared folder is the one the cluster names in spark.checkpoint.dir (or the
SparkContext checkpoint directory). Only a local session without one gets a
fresh temporary folder, since a machine-local folder means nothing to a
cluster's executors.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/farelens/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed once and kept in the cluster's shared checkpoint folder, with
    its partitions and their row order."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
