"""Where jobs keep what they write when no output folder is given, and Parquet outputs.

Scratch space comes from the cluster: the shared folder named by ``spark.checkpoint.dir`` (or set
with ``SparkContext.setCheckpointDir``). Only a session running in local mode, where every
executor shares one machine, gets a fresh local folder when none is configured; on a cluster a
missing setting is an error, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if none is configured."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bizhours-"))
        configured = sc.getCheckpointDir()
    if not configured:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/bizhours/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a typed Parquet folder at ``path``, replacing what is there."""
    df.write.mode("overwrite").parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for results that later steps read again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
