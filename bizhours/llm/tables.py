"""Tables written between the steps of a job, so that a lost executor costs one step at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.sinks.storage import fresh_dir

BATCH = "2m"  # rows handed to Python at once


def mapped(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` in batches of about ``BATCH``, a setting that stays with the session.

    Spark's own batches of 64 MB exist several times over, in the executor's memory beside its heap
    and in each of its Python workers.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back from there."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent(df: DataFrame, rows: int = 1_000_000, size: int = 1 << 26) -> DataFrame:
    """``df``, marked to be sent to every executor if it has at most ``rows`` rows and ``size`` bytes as JSON."""
    n, total = df.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if n <= rows and (total or 0) <= size else df
