"""Tables kept as immutable Parquet snapshots, for merges that replace much of a table at once.

Each merge writes a complete new snapshot of the table in its own folder, named by a version number
the caller chooses, and then appends that number to a small log. Readers take the highest logged
version. A snapshot whose write was cut short is never logged, so readers never see it. For many
small merges see :mod:`bizhours.streaming.layers`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("note", T.StringType())])


def data_dir(table_dir: str, version: int) -> str:
    return f"{table_dir}/data/v={version}"


def _log_dir(table_dir: str) -> str:
    return f"{table_dir}/log"


def create(spark: SparkSession, table_dir: str, schema: T.StructType | str = LOG_SCHEMA) -> None:
    """Make sure the table's log exists (an empty append), so readers never meet a missing path."""
    spark.createDataFrame([], schema).write.mode("append").parquet(_log_dir(table_dir))


def log(spark: SparkSession, table_dir: str, schema: T.StructType | str = LOG_SCHEMA) -> DataFrame:
    """Logged versions of the table (empty if none)."""
    try:
        return spark.read.schema(schema).parquet(_log_dir(table_dir))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def append_log(spark: SparkSession, table_dir: str, **entry: Column) -> None:
    """Add one row to the table's log."""
    spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in entry.items()]).write.mode("append").parquet(_log_dir(table_dir))


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest logged version, or None."""
    row = log(spark, table_dir).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read(spark: SparkSession, table_dir: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Rows of the latest (or a given) version; empty with ``schema`` if nothing is logged."""
    v = latest_version(spark, table_dir) if version is None else version
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(data_dir(table_dir, v))


def write_version(snapshot: DataFrame, table_dir: str, version: int, note: str = "") -> None:
    """Write a complete snapshot as ``version`` and log it."""
    spark = snapshot.sparkSession
    snapshot.write.mode("overwrite").parquet(data_dir(table_dir, version))
    append_log(spark, table_dir, version=F.lit(version).cast("long"), note=F.lit(note))
