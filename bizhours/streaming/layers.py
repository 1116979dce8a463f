"""Keyed tables kept as layers of changes, so that most upserts write little more than they change.

Each upsert adds a layer, an immutable Parquet folder named by a version number that the caller
chooses (a micro-batch id, a merge count). The newest row of a key counts, or all its rows are
combined. A new layer first takes in the newest layers before it, as long as they hold no more upserts than
it does so far. After n upserts there are thus at most about log n layers, and each row has been
written about log n times at most.

A small log says which layers make up each version. Writing version ``n`` always starts from the
highest logged version below ``n``, so repeating a write (a micro-batch replayed after a failure, a
rerun after a stop) gives the same layer: nothing is lost or counted twice. A layer whose write was
cut short is never logged, so readers never see it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.streaming import snapshots

#: Log of a table: layers have the newest first.
LOG = "version long, note string, layers array<struct<version: long, upserts: long>>"
Combine = Callable[[str], Column]  # an aggregate of a column, such as its sum


def create(spark: SparkSession, table_dir: str) -> None:
    """Make sure the table's log exists, so readers never meet a missing path."""
    snapshots.create(spark, table_dir, LOG)


def log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logged versions of the table (empty if none)."""
    return snapshots.log(spark, table_dir, LOG)


def _layers(spark: SparkSession, table_dir: str, below: int | None) -> list[Row]:
    versions = log(spark, table_dir)
    if below is not None:
        versions = versions.where(F.col("version") < below)
    last = versions.orderBy(F.desc("version")).first()
    return last["layers"] if last else []


def _as_one(layers: Sequence[DataFrame], keys: Sequence[str], combine: Combine | None) -> DataFrame:
    """One row for each key of all layers, which have the newest first."""
    if len(layers) == 1:
        return layers[0]
    columns = layers[0].columns
    rows = reduce(DataFrame.unionByName, (layer.withColumn("_age", F.lit(age)) for age, layer in enumerate(layers)))
    if combine:
        return rows.groupBy(*keys).agg(*[combine(c).alias(c) for c in columns if c not in keys]).select(columns)
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*columns), "_age").alias("_row")).select("_row.*")


def read(
    spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str], below: int | None = None, combine: Combine | None = None
) -> DataFrame:
    """Rows of the latest version (below ``below`` if given); empty with ``schema`` if nothing is logged.

    ``combine`` as in :func:`upsert`.
    """
    found = [spark.read.schema(schema).parquet(snapshots.data_dir(table_dir, x["version"])) for x in _layers(spark, table_dir, below)]
    return _as_one(found, keys, combine) if found else spark.createDataFrame([], schema)


def upsert(changes: DataFrame, table_dir: str, keys: Sequence[str], version: int, note: str = "", combine: Combine | None = None) -> None:
    """Version ``version``: the one before it with the rows of ``changes`` replacing theirs by key.

    With ``combine``, values of a key are combined with those it has instead. ``changes`` has one row
    for each key; null is a key of its own. They are computed once, by the write: a micro-batch computed
    twice would update the stream's state twice.
    """
    spark = changes.sparkSession
    taken, upserts, kept = [changes], 1, list(_layers(spark, table_dir, below=version))
    while kept and kept[0]["upserts"] <= upserts:
        older = kept.pop(0)
        taken.append(spark.read.schema(changes.schema).parquet(snapshots.data_dir(table_dir, older["version"])))
        upserts += older["upserts"]
    _as_one(taken, keys, combine).write.mode("overwrite").parquet(snapshots.data_dir(table_dir, version))
    layers = [(version, upserts), *((x["version"], x["upserts"]) for x in kept)]
    listed = F.array(*[F.struct(F.lit(v).cast("long").alias("version"), F.lit(n).cast("long").alias("upserts")) for v, n in layers])
    snapshots.append_log(spark, table_dir, version=F.lit(version).cast("long"), note=F.lit(note), layers=listed)
