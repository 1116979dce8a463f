"""Merge batches of reviews, one at a time, into a stored table of positive cool vote totals.

The totals live in a layered table (see :mod:`bizhours.streaming.layers`), so a merge writes the
batch's own totals and now and then joins them to earlier ones. The table's log records, for every merged batch, its name and the version
it produced. Merging a batch whose name is
already logged does nothing, and a merge that stopped before it was logged is redone from the
same previous version, so a rerun resumes with the first unmerged batch and never counts a batch
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.operators.coolness import coolness_totals
from bizhours.streaming import layers
from bizhours.streaming.jobs import TOTALS

KEYS = ["business_id"]


def create_store(spark: SparkSession, store_dir: str) -> None:
    """Prepare a totals store for merges; harmless on a store that already has merges."""
    layers.create(spark, store_dir)


def merged_batches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Names of the batches merged so far, with the version each produced (one row per merge)."""
    return layers.log(spark, store_dir).select(F.col("note").alias("batch"), "version")


def read_ledger(spark: SparkSession, store_dir: str) -> dict[str, int]:
    """Merged batch names and the version each produced (one small row per merge)."""
    return {r["batch"]: int(r["version"]) for r in merged_batches(spark, store_dir).collect()}


def merge_batch(reviews: DataFrame, store_dir: str, batch: str, ledger: dict[str, int] | None = None) -> bool:
    """Add the positive cool votes of one batch of review rows to the stored totals.

    Returns False, changing nothing, when ``batch`` was merged before. A caller that is the
    store's only writer may pass the ledger it read once (see :func:`read_ledger`); it is kept up
    to date here, which saves reading the log before every merge.
    """
    spark = reviews.sparkSession
    if ledger is None:
        ledger = read_ledger(spark, store_dir)
    if batch in ledger:
        return False
    version = max(ledger.values(), default=0) + 1
    layers.upsert(coolness_totals(reviews), store_dir, KEYS, version, note=batch, combine=F.sum)
    ledger[batch] = version
    return True


def read_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored totals after the last merge."""
    return layers.read(spark, store_dir, TOTALS, KEYS, combine=F.sum)
