"""Connected components of a table of links, by contraction within tasks and repeated joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.tables import mapped, stored

TOGETHER = 1_000_000  # links contracted at once in a task
LINKS = "a long, b long"


def contract(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as stars: every node but the smallest of each, and that smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root != root[root]).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def stars() -> pa.RecordBatch:
        a, b = (np.concatenate([batch.column(name).to_numpy() for batch in held]) for name in "ab")
        return pa.record_batch([pa.array(side, pa.int64()) for side in contract(a, b)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= TOGETHER:
            yield stars()
            held, size = [], 0
    if held:
        yield stars()


def _contracted(links: DataFrame) -> DataFrame:
    return stored(mapped(links, _contract, LINKS), "links")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour, or only larger ones."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def _on_least(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
    return _contracted(stored(hung.where("a <> b").distinct(), "links"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of a link.

    ``links`` has the long columns ``a`` and ``b``; links with a null, or of a node with itself, count
    for nothing. A node's smaller neighbours are hung onto the smallest of them first, so that a node
    with very many links is in few tasks. Each task contracts the links it holds into stars. Then
    large-star and small-star steps join the stars of different tasks, until every node points at its
    component's smallest: each step hangs a node's neighbours onto the smallest of them, so even a
    chain of n links needs about log n rounds. Links stay in Spark tables throughout, written after
    each round.
    """
    downward = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = _on_least(stored(downward.distinct(), "links"))
    while not _all_stars(stars):
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        above = least.select(F.col("a").alias("b"), "least")
        stars = _on_least(stars.join(above, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct())
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(stars.select("b", "b").distinct())
