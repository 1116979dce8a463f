"""Documents whose word shingles overlap: an exact Jaccard join that returns linked groups.

The join runs in three steps.

1. *Routing.* Two sets above the similarity differ in few shingles. Shingles are dealt over one
   part more than that number, so a linked pair has a part in common, and a digest of the part's
   shingles routes both to the same place. Parts hold several shingles each, so documents that
   merely quote the same passage rarely meet. Small sets are routed by single shingles instead, by
   those that the fewest small sets have, and only where enough of their shingles are shared at all.
2. *Search.* Documents that may be linked are searched together with inverted lists: for the
   overlap T that a query needs, its shortest lists are merged and the other T - 1 are probed by
   binary search for the few documents found there; where that would cost more, all are merged.
   Where too many may be linked to be searched at once, they meet by turns.
3. *Groups.* Links join into components. Only links that connect two groups are kept, so copies
   by the thousand give a link each, not a link for every pair.

Sets of more than ``PARTS`` parts are routed by the first ``PARTS`` of them, and parts of a single
shingle are passed over. A linked pair has about a third of all parts in common, so it fails to meet
with a probability below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizhours.llm.components import components
from bizhours.llm.tables import mapped, stored
from bizhours.llm.words import STEP, mix, shingle_sets, slices

SMALL = 128  # sets up to this size are routed by single shingles
PARTS = 48
BLOCK = 500_000  # shingles searched together, 4 MB
TURNS = 3  # in which documents of crowded areas meet


def _bands() -> np.ndarray:
    """First set size of each band; sizes in a band share their number of parts."""
    edges = [SMALL + 1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 5 // 4 + 1)
    return np.array(edges)


def _parts(percent: int, edges: np.ndarray) -> np.ndarray:
    """Parts in each band: one more than the shingles by which linked sets can differ there."""
    return (100 - percent) * (edges[1:] - 1) // percent + 1


def _routes(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Digests such that any two linked sets have one in common, if one of them has more than ``SMALL`` shingles."""
    edges = _bands()
    parts = _parts(percent, edges)
    routes = []
    for own in sets:
        n, found = len(own), []
        scattered = mix(own + np.uint64(STEP)) if n else own
        # a link is found in the band of its larger set
        for band in range(max(np.searchsorted(edges, n, side="right") - 1, 0), np.searchsorted(edges, n * 100 // percent, side="right")):
            part = ((scattered >> np.uint64(32)) * np.uint64(parts[band]) >> np.uint64(32)).astype(np.int64)
            chosen = part < PARTS
            part, values = part[chosen], own[chosen]
            filled = np.flatnonzero(np.bincount(part, minlength=1) > 1)  # one shingle alone may come from a common passage
            # sums of up to 8000 numbers of 40 bits are exact as floating-point numbers
            high = np.bincount(part, (values >> np.uint64(24)).astype(float), 1)[filled].astype(np.uint64)
            low = np.bincount(part, (values & np.uint64((1 << 24) - 1)).astype(float), 1)[filled].astype(np.uint64)
            place = (filled + 1 + PARTS * (band + 1)).astype(np.uint64)
            found.append(mix(mix(high * np.uint64(STEP) + low) + place * np.uint64(STEP)))
        routes.append(np.concatenate(found) if found else own[:0])
    return routes


SETS = "doc_id long, n_shingles long, set1 long, set2 long, routes array<long>, small array<long>"


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its set, its routes, and the set itself if it is small."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        digests = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for seed in (1, 2)]
        yield pa.record_batch(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(d, pa.int64()) for d in digests),
                _lists(_routes(sets, percent)),
                _lists([s if len(s) <= SMALL else s[:0] for s in sets]),
            ],
            names=["doc_id", "n_shingles", "set1", "set2", "routes", "small"],
        )


def _rare_routes(sets: DataFrame, percent: int) -> DataFrame:
    """Routes of small sets (``a``, ``route``): any two that are linked have one in common.

    Sets are compared in one order of all shingles, those of the fewest sets first. Linked sets share
    so many that the first one in common is among the first few of each. Shingles of one set alone
    come before all others and lead nowhere, so only the rest is sorted.
    """
    small = sets.where(F.size("small") > 0).select(F.col("set1").alias("a"), "small").dropDuplicates(["a"])
    shingles = small.select("a", F.size("small").alias("n"), F.explode("small").alias("route"))
    met = shingles.groupBy("route").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = shingles.join(met.hint("merge"), "route").groupBy("a").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("sets", "route"))).alias("found"))
    needed = F.ceil(F.col("n") * percent / 100).cast("int")
    first = F.slice("found", F.lit(1), F.greatest(F.size("found") - needed + 1, F.lit(0)))
    return shared.select("a", F.explode(first.getField("route")).alias("route"))


def _load(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the text by its set."""
    for batch in slices(batches, "text"):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "area", "block", "blocks")), sets], names=["doc_id", "area", "block", "blocks", "shingles"])


def _gather(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges that begin at ``begins``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - lengths), lengths)


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets, by their positions: a T-occurrence search for each.

    Where ``sides`` holds two values, only sets of different sides are compared.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(m), sizes)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(lists, kind="stable")
    members = owner[order]
    keys = lists[order] * m + members  # ascending: binary search finds a document in a list
    lengths = np.bincount(lists)
    begins = np.cumsum(lengths) - lengths
    apart = len(np.unique(sides)) > 1
    group = np.arange(m)

    for x in range(m):
        own = lists[starts[x] : starts[x + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = -(-percent * len(own) // 100)
        short, long = own[: len(own) - needed + 1], own[len(own) - needed + 1 :]
        near, counts = np.unique(members[_gather(begins[short], lengths[short])], return_counts=True)

        keep = (sides[near] > sides[x] if apart else near > x) & (group[near] != group[x])
        keep &= 100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x])
        near, counts = near[keep], counts[keep]
        if not len(near):
            continue
        if len(near) * len(long) * 16 > lengths[long].sum():
            overlap = np.bincount(members[_gather(begins[own], lengths[own])], minlength=m)[near]
        else:
            probes = (long[:, None] * m + near[None, :]).ravel()
            at = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
            overlap = counts + (keys[at] == probes).reshape(len(long), len(near)).sum(axis=0)
        for y in near[100 * overlap >= percent * (sizes[near] + sizes[x] - overlap)]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                yield x, int(y)


def _search(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links found among the documents of one place."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids = rows["doc_id"].to_numpy()
    found = [(ids[x], ids[y]) for x, y in linked(sets, rows["side"].to_numpy(), percent)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _areas(members: DataFrame, turn: int = 0) -> DataFrame:
    """Where each document (``node``, with ``n`` shingles) is searched with others of its ``component``.

    Small components share an area; one of more than ``BLOCK`` shingles has its own, cut into blocks
    anew for each ``turn``.
    """
    members = members.where("node is not null").select("node", "n", "component")
    totals = members.groupBy("component").agg(F.sum("n").alias("total"))
    bins = -(-(totals.agg(F.sum("total")).first()[0] or 1) // BLOCK)
    shared = F.concat(F.lit("bin "), F.pmod(F.xxhash64("component"), F.lit(bins)))
    return (
        members.join(totals, "component")
        .withColumn("blocks", F.ceil(F.col("total") / BLOCK).cast("int"))
        .select(
            F.col("node").alias("doc_id"),
            F.when(F.col("blocks") == 1, shared).otherwise(F.col("component").cast("string")).alias("area"),
            F.pmod(F.xxhash64("node", F.lit(turn)), F.col("blocks")).cast("int").alias("block"),
            "blocks",
        )
    )


def _places() -> Column:
    """The places of a document in its area: every two blocks meet in one."""
    return F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.concat_ws(" ", "area", F.least("block", other), F.greatest("block", other)).alias("place"),
            F.col("block").alias("side"),
        ),
    )


def _found(placed: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each place (``doc_id``, ``shingles``, ``place``, ``side``)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _search(rows, percent)

    # written first: search and contraction would each hold a Python worker
    return stored(placed.groupBy("place").applyInPandas(search, "a long, b long"), "found-links")


def _by_turns(sets: DataFrame, routes: DataFrame, percent: int) -> DataFrame:
    """Links that connect the linked documents of crowded areas (``doc_id``, ``shingles``).

    If every two blocks of an area met, copies of a document would grow with the area. Here each
    document is in one place a turn, with others of one of its ``routes`` (``node``, ``n``, ``route``).
    A route is settled when its documents were all in one place, or are connected by now, as those of
    a large group of copies soon are. After ``TURNS``, documents are searched by each route left.
    """
    links = None
    for turn in range(TURNS):
        homes = routes.groupBy("node").agg(F.max("n").alias("n"), F.min_by("route", F.xxhash64("route", F.lit(turn))).alias("component"))
        areas = stored(_areas(homes, turn).select("doc_id", F.concat_ws(" ", "area", "block").alias("place")), "search-areas")
        found = _found(sets.join(areas, "doc_id").select("doc_id", "shingles", "place", F.lit(0).alias("side")), percent)
        links = links.union(found) if links else found
        groups = components(links).withColumnRenamed("node", "doc_id")
        now = areas.join(groups, "doc_id", "left").select(F.col("doc_id").alias("node"), "place", F.coalesce("component", "doc_id").alias("group"))
        left = routes.join(now, "node").groupBy("route").agg(F.expr("min(place) < max(place) and min(group) < max(group)").alias("open")).where("open")
        routes = stored(routes.join(left.select("route"), "route").select("node", "n", "route"), "routes-left")
        if routes.isEmpty():
            return links
    areas = stored(_areas(routes.withColumnRenamed("route", "component"), TURNS).distinct(), "search-areas")
    return links.union(_found(sets.join(areas, "doc_id").select("doc_id", "shingles", F.inline(_places())), percent))


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) linked by the overlap of their word shingles.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links, itself included. Texts that are null,
    empty or blank have no shingles and link with nothing. Rows that share an id count as one
    document; a row without an id has no component. An empty table gives no rows.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(mapped(columns, partial(_describe, size=words, percent=percent), SETS), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"))
    classes = stored(classes, "shingle-classes")

    routed = sets.select(F.col("set1").alias("a"), F.explode("routes").alias("route")).union(_rare_routes(sets, percent))
    met = routed.groupBy("route").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    routes = stored(routed.join(met, "route").select("a", "b", "route").distinct(), "routes")
    maybe = classes.join(components(routes.select("a", "b")).withColumnRenamed("node", "set1"), "set1")

    areas = stored(_areas(maybe), "search-areas")
    joined = columns.join(areas.hint("merge"), "doc_id")
    loaded = stored(mapped(joined, partial(_load, size=words), "doc_id long, area string, block int, blocks int, shingles binary"), "searched-sets")
    links = _found(loaded.where("blocks = 1").select("doc_id", "shingles", F.col("area").alias("place"), F.lit(0).alias("side")), percent)
    crowded = areas.where("blocks > 1").select(F.col("doc_id").alias("node"))
    if not crowded.isEmpty():
        own = classes.join(crowded, "node").select(F.col("set1").alias("a"), "node", "n")
        links = links.union(_by_turns(loaded.where("blocks > 1").select("doc_id", "shingles"), routes.join(own, "a").select("node", "n", "route"), percent))
    groups = components(links)
    return (
        sets.select("doc_id", "n_shingles", "set1", "set2")
        .join(classes, ["set1", "set2"], "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with one row for each component of ``groups``, as :func:`similar_documents` gives it.

    The document with the smallest id stays. Rows without an id stay; of rows that share an id, one
    stays.
    """
    dropped = stored(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeats = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(repeats)
