"""Near copies by SuperMinHash: signatures, bands, exact checks and union-find grouping.

1. *Signatures.* Each shingle draws a random order of the ``REGISTERS`` registers, and offers the
   register in its i-th place i plus a fraction; registers keep the least offer. Ranks of one shingle
   exclude each other, which makes the share of equal registers a better estimate of the similarity
   than independent hashes. Once all registers of a document are below i + 1, later places cannot
   change them, and its shingles stop.
2. *Bands.* Documents that agree in all registers of a band meet. Those whose signatures are alike
   enough form families; in buckets of more than ``BUCKET`` all do. A linked pair shares no band, or
   is less alike than ``ALIKE``, with a probability below one in a hundred thousand.
3. *Checks.* A family's shingle sets are compared exactly. A set that is found linked is no longer
   looked for, so copies by the thousand take a search each, not one for every pair.

A family of more than ``SHARE`` shingles is dealt over several tasks. Its first member goes to all of
them, which joins what they find; then every set outside the family's largest group goes to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.components import components
from bizhours.llm.tables import mapped, stored
from bizhours.llm.words import STEP, mix, shingle_sets, slices

REGISTERS = 96
ROWS = 4  # registers in a band
ALIKE = 0.6  # least share of equal registers within a family, for a similarity of 0.8
BUCKET = 2048
SHARE = 2_000_000
NO_ID = -(1 << 63)  # stands for a missing id where rows are joined


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``REGISTERS`` 64-bit numbers for each set of hashes; all ones for an empty set."""
    found = np.full((len(sets), REGISTERS), ~np.uint64(0))
    flat, owner = found.ravel(), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    hashes = np.concatenate([*sets, np.empty(0, np.uint64)])
    order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(hashes), 1))
    for place in range(REGISTERS):
        if not len(hashes):
            break
        drawn = mix(hashes + np.uint64((place + 1) * STEP % (1 << 64)))
        other = place + ((drawn >> np.uint64(32)) % np.uint64(REGISTERS - place)).astype(np.int64)
        row = np.arange(len(hashes))
        register = order[row, other]
        order[row, other] = order[:, place]
        np.minimum.at(flat, owner * REGISTERS + register, np.uint64(place << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        going = (found.max(axis=1) >= np.uint64((place + 1) << 32))[owner]
        hashes, owner, order = hashes[going], owner[going], order[going]
    return found


def _digest(sets: list[np.ndarray], seed: int) -> np.ndarray:
    return np.array([int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)


SETS = "doc_id long, n_shingles long, node long, sketch binary, bands array<long>"


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document: size and digest of its set, a byte of each register, and its bands."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        registers = signatures(sets)
        bands = np.zeros((len(sets), REGISTERS // ROWS), np.uint64)
        for row in range(ROWS):
            bands = mix(bands * np.uint64(STEP) + registers[:, row::ROWS])
        bands += np.arange(bands.shape[1], dtype=np.uint64)
        columns = [
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(_digest(sets, 1)),
            pa.array([row.tobytes() for row in mix(registers).astype(np.uint8)], pa.binary()),
            pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_shingles", "node", "sketch", "bands"])


def _together(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Consecutive rows that agree in their first columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return (list(own) for _, own in groupby(rows, lambda row: row[:keys]))


def _spread(n: int, near) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``near(one, others)`` says is linked, each found once."""
    left = np.arange(n)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            hit = near(one, left)
            yield from ((one, int(other)) for other in left[hit])
            reached += left[hit].tolist()
            left = left[~hit]


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pair[side] for pair in pairs], pa.int64()) for side in (0, 1)], names=["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a bucket whose signatures are alike, from rows of bucket, node and sketch."""
    for own in _together(batches, 1):
        sketches = np.frombuffer(b"".join(row[2] for row in own), np.uint8).reshape(len(own), -1)
        found = _spread(len(own), lambda one, others: (sketches[others] == sketches[one]).mean(axis=1) >= ALIKE)
        yield _links([(own[x][1], own[y][1]) for x, y in found])


def _load(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace the text by its set, unless it belongs to another row with the same id."""
    for batch in slices(batches, "text"):
        sets = shingle_sets(batch.column("text"), size)
        own = batch.drop_columns("text").append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
        yield own.filter(pa.array(_digest(sets, 1) == batch.column("node").to_numpy()))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each part of a family, from rows of family, part, node and set."""
    for own in _together(batches, 2):
        sizes = np.array([len(row[3]) // 8 for row in own])
        _, shingles = np.unique(np.frombuffer(b"".join(row[3] for row in own), np.uint64), return_inverse=True)
        starts, held = np.cumsum(sizes) - sizes, np.zeros(len(shingles), bool)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            mine = shingles[starts[one] : starts[one] + sizes[one]]
            held[mine] = True
            lengths = sizes[others]
            ends = np.cumsum(lengths)
            theirs = shingles[np.repeat(starts[others] - (ends - lengths), lengths) + np.arange(ends[-1])]
            shared = np.add.reduceat(held[theirs], ends - lengths, dtype=np.int64)
            held[mine] = False
            return 100 * shared >= percent * (lengths + len(mine) - shared)

        yield _links([(own[x][2], own[y][2]) for x, y in _spread(len(own), near)])


def _families(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets that may be linked."""
    banded = classes.select("node", F.explode("bands").alias("bucket"))
    met = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1")
    meeting = stored(banded.join(met, "bucket"), "buckets")
    sketched = meeting.where(F.col("n") <= BUCKET).join(classes.select("node", "sketch"), "node").select("bucket", "node", "sketch")
    alike = mapped(sketched.repartition("bucket").sortWithinPartitions("bucket"), _alike, "a long, b long")
    return components(stored(alike.union(meeting.where(F.col("n") > BUCKET).select("node", "first")), "alike"))


def _checked(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among ``members`` (``key``, ``node``, ``family``, ``parts``, ``everywhere``), by their whole sets."""
    own = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
    part = F.explode(F.when(F.col("everywhere"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(own)).alias("part")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text").join(members.hint("merge"), "key").select("family", "parts", "everywhere", "node", "text")
    sets = mapped(texts, partial(_load, size=size), "family long, parts long, everywhere boolean, node long, shingles binary")
    dealt = sets.select("family", part, "node", "shingles").repartition("family", "part").sortWithinPartitions("family", "part")
    return stored(mapped(dealt, partial(_linked, percent=percent), "a long, b long"), "checked-links")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) whose sets of ``words``-word shingles are alike.

    Two documents link when the sets have a Jaccard similarity of at least ``percent`` / 100, which
    should not be below 0.8. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest id reachable over links, itself included, and ``kept``, whether the
    two ids are the same. Texts that are null, empty or blank have no shingles and link with nothing.
    Rows that share an id are compared each by its own text; where no row of a group has an id,
    ``component_id`` is null and all its rows are kept. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(mapped(docs, partial(_describe, size=words), SETS), "signatures")
    classes = sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.max("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "signature-classes")
    families = _families(classes).select("node", F.col("component").alias("family"))
    totals = classes.select("node", "n", F.coalesce("least", F.lit(NO_ID)).alias("key")).join(families, "node")
    parts = totals.groupBy("family").agg(F.ceil(F.sum("n") / SHARE).alias("parts"))
    members = stored(totals.join(parts, "family").select("key", "node", "family", "parts", (F.col("node") == F.col("family")).alias("everywhere")), "family-members")

    links = _checked(docs, members, words, percent)
    groups = components(links)
    large = members.where("parts > 1")
    if not large.isEmpty():
        grouped = stored(large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "large-families")
        most = grouped.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        again = grouped.join(most, "family").withColumn("everywhere", F.col("component") != F.col("main")).select(members.columns)
        groups = components(links.union(_checked(docs, again, words, percent)))

    named = classes.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    known = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "node").join(named.join(least, "component").select("node", "component_id"), "node")
    found = known.select("doc_id", "n_shingles", "component_id").union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
