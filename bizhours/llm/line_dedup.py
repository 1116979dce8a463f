"""Removing blocks of lines that an earlier document has already.

From every line, the shortest run of lines that is long enough to count is hashed, once down and once
up. Every line of a block that counts is in such a run of the block. A run that several documents
share names the first of them, and each later document is paired with the first documents of its
runs, so a run that a third of all documents have costs each of them one pair. The two documents of a
pair are aligned by patience diff: lines that occur once in both are anchors, the longest run of
anchors in common order stays, and equal lines next to anchors join them. Aligned blocks go from the
later document, and so do shared runs that stand in another order there. A header in which a date or
a name was changed is one block: its equal lines go, however short, and the changed line stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.tables import mapped, sent, stored
from bizhours.llm.words import BACK, STEP, mix

BLANK = r"[\x20\x09-\x0D]+"


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places of equal entries in ``a`` and ``b``, ascending in both."""
    aligned, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a = {x for x, n in Counter(a[a0:a1]).items() if n == 1}
        count_b = Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if count_b[b[j]] == 1 and b[j] in once_a}
        anchors = _longest_ascending([(i, place[a[i]]) for i in range(a0, a1) if a[i] in place])
        for i, j in anchors:
            todo.append((a0, i, b0, j))
            aligned.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            todo.append((a0, a1, b0, b1))
    return sorted(aligned)


def _longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second places ascend as well."""
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(last[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(j)
            last.append(n)
        else:
            tops[pile], last[pile] = j, n
    found, n = [], last[-1] if last else -1
    while n >= 0:
        found.append(pairs[n])
        n = back[n]
    return found[::-1]


def blocks_to_drop(lines: list, earlier: list, least: int, gap: int = 0) -> list[int]:
    """Places of the aligned blocks in ``lines`` that have a run of at least ``least`` characters.

    Both lists have (place, hash, characters) of the lines that other documents share. A block goes
    on over up to ``gap`` lines in a row that are not aligned, in either document; a run does not.
    """
    aligned = [(lines[i][0], earlier[j][0], lines[i][2]) for i, j in patience([x[1] for x in lines], [x[1] for x in earlier])]
    found, block, run, longest = [], [], 0, 0
    for n, (place, other, size) in enumerate(aligned):
        step = max(place - aligned[n - 1][0], other - aligned[n - 1][1]) if n else 1
        if step > gap + 1:
            found += block if longest >= least else []
            block, longest = [], 0
        run = run + size if step == 1 else size
        block.append(place)
        longest = max(longest, run)
    return found + (block if longest >= least else [])


def shortest_runs(sizes: np.ndarray, block: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the shortest runs with ``least`` characters, down and up from every line.

    ``block`` numbers the lines that follow each other, in ascending order; a run stays in one block.
    """
    total, n = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(sizes))
    down = np.searchsorted(total, total[:-1] + max(least, 1))
    up = np.searchsorted(total, total[1:] - max(least, 1), side="right") - 1
    low, high = np.concatenate([n, up]), np.concatenate([down, n + 1])
    inside = (low >= 0) & (high <= len(sizes))
    low, high = low[inside], high[inside]
    inside = block[low] == block[high - 1]
    low, high = np.unique(np.stack([low[inside], high[inside]]), axis=1)
    return low, high


def _runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Hash and places of the shortest runs that count in each document's shared lines."""
    for batch in batches:
        lines, doc = batch.column("lines").flatten(), pc.list_parent_indices(batch.column("lines")).to_numpy()
        place, hashes, sizes = (pc.struct_field(lines, name).to_numpy() for name in ("place", "hash", "size"))
        block = np.cumsum(np.concatenate([[0], (np.diff(doc) != 0) | (np.diff(place) != 1)])[: len(doc)])
        low, high = shortest_runs(sizes, block, least)
        sums = np.zeros(len(doc) + 1, np.uint64)
        np.cumsum(mix(hashes.view(np.uint64)) * np.multiply.accumulate(np.full(len(doc), STEP, np.uint64)), out=sums[1:])
        run = mix((sums[high] - sums[low]) * np.multiply.accumulate(np.full(len(doc), BACK, np.uint64))[low])
        own = pa.array(doc[low])
        yield pa.record_batch(
            [batch.column("doc_id").take(own), batch.column("text_hash").take(own), pa.array(run.view(np.int64)), pa.array(place[low]), pa.array(place[high - 1])],
            names=["doc_id", "text_hash", "run", "low", "high"],
        )


def drop_repeated_blocks(docs: DataFrame, least: int = 100, gap: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the line blocks that an earlier document has.

    Earlier means a smaller id. Lines are equal up to runs of ASCII white space; blank lines are
    passed over. A block counts if lines in a row have ``least`` characters together; up to ``gap``
    changed lines in a row may stand between it and further equal lines that go with it. Returns
    ``doc_id``, ``text`` with the blocks removed, and ``dropped_lines``. One row per row of
    ``docs``: null text stays null, a whole copy becomes empty, and rows that share an id or have
    none are not compared with each other.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(x, BLANK, " ")).alias("words")))
    lines = F.transform(
        F.filter(numbered, lambda x: x["words"] != ""),
        lambda x, i: F.struct(i.alias("place"), F.xxhash64(x["words"]).alias("hash"), F.length(x["words"]).alias("size"), x["line"].alias("line")),
    )
    known = docs.where("doc_id is not null and text is not null")
    hashed = stored(known.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")).distinct(), "line-hashes")

    each = hashed.select("doc_id", "text_hash", F.inline("lines"))
    common = each.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = each.join(common.select("hash"), "hash")
    lined = shared.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("place", "hash", "size", "line"))).alias("lines"))
    lined = stored(lined, "shared-lines")
    earlier = lined.groupBy("doc_id").agg(F.min_by("lines", "text_hash").alias("earlier")).withColumnRenamed("doc_id", "first")

    runs = stored(mapped(lined, partial(_runs, least=least), "doc_id long, text_hash long, run long, low int, high int"), "line-runs")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    pairs = runs.join(first.select("run", "first"), "run").where("first < doc_id")
    pairs = pairs.groupBy("doc_id", "text_hash", "first").agg(F.collect_list(F.struct("low", "high")).alias("runs"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            dropped = []
            for own, other, runs in zip(rows["lines"], rows["earlier"], rows["runs"], strict=True):
                number = {x["place"]: x["line"] for x in own}
                mine = [(x["place"], x["hash"], x["size"]) for x in own]
                found = set(blocks_to_drop(mine, [(x["place"], x["hash"], x["size"]) for x in other], least, gap))
                found.update(p for run in runs for p in range(run["low"], run["high"] + 1))
                dropped.append([number[p] for p in sorted(found)])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "dropped": dropped})

    dropped = (
        pairs.join(lined, ["doc_id", "text_hash"])
        .join(earlier, "first")
        .select("doc_id", "text_hash", "lines", "earlier", "runs")
        .mapInPandas(align, "doc_id long, text_hash long, dropped array<int>")
        .where(F.size("dropped") > 0)
        .groupBy("doc_id", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("dropped"))).alias("dropped"))
    )
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("dropped", i))
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .join(sent(stored(dropped, "dropped-lines")), ["doc_id", "text_hash"], "left")
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"),
        )
    )
