"""Passages that documents share, word for word or with small changes.

Each document keeps a sample of its runs of ``RUN`` words, the smallest hash in every ``WINDOW``
runs in a row, so any two texts with ``RUN + WINDOW - 1`` words in common share a seed. A seed names
the first document that has it; the seeds that a later document shares with one earlier document are
chained where they follow each other in both, at a cost for gaps, with a Fenwick tree over the
earlier positions. The words around each chain are then aligned, which gives the passage's exact
ends and how much of it agrees. A seed in a third of all documents costs each of them one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.tables import mapped, sent, stored
from bizhours.llm.words import STEP, mix, slices, word_hashes

RUN, WINDOW = 12, 16
GAP = 0.01  # cost of a word between two seeds, in seeds
JUMP = 100  # words between two seeds of a chain, at most
MARGIN = 64  # words read around a chain


def seeds(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sampled runs of all texts, and the word where each begins."""
    n = max(len(words) - RUN + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(STEP) + words[i : i + n]
    runs = mix(runs)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    runs[text[:n] != text[RUN - 1 :][:n]] = np.uint64(2**64 - 1)  # runs over the end of a text
    if n == 0:
        return runs, np.empty(0, np.int64)
    padded = np.append(runs, np.full(WINDOW - 1, 2**64 - 1, np.uint64))
    smallest = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).argmin(axis=1) + np.arange(n)
    chosen = np.unique(smallest)
    chosen = chosen[runs[chosen] != np.uint64(2**64 - 1)]
    return runs[chosen], chosen


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words, starts = word_hashes(batch.column("text"))
        hashes, places = seeds(words, starts)
        text = np.searchsorted(starts, places, side="right") - 1
        yield pa.record_batch(
            [batch.column("doc_id").take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array((places - starts[text]).astype(np.int32))],
            names=["doc_id", "seed", "place"],
        )


def chains(mine: list[int], theirs: list[int]) -> list[list[int]]:
    """Seeds that follow each other in both documents, as lists of their numbers.

    Seeds come in ascending order of ``mine``. Each joins the best chain that ends before it in
    both documents, as long as that is worth more than the gap costs.
    """
    order = {place: i + 1 for i, place in enumerate(sorted(set(theirs)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(order) + 1)
    score, back, waiting = [], [], []

    for i, (x, y) in enumerate(zip(mine, theirs, strict=True)):
        while waiting and mine[waiting[0]] < x:  # seeds at the same place can't follow each other
            j = waiting.pop(0)
            entry, at = (score[j] + GAP * (mine[j] + theirs[j]), j), order[theirs[j]]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (float("-inf"), -1), order[y] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain, j = best[0] - GAP * (x + y), best[1]
        joins = j >= 0 and gain > 0 and x - mine[j] <= JUMP and y - theirs[j] <= JUMP
        score.append(1 + gain if joins else 1.0)
        back.append(j if joins else -1)
        waiting.append(i)

    found, used = [], set()
    for i in sorted(range(len(mine)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = back[i]
        if chain:
            found.append(chain[::-1])
    return found


CHAINS = "doc_id long, other_id long, low int, high int, other_low int, other_high int, mine array<int>, theirs array<int>"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents; the rows of a pair follow each other."""
    pair, mine, theirs, found = None, [], [], []

    def close() -> None:
        for chain in chains(mine, theirs) if pair else []:
            x, y = [mine[i] for i in chain], [theirs[i] for i in chain]
            found.append((*pair, max(x[0] - MARGIN, 0), x[-1] + RUN + MARGIN, max(y[0] - MARGIN, 0), y[-1] + RUN + MARGIN, x, y))

    def out() -> pa.RecordBatch:
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.list_(pa.int32())] * 2
        columns = list(zip(*found, strict=True)) or [[]] * 8
        return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in CHAINS.split(", ")])

    for batch in batches:
        for doc, other, x, y in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "other_id", "place", "other_place")), strict=True):
            if (doc, other) != pair:
                close()
                pair, mine, theirs = (doc, other), [], []
                if len(found) >= 5000:
                    yield out()
                    found.clear()
            if not mine or (mine[-1], theirs[-1]) != (x, y):  # repeated rows of a document repeat its seeds
                mine.append(x)
                theirs.append(y)
    close()
    yield out()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted ranges of each document."""
    for batch in slices(batches, "text"):
        words, starts = word_hashes(batch.column("text"))
        for row, ranges in enumerate(batch.column("ranges").to_pylist()):
            own = words[starts[row] : starts[row + 1]]
            columns = [[batch.column("doc_id")[row].as_py()] * len(ranges), [r["low"] for r in ranges], [r["high"] for r in ranges], [own[r["low"] : r["high"]].tobytes() for r in ranges]]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["doc_id", "low", "high", "words"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for word in b.tolist():
        both = row & masks.get(word, 0)
        row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How far two texts go on alike: words count 1, differences cost 4."""
    n = min(len(a), len(b))
    if not n:
        return 0
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -4))
    return int(gain.argmax()) + 1 if gain.max() > 0 else 0


def align(a: np.ndarray, b: np.ndarray, mine: list[int], theirs: list[int]) -> tuple[int, int, int, int, float]:
    """Begin and end of the passage in ``a`` and in ``b``, and the share of its words that agree.

    ``mine`` and ``theirs`` are where the chain's seeds begin in each.
    """
    before = _reach(a[: mine[0]][::-1], b[: theirs[0]][::-1])
    x, y = mine[-1] + RUN, theirs[-1] + RUN
    after = _reach(a[x:], b[y:])
    common, at, to = 0, mine[0] - before, theirs[0] - before
    for i, j in [*zip(mine, theirs, strict=True), (x + after, y + after)]:  # piece by piece between seeds
        common += _common(a[at:i], b[to:j])
        at, to = i, j
    low, high, other_low, other_high = mine[0] - before, x + after, theirs[0] - before, y + after
    return low, high, other_low, other_high, common / max(high - low, other_high - other_low)


PASSAGES = "doc_id long, start int, n_words int, other_id long, other_start int, other_words int, agreement double"


def _align(batches: Iterator[pa.RecordBatch], least: int, agreement: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            a, b = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["other_words"], np.uint64)
            low, high, other_low, other_high, share = align(a, b, [x - row["low"] for x in row["mine"]], [y - row["other_low"] for y in row["theirs"]])
            if high - low >= least and share >= agreement:
                found.append((row["doc_id"], row["low"] + low, high - low, row["other_id"], row["other_low"] + other_low, other_high - other_low, share))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
        columns = list(zip(*found, strict=True)) or [[]] * 7
        yield pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in PASSAGES.split(", ")])


def shared_passages(docs: DataFrame, least: int = 50, agreement: float = 0.8) -> DataFrame:
    """Passages of documents (``doc_id``, ``text``) that an earlier document has as well.

    Earlier means a smaller id. Returns ``doc_id``, ``start`` and ``n_words`` (which words), the
    same for the earlier document as ``other_id``, ``other_start`` and ``other_words``, and
    ``agreement``, the share of words that both have in the same order. Passages have at least
    ``least`` words and ``agreement``. Of several earlier documents, the first to have a seed is
    named, so parts of one passage may name different ones. Null and short texts share nothing;
    rows without an id are left out; rows that share an id are taken for one document.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_seeds = stored(mapped(texts, _seeds, "doc_id long, seed long, place int"), "seeds")
    first = all_seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    first = first.where("first.doc_id < last").select("seed", F.col("first.doc_id").alias("other_id"), F.col("first.place").alias("other_place"))
    shared = all_seeds.join(first, "seed").where("other_id < doc_id").select("doc_id", "other_id", "place", "other_place")
    ordered = shared.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "place", "other_place")
    chained = stored(ordered.mapInArrow(_chain, CHAINS), "chains")

    own = chained.select("doc_id", "low", "high")
    ranges = own.union(chained.select("other_id", "other_low", "other_high")).distinct()
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    cut = stored(mapped(texts.join(sent(stored(ranges, "ranges")), "doc_id"), _cut, "doc_id long, low int, high int, words binary"), "range-words")
    other = cut.select(*(F.col(c).alias(f"other_{c.removeprefix('doc_')}") for c in cut.columns))
    return (
        chained.join(cut, ["doc_id", "low", "high"])
        .join(other, ["other_id", "other_low", "other_high"])
        .mapInArrow(partial(_align, least=least, agreement=agreement), PASSAGES)
        .distinct()  # repeated rows of a document find the same passages
    )
