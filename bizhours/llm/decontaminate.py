"""Documents that contain passages of a benchmark, found in a latent semantic space.

Documents are cut into short passages of words, weighted by TF-IDF. One pass over them collects
the sketch of a randomised singular value decomposition, summed over all tasks, from which each
word gets a place in a space of ``RANK`` dimensions. A second pass compares passages with benchmark
items by cosine there, long items piece by piece. Places that have a run of ``RUN`` words in common
with an item are candidates too, so that no copy word for word depends on the cosine. Candidates are
then read word by word: an item counts as contained if most of it is a common subsequence, or, as a
paraphrase, if much of it is and its answer (the last sentence) stands there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.words import BACK, slices, word_hashes
from bizhours.llm.tables import mapped

FEATURES = 1 << 14  # hashed words
RANK, SPARE = 64, 8
STEP = 10  # passages begin every so many words
PASSAGE = 4  # steps in a passage
SCALES = (2, 4)  # steps in the windows that are compared with items, powers of two
ITEMS = 10_000  # benchmark items searched for in one pass, and pieces compared at once
RUN = 5  # words in a row that make a place a candidate
NEAR, ALIKE = 0.6, 0.3  # least cosine in the latent space and in the random projection
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.9  # shares of an item, or its answer, in common order


def _steps(texts: pa.Array, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in rows of ``STEP`` (0: no word), and each text's first row; ``spare`` empty rows end each text."""
    words, starts = word_hashes(texts, plain=True)
    sizes = np.diff(starts)
    rows = np.concatenate([[0], np.cumsum(-(-sizes // STEP) + spare)])
    padded = np.zeros(rows[-1] * STEP, np.uint64)
    padded[np.arange(len(words)) + np.repeat(rows[:-1] * STEP - starts[:-1], sizes)] = words
    return padded.reshape(-1, STEP), rows


def _features(words: np.ndarray) -> np.ndarray:
    """Feature of each word; the last one stands for no word."""
    return np.where(words == 0, FEATURES, words & np.uint64(FEATURES - 1)).astype(np.int32)


def _passages(texts: pa.Array) -> np.ndarray:
    """Features of passages that follow each other, one passage a row."""
    steps, _ = _steps(texts)
    lacking = -len(steps) % PASSAGE
    return _features(np.pad(steps, ((0, lacking), (0, 0)))).reshape(-1, PASSAGE * STEP)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES + 1, np.int64)
    for batch in slices(batches, "text"):
        rows = np.sort(_passages(batch.column("text")), axis=1)
        first = np.ones(rows.shape, bool)
        first[:, 1:] = rows[:, 1:] != rows[:, :-1]
        found += np.bincount(rows[first], minlength=FEATURES + 1)
        found[-1] += len(rows) - np.count_nonzero(rows[:, -1] == FEATURES)  # ends up as the number of passages
    features = np.flatnonzero(found)
    yield pa.record_batch([pa.array(features), pa.array(found[features])], names=["feature", "n"])


def _directions() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES + 1, RANK + SPARE)).astype(np.float32)


def _sketch(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The partition's part of A'A times random directions, where A has a passage in each row."""
    omega, total = _directions(), np.zeros((RANK + SPARE, FEATURES + 1))
    for batch in slices(batches, "text"):
        rows = _passages(batch.column("text"))
        weights = idf[rows]
        weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-6)
        projected = np.zeros((len(rows), RANK + SPARE), np.float32)
        for i in range(rows.shape[1]):
            projected += weights[:, i, None] * omega[rows[:, i]]
        flat = rows.ravel()
        for d in range(RANK + SPARE):
            total[d] += np.bincount(flat, (weights * projected[:, d, None]).ravel(), FEATURES + 1)
    for d in range(RANK + SPARE):
        yield pa.record_batch([pa.array([d]), pa.array([total[d].astype(np.float32)], pa.list_(pa.float32()))], names=["direction", "sums"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for d, sums in zip(batch.column("direction").to_pylist(), batch.column("sums"), strict=True):
            totals[d] = totals.get(d, 0) + sums.values.to_numpy().astype(float)
    for d, total in totals.items():
        yield pa.record_batch([pa.array([d]), pa.array([total.astype(np.float32)], pa.list_(pa.float32()))], names=["direction", "sums"])


def latent_space(docs: DataFrame) -> np.ndarray:
    """Place of every hashed word, in the latent space and then in the random projection.

    The first is the word's weight times right singular vectors over singular values. The size depends on ``FEATURES`` and ``RANK`` alone, however many documents there are.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = mapped(texts, _frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(FEATURES + 1)
    frequencies[counts["feature"].to_numpy(int)] = counts["n"].to_numpy(float)
    idf = (np.log1p(max(frequencies[-1], 1) / (1 + frequencies)) ** 2).astype(np.float32)  # squared: rare words tell texts apart
    idf[-1] = 0

    # a sketch is as large for a small partition as for a large one: small ones are joined first
    parts = texts.rdd.getNumPartitions()
    joined = texts.coalesce(max(parts // 8, texts.sparkSession.sparkContext.defaultParallelism))
    sketch = "direction long, sums array<float>"
    summed = mapped(joined, partial(_sketch, idf=idf), sketch).repartition("direction").mapInArrow(_add_up, sketch)
    z = np.zeros((FEATURES + 1, RANK + SPARE))
    for row in summed.collect():
        z[:, row["direction"]] = row["sums"]
    # Nystrom form of the decomposition: A'A is z (omega' z)^-1 z'
    core = _directions().astype(float).T @ z
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(), 1e-12) * 1e-9
    factor = z @ (vectors[:, kept] / np.sqrt(values[kept]))
    right, singular, _ = np.linalg.svd(factor, full_matrices=False)
    rank = min(RANK, int((singular > singular[:1].max(initial=0) * 1e-6).sum()))
    latent = np.zeros((FEATURES + 1, RANK))
    latent[:, :rank] = right[:, :rank] / np.maximum(singular[:rank], 1e-12)
    return (idf[:, None] * np.hstack([latent, _directions()[:, :RANK]])).astype(np.float32)


@dataclass
class Item:
    """A benchmark item: its number, the words' places as bit masks, and where its answer begins."""

    item_id: int
    size: int
    answer: int
    masks: dict[int, int]

    def common(self, words: list[int]) -> tuple[float, float]:
        """Shares of the item and of its answer that are in the words, in order."""
        whole = self._subsequence(words, (1 << self.size) - 1, 0, self.size)
        if whole < PARAPHRASE or whole >= COPY:
            return whole, 0.0
        size = self.size - self.answer
        return whole, self._subsequence(words, (1 << size) - 1, self.answer, size)

    def _subsequence(self, words: list[int], full: int, shift: int, size: int) -> float:
        """Longest common subsequence over ``size``, with all places of the item in one integer."""
        row = full
        for word in words:
            mask = self.masks.get(word, 0) >> shift
            if mask:
                both = row & mask
                row = ((row + both) | (row - both)) & full
        return (size - row.bit_count()) / size


def _items(rows: list[tuple[int, str]]) -> tuple[list[Item], pa.Array]:
    texts = [text or "" for _, text in rows]
    # the answer is what follows the last sentence end before the text's own end
    questions = [re.sub(r"[^.?!\n]*[.?!\s]*\Z", "", text) for text in texts]
    words, starts = word_hashes(pa.array(texts, pa.string()), plain=True)
    before = np.diff(word_hashes(pa.array(questions, pa.string()), plain=True)[1])
    found, kept = [], []
    for i, (item_id, _) in enumerate(rows):
        own = words[starts[i] : starts[i + 1]].tolist()
        if own:
            masks: dict[int, int] = {}
            for place, word in enumerate(own):
                masks[word] = masks.get(word, 0) | 1 << place
            found.append(Item(item_id, len(own), int(before[i]) if before[i] < len(own) else 0, masks))
            kept.append(texts[i])
    return found, pa.array(kept, pa.string())


def _places(steps: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Sum of the words' places in each row."""
    features = _features(steps)
    places = space[features[:, 0]]
    for i in range(1, features.shape[1]):
        places += space[features[:, i]]
    return places


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _pieces(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each piece of the items, and its item; pieces are about as long as the widest window."""
    sizes = np.diff(rows)
    count = np.where(2 * sizes > 3 * SCALES[-1], -(-sizes // SCALES[-1]), 1)
    item = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return rows[item] + number * sizes[item] // count[item], item


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the ``RUN`` words from each word on."""
    n = max(len(words) - RUN + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(RUN):
        runs = runs * np.uint64(BACK) + words[i : i + n]
    return runs


class Runs:
    """The runs of each item that the fewest items have, to look up runs of documents."""

    def __init__(self, steps: np.ndarray, rows: np.ndarray) -> None:
        words, item = steps.ravel(), np.repeat(np.arange(len(rows) - 1), np.diff(rows) * STEP)
        runs = _runs(words)
        last = np.arange(len(runs)) + RUN - 1
        whole = (words[last] != 0) & (item[last] == item[: len(runs)])
        runs, item = runs[whole], item[: len(whole)][whole]
        _, same, count = np.unique(runs, return_inverse=True, return_counts=True)
        fewest = np.full(len(rows) - 1, len(runs) + 1)
        np.minimum.at(fewest, item, count[same])
        rare = np.flatnonzero(count[same] == fewest[item])
        rare = rare[np.argsort(runs[rare], kind="stable")]
        self.runs, self.items = runs[rare], item[rare]
        self.known = np.zeros(1 << 22, bool)  # by first bits, which rule out most runs at once
        self.known[self.runs >> np.uint64(42)] = True

    def find(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``steps`` where a known run begins, and the item that has it."""
        runs = _runs(steps.ravel())
        at = np.flatnonzero(self.known[runs >> np.uint64(42)])
        low, high = (np.searchsorted(self.runs, runs[at], side=side) for side in ("left", "right"))
        count = high - low
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at // STEP, count), self.items[np.repeat(low, count) + number]


def _find(batches: Iterator[pa.RecordBatch], space: np.ndarray, items: list[Item], texts: pa.Array) -> Iterator[pa.RecordBatch]:
    steps, rows = _steps(texts)
    runs, (begins, item_of) = Runs(steps, rows), _pieces(rows)
    targets = np.add.reduceat(_places(steps, space), begins, axis=0)
    latent, projected = np.ascontiguousarray(_unit(targets[:, :RANK]).T), _unit(targets[:, RANK:])
    for batch in slices(batches, "text"):
        steps, rows = _steps(batch.column("text"), spare=max(SCALES))
        windows, width = _places(steps, space), 1
        text_of = np.repeat(np.arange(len(batch)), np.diff(rows))
        near: dict[tuple[int, int], set[int]] = {}
        for r, i in zip(*(x.tolist() for x in runs.find(steps)), strict=True):
            near.setdefault((int(text_of[r]), i), set()).add(r)
        for scale in SCALES:
            while width < scale:
                windows[:-width] += windows[width:]
                width *= 2
            for at in range(0, len(windows), 4096):
                part = windows[at : at + 4096]
                lengths = np.sqrt(np.einsum("ij,ij->i", part[:, :RANK], part[:, :RANK]))[:, None]
                for first in range(0, len(item_of), ITEMS):
                    row, piece = np.nonzero(part[:, :RANK] @ latent[:, first : first + ITEMS] > NEAR * lengths)
                    piece += first
                    alike = np.einsum("ij,ij->i", _unit(part[row, RANK:]), projected[piece]) >= ALIKE
                    for r, i in zip((row[alike] + at).tolist(), item_of[piece[alike]].tolist(), strict=True):
                        near.setdefault((int(text_of[r]), i), set()).add(r)
        found = []
        for (text, i), windows_near in near.items():
            margin = items[i].size // STEP + 1
            best = (0.0, 0.0)
            for r in sorted(windows_near):
                if best[0] >= COPY:
                    break
                low, high = max(rows[text], r - margin), min(rows[text + 1], r + margin + SCALES[-1])
                words = steps[low:high].ravel().tolist()
                if len(items[i].masks.keys() & set(words)) >= PARAPHRASE * len(items[i].masks) * 0.8:
                    best = max(best, items[i].common(words))
            if best[0] >= COPY or (best[0] >= PARAPHRASE and best[1] >= ANSWER):
                found.append((text, items[i].item_id, best[0], "copy" if best[0] >= COPY else "paraphrase"))
        if found:
            text, item, share, kind = zip(*found, strict=True)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(text)).cast(pa.int64()), pa.array(item, pa.int64()), pa.array(share), pa.array(kind)],
                names=["doc_id", "item_id", "share", "kind"],
            )


LEAKS = "doc_id long, item_id long, share double, kind string"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that documents (``doc_id``, ``text``) contain.

    Returns a row for each document and item in it: ``doc_id``, ``item_id``, ``share`` (of the
    item's words that stand in the document in the same order) and ``kind`` (``copy`` or
    ``paraphrase``). White space, ASCII punctuation and the case of letters make no difference. Null or
    blank texts match nothing. Rows that repeat a document repeat its result. Items are searched
    for in blocks of ``ITEMS``, one pass over the documents for each block.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"))
    found = spark.createDataFrame([], LEAKS)
    space, block = None, []

    def search(rows: list[tuple[int, str]]) -> DataFrame:
        items, kept = _items(rows)
        return mapped(texts, partial(_find, space=space, items=items, texts=kept), LEAKS) if items else found.limit(0)

    for row in benchmark.select("item_id", F.lower("text").alias("text")).toLocalIterator():
        space = latent_space(texts) if space is None else space
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS:
            found, block = found.union(search(block)), []
    return found.union(search(block)) if block else found
