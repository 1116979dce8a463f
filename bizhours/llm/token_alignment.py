"""Two tokenizers side by side: which ids cover the same bytes, and how common each pair of ids is.

Tokens of both that overlap in bytes are linked. How many documents hold a pair of linked ids is
counted over the whole corpus, by external counting:

1. Each task aligns its documents and keeps (pair, document, links) records in memory. Every
   ``RUN`` bytes of text it sorts them by pair and cuts them by the first id's last bits into
   ``PLACES`` zstd runs, each with a head: its pairs and how many of the run's documents have them.
2. The heads of a place, ``TOGETHER`` at a time, are merged through a heap into one with the counts
   of all, again and again until one is left.
3. Counts and runs of each place meet. The pairs of a first id stand together, so its highest count
   is at hand, and every run sends its documents their sums back. Only ``TOGETHER`` runs meet in a
   task here as well, so the documents of a very common id do not wait in one.

Neither tokenizer joins a letter to a blank after it. Texts are therefore aligned by stretches that
begin with such a blank, and each task remembers the stretches that it has seen lately.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from heapq import merge
from itertools import chain, compress, count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.tables import mapped, stored
from bizhours.llm.words import slices

RUN = 1 << 23  # bytes of text whose records are sorted together
PLACES = 32
TOGETHER = 256  # runs of a place that meet in a task
KNOWN = 1 << 27  # bytes of alignments that a task remembers
STRETCH = re.compile(r" (?:[^ ]+|(?<=\s) | \Z)*")  # up to a blank that follows none, unless it is the last character
PAIR = 1 << 32  # a pair of ids as one number: first id times this, plus the second


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [c for c in range(256) if c not in printable]
    return {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(others)}


class Aligner:
    """Aligns texts as split by a byte-level tokenizer file and by a piece model with byte fallback."""

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.first, self.second = Tokenizer.from_file(bytes_path), SentencePieceProcessor(model_file=pieces_path)
        self.first.encode_special_tokens = True
        symbols = byte_symbols()
        entries = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(symbols[c] for c in x) if all(c in symbols for c in x) else x.encode() for x in entries]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        # stretches stand alone only if no piece goes on after a blank inside it
        self.apart = not any(re.search(r"[^▁]▁", x) for x in pieces)
        self.first_sizes, self.second_sizes = (np.array(list(map(len, side))) for side in (self.first_bytes, self.second_bytes))
        self.digits = np.array([str(i) for i in range(max(len(entries), len(pieces)))], object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}  # number of each stretch, -1 if its tokens do not spell it out
        self.groups: list[str] = []  # and by number: its ids by group,
        self.sizes = array("q")  # its tokens of both sides, groups and links,
        self.pairs = array("q")  # and the linked ids of all stretches
        self.held = 0

    def learn(self, new: list[str]) -> None:
        """Align stretches, all at once: their bytes one after the other are one long text."""
        first = [x.ids for x in self.first.encode_batch_fast(new, add_special_tokens=False)]
        second = self.second.encode([part[1:] for part in new], num_threads=1)
        one, two = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        good = [b"".join(map(one, x)) == part.encode() == b"".join(map(two, y)) for part, x, y in zip(new, first, second, strict=True)]
        numbers = count(len(self.groups))
        self.known.update((part, next(numbers) if fine else -1) for part, fine in zip(new, good, strict=True))
        first, second = list(compress(first, good)), list(compress(second, good))
        if not first:
            return

        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second)]
        tokens = [np.array(list(map(len, side))) for side in (first, second)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip((self.first_sizes, self.second_sizes), ids, strict=True)]
        parts = ends[0][np.cumsum(tokens[0]) - 1]
        every = np.sort(np.concatenate(ends), kind="stable")
        last = np.append(every[1:] != every[:-1], True)
        cuts = every[~last]  # where tokens of both sides end

        # groups in order, each with the first side's tokens before the second's
        side = np.repeat([0, 1], list(map(len, ids)))
        order = np.argsort(np.searchsorted(cuts, np.concatenate(ends)) * 2 + side, kind="stable")
        side, done = side[order], np.isin(np.concatenate(ends)[order], parts)
        turn = np.append(side[1:] != side[:-1], True)
        marks = np.array([",", "|", ";", "\n"], object)[turn * (1 + side + (side & done))]
        written = np.stack([self.digits[np.concatenate(ids)[order]], marks], axis=1)
        self.groups += "".join(written.ravel().tolist()).split("\n")[:-1]

        # a link begins wherever a token of either side does
        begins = np.append(0, every[last][:-1])
        left, right = (i[np.searchsorted(e, begins, side="right")] for i, e in zip(ids, ends, strict=True))
        self.pairs.frombytes((left * PAIR + right).tobytes())
        groups, links = np.bincount(np.searchsorted(parts, cuts)), np.bincount(np.searchsorted(parts, begins, side="right"))
        self.sizes.frombytes(np.stack([*tokens, groups, links], axis=1).tobytes())
        self.held += sum(map(len, new)) + 250 * len(new) + 8 * len(begins)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For each text its tokens of both sides, groups and links, and its ids by group; then all linked pairs.

        Texts that are null or empty or not spelled out have none.
        """
        if self.held > KNOWN:
            self.forget()
        cut = [[] if not text else STRETCH.findall(" " + text) if self.apart else [" " + text] for text in texts]
        self.learn(list(set(chain.from_iterable(cut)) - self.known.keys()))
        numbers = [list(map(self.known.__getitem__, parts)) for parts in cut]
        numbers = [[] if -1 in own else own for own in numbers]
        groups = [";".join(map(self.groups.__getitem__, own)) for own in numbers]

        sizes = np.array(self.sizes).reshape(-1, 4)
        flat = np.fromiter(chain.from_iterable(numbers), np.int64)
        links, before = sizes[flat, 3], np.cumsum(sizes[:, 3]) - sizes[:, 3]
        at = np.repeat(before[flat] - (np.cumsum(links) - links), links) + np.arange(links.sum())
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes[flat], axis=0)])
        ends = np.cumsum([0, *map(len, numbers)])
        return totals[ends[1:]] - totals[ends[:-1]], groups, np.array(self.pairs)[at]


RUNS = """run long, places array<struct<place: long, head: binary, body: binary>>, docs array<struct<
    doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"""
PLACE = pa.struct({"place": pa.int64(), "head": pa.binary(), "body": pa.binary()})
DOC = pa.struct({name: pa.int64() for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": pa.string()})


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers by column, each in as few bytes as its largest one needs, compressed."""
    small = [x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in columns]
    head = np.array([len(small), *(v for x in small for v in (x.itemsize, len(x)))], "<i8")
    return zstandard.compress(head.tobytes() + b"".join(x.tobytes() for x in small), 3)


def _unpacked(data: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(data)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    sizes, at, columns = np.frombuffer(data, "<i8", 2 * n, 8), 8 + 16 * n, []
    for width, length in sizes.reshape(-1, 2):
        columns.append(np.frombuffer(data, f"<u{width}", length, at).astype(np.int64))
        at += int(width * length)
    return columns


def _places(pairs: np.ndarray, docs: np.ndarray) -> list[dict]:
    """A run for each place: its distinct pairs with their numbers of documents, then the documents."""
    order = np.lexsort((docs, pairs))
    pairs, docs = pairs[order], docs[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(new)
    links = np.diff(np.append(at, len(pairs)))
    pairs, docs = pairs[at], docs[at]
    place, found = pairs // PAIR % PLACES, []
    for p in np.unique(place):
        of = np.flatnonzero(place == p)
        own, held = np.unique(pairs[of], return_counts=True)
        found.append({"place": int(p), "head": _packed(np.diff(own, prepend=0), held), "body": _packed(docs[of], links[of])})
    return found


def _align(batches: Iterator[pa.RecordBatch], bytes_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    aligner, run, docs, pairs, size = None, TaskContext.get().partitionId() << 32, [], [], 0

    def written() -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(docs)), [doc["n_links"] for doc in docs])
        row = {"run": run, "places": _places(np.concatenate(pairs), owner), "docs": docs}
        return pa.RecordBatch.from_pylist([row], pa.schema({"run": pa.int64(), "places": pa.list_(PLACE), "docs": pa.list_(DOC)}))

    for batch in slices(batches, "text"):
        aligner = aligner or Aligner(bytes_path, pieces_path)
        sizes, groups, links = aligner.align(batch.column("text").to_pylist())
        pairs.append(links)
        for doc_id, own, text in zip(batch.column("doc_id").to_pylist(), sizes.tolist(), groups, strict=True):
            digest = sha256(text.encode()).hexdigest() if text else ""
            docs.append(dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), (doc_id, *own, digest), strict=True)))
        size += batch.nbytes
        if size >= RUN:
            yield written()
            run, docs, pairs, size = run + 1, [], [], 0
    if docs:
        yield written()


def _entries(head: bytes) -> Iterator[tuple[int, int]]:
    pairs, counts = _unpacked(head)
    pairs = np.cumsum(pairs)
    for at in range(0, len(pairs), 4096):
        yield from zip(pairs[at : at + 4096].tolist(), counts[at : at + 4096].tolist(), strict=True)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One head for each place and part, with the pairs of all and their counts added up."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("place", "part", "head")), strict=True))
    for (place, part), own in groupby(rows, lambda row: row[:2]):
        pairs, counts, last = array("q"), array("q"), None
        for pair, n in merge(*[_entries(head) for _, _, head in own]):
            if pair == last:
                counts[-1] += n
            else:
                pairs.append(pair)
                counts.append(n)
                last = pair
        head = _packed(np.diff(np.array(pairs), prepend=0), np.array(counts))
        yield pa.record_batch([pa.array([place]), pa.array([part]), pa.array([head])], names=["place", "run", "head"])


def _merged(heads: DataFrame, parts: int) -> DataFrame:
    """``place`` and ``counts``: one head for each place."""
    while True:
        dealt = heads.select("place", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"), "head")
        dealt = dealt.repartition("place", "part").sortWithinPartitions("place", "part")
        heads = stored(mapped(dealt, _merge, "place long, run long, head binary"), "pair-counts")
        if parts == 1:
            return heads.select("place", F.col("head").alias("counts"))
        parts = -(-parts // TOGETHER)


SUMS = "run long, at long, n_best long, count_sum long"


def _send_back(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """For each document of the runs, its links' counts added up and how many links are the best."""
    found = [np.empty((4, 0), np.int64)]
    if len(runs):
        pairs, counts = _unpacked(counted.column("counts")[0].as_py())
        pairs = np.cumsum(pairs)
        _, begins, sizes = np.unique(pairs // PAIR, return_index=True, return_counts=True)
        best = counts == np.repeat(np.maximum.reduceat(counts, begins), sizes)
    for run, head, body in zip(*(runs.column(c).to_pylist() for c in ("run", "head", "body")), strict=True):
        own, held = _unpacked(head)
        docs, links = _unpacked(body)
        at = np.repeat(np.searchsorted(pairs, np.cumsum(own)), held)
        sums = np.zeros((2, int(docs.max()) + 1), np.int64)
        np.add.at(sums[0], docs, links * best[at])
        np.add.at(sums[1], docs, links * counts[at])
        some = np.flatnonzero(sums[1])
        found.append(np.stack([np.full(len(some), run), some, *sums[:, some]]))
    columns = np.concatenate(found, axis=1)
    return pa.table({name.split()[0]: pa.array(x) for name, x in zip(SUMS.split(", "), columns, strict=True)})


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """How the tokens of two tokenizers cover each text of ``docs`` (``doc_id``, ``text``).

    ``bytes_path`` is a byte-level tokenizer file (A), ``pieces_path`` a piece model (B); both see the
    text after a blank. Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b`` tokens;
    ``n_groups``, the stretches between bytes where tokens of both end; ``n_links``, the pairs of
    tokens that overlap; ``n_best``, the links whose ids no other B id exceeds in the number of
    documents that link it with the same A id; ``count_sum``, these numbers added up over the links;
    ``groups_sha256`` of the ids by group, ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that
    the tokens of either side do not spell out, have no tokens: zeros and an empty text.
    """
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = stored(mapped(columns, partial(_align, bytes_path=bytes_path, pieces_path=pieces_path), RUNS), "token-runs")
    placed = runs.select("run", F.inline("places"))

    parts = -(-runs.count() // TOGETHER) or 1
    counted = _merged(placed.select("place", "run", "head"), parts)
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(parts)))
    copies = counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    back = dealt.groupBy("place", "part").cogroup(copies.groupBy("place", "part")).applyInArrow(_send_back, SUMS)
    sums = back.groupBy("run", "at").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    described = runs.select("run", F.posexplode("docs").alias("at", "doc"))
    return described.join(sums, ["run", "at"], "left").select("doc.*", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"))
