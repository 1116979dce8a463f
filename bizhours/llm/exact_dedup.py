"""Exact deduplication with an index of text digests that supports insertion and deletion.

A text is known by the SHA-256 of its white-space-normalised form. The index is a table of live
digests, dealt over buckets by digest. In a bucket, a cuckoo filter of two-byte fingerprints
answers most "never seen" questions from memory; a hit is verified against the full digests
stored under the same filter slot, and a filter that overflows is rebuilt, larger, from the stored
digests. Copies within one batch of rows are combined before the shuffle, so a text that a third
of all rows repeat reaches its bucket as a few counted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
INDEX = "digest binary, keep_id long, group_size long"
SLOTS = 4  # fingerprints in a filter slot
KICKS = 200  # moves before a filter counts as full


class CuckooIndex:
    """Live digests of one bucket, each with its smallest document id and number of copies."""

    def __init__(self, slots: int = 1024):
        self._clear(slots)

    def _clear(self, slots: int) -> None:
        self.size = slots  # a power of two
        self.filter: list[list[int]] = [[] for _ in range(slots)]
        self.content: list[dict[bytes, list]] = [{} for _ in range(slots)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint, home slot and other slot."""
        mark = int.from_bytes(digest[:2], "little")
        home = int.from_bytes(digest[2:10], "little") % self.size
        return mark, home, self._other(home, mark)

    def _other(self, slot: int, mark: int) -> int:
        return slot ^ (((mark + 1) * 0x5BD1E995) % self.size)

    def find(self, digest: bytes) -> list | None:
        """The live entry ``[keep_id, copies]`` of a digest, or None."""
        mark, home, other = self._places(digest)
        if mark not in self.filter[home] and mark not in self.filter[other]:
            return None
        return self.content[home].get(digest)

    def insert(self, digest: bytes, doc_id: int | None, copies: int = 1) -> None:
        """Add copies of a text; ``doc_id`` is the smallest id among them."""
        entry = self.find(digest)
        if entry is None:
            self.content[self._places(digest)[1]][digest] = [doc_id, copies]
            if not self._mark(digest):
                self._grow()
            return
        if entry[0] is None or (doc_id is not None and doc_id < entry[0]):
            entry[0] = doc_id
        entry[1] += copies

    def delete(self, digest: bytes) -> None:
        """Forget a text with all its copies; unknown texts are left alone."""
        if self.find(digest) is None:
            return
        mark, home, other = self._places(digest)
        del self.content[home][digest]
        self.filter[home if mark in self.filter[home] else other].remove(mark)

    def _mark(self, digest: bytes) -> bool:
        mark, home, other = self._places(digest)
        slot = home if len(self.filter[home]) <= len(self.filter[other]) else other
        for kick in range(KICKS):
            if len(self.filter[slot]) < SLOTS:
                self.filter[slot].append(mark)
                return True
            place = kick % SLOTS
            mark, self.filter[slot][place] = self.filter[slot][place], mark
            slot = self._other(slot, mark)
        return False

    def _grow(self) -> None:
        entries = list(self.items())
        slots = self.size
        while True:
            slots *= 2
            self._clear(slots)
            for digest, entry in entries:
                self.content[self._places(digest)[1]][digest] = entry
            if all(self._mark(digest) for digest, _ in entries):
                return

    def items(self) -> Iterator[tuple[bytes, list]]:
        """All live digests with their entries."""
        return (item for slot in self.content for item in slot.items())


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``digest`` of each row's whole text; null text counts as empty."""
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ")
    return docs.select("doc_id", F.unhex(F.sha2(normal, 256)).alias("digest"))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = rows.astype({"doc_id": "Int64"}).groupby("digest", sort=False)["doc_id"].agg(["min", "size"])
        yield pd.DataFrame({"digest": found.index, "keep_id": found["min"].array, "group_size": found["size"].array, "step": 2})


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    index = CuckooIndex()
    for rows in batches:
        ids = rows["keep_id"].astype("Int64").astype(object).where(rows["keep_id"].notna(), None)
        for digest, doc_id, copies, step in zip(rows["digest"], ids, rows["group_size"], rows["step"], strict=True):
            if step == 1:
                index.delete(bytes(digest))
            else:
                index.insert(bytes(digest), doc_id, int(copies))
    entries = [(digest, *entry) for digest, entry in index.items()]
    for at in range(0, len(entries), 10_000):
        part = pd.DataFrame(entries[at : at + 10_000], columns=["digest", "keep_id", "group_size"])
        yield part.astype({"keep_id": "Int64"})


def update_index(inserted: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The index after deleting texts from it and inserting others.

    ``inserted`` has ``doc_id`` and ``digest`` as from :func:`digests`; ``index`` is an earlier
    result (none: empty); ``deleted`` has a ``digest`` column, and a text in it leaves the index
    with all its copies before the insertions begin. Returns one row per live text: ``digest``,
    ``keep_id`` (smallest document id, nulls aside) and ``group_size``.
    """
    steps = f"{INDEX}, step int"
    events = inserted.select("doc_id", "digest").mapInPandas(_combine, steps)
    if index is not None:
        events = events.unionByName(index.select("digest", "keep_id", "group_size", F.lit(0).alias("step")))
    if deleted is not None:
        gone = deleted.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
        events = events.unionByName(gone.distinct().withColumn("step", F.lit(1)))
    dealt = events.repartition("digest")
    if index is not None or deleted is not None:
        dealt = dealt.sortWithinPartitions("step")
    return dealt.mapInPandas(_replay, INDEX)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the row of equal text that stays.

    Texts are equal when they are identical after replacing each run of ASCII white space by one
    space; null counts as empty. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Of rows that repeat both id and text, one is kept. Rows without an id count
    in their group but stay only where no row of the group has one. An empty table gives no rows.
    """
    known = stored(digests(docs), "text-digests")
    copy = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("doc_id"))
    return (
        known.withColumn("copy", copy)
        .join(update_index(known), "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
