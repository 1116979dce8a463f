"""Documents as token ids in packed files, in ascending order of document or any order given.

A token file set is a Parquet folder that Spark writes and commits, so any store and any lost
executor are taken care of. Each row is a chunk of whole documents:

======== ======= =============================================================
part     int     place of the file in the order of documents
chunk    int     place of the chunk in its file
before   long    ids in the file's earlier chunks
n_ids    long    ids in the chunk
doc_ids  binary  the chunk's documents, little-endian 64-bit integers
lengths  binary  ids of each document, little-endian 64-bit integers
words    binary  the ids, packed by :mod:`bizhours.llm.packed_ids`
blocks   binary  first word of each block, little-endian 32-bit integers
======== ======= =============================================================
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizhours.llm.packed_ids import pack, unpack
from bizhours.llm.words import slices
from bizhours.llm.tables import mapped

FILES = "part int, chunk int, before long, n_ids long, doc_ids binary, lengths binary, words binary, blocks binary"
KNOWN = 300_000  # words whose ids a task remembers to its end, those it meets first
RECENT = 50_000  # words it remembers for a while after that
LONGEST = 64  # bytes of such a word
FILE = 1 << 25  # bytes of text in a file, about
MOST = 20_000  # files; with more text, they are larger
CHUNK = 1 << 19  # bytes of ids in a chunk, unless one document has more


class Encoder:
    """Ids of texts as little-endian 32-bit integers.

    A tokenizer that drops white space gives a word the same ids wherever it stands. Texts are
    then put together from words, of which the frequent ones are encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer) if self._drops_space() else None
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _drops_space(self) -> bool:
        return encode(self.tokenizer, "Ab, c\n\t\u00e9t\u00e9.") == b"".join(encode(self.tokenizer, x) for x in ("ab", ",", "c", "\u00e9t\u00e9", "."))

    def encode(self, text: str) -> bytes:
        lowered = text.encode().lower()  # of bytes: ASCII only
        if self.words is None or any(token in lowered for token in self.special):  # which count in their own case only
            return encode(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, lowered.split()))


def encode(tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _Words(dict):
    """Ids by word, encoded when first asked for.

    Frequent words come early in any text, so the first ``KNOWN`` stay. Marks at the end of a word are
    looked up apart from it.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.recent: dict[bytes, bytes] = {}
        # after a letter, these begin a token of their own
        self.marks = "".join(c for c in punctuation if encode(tokenizer, "ab" + c) == encode(tokenizer, "ab") + encode(tokenizer, c)).encode()
        # byte-level models spell a word with one printable character for each byte
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.spelling = dict(zip([c for c in range(256) if c not in printable], range(256, 512), strict=False))
        self.by_model = all(self._ask_model(x) == encode(tokenizer, x) for x in ("the", "\u00fcbung", "\u00e0", "internationalisation"))

    def _ask_model(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def __missing__(self, key: bytes) -> bytes:
        if key in self.recent:
            return self.recent[key]
        word, marks = key.decode(), len(key) - len(key.rstrip(self.marks))
        if 0 < marks < len(key) and word[-marks - 1].isalpha():
            ids = self[key[:-marks]] + self[key[-marks:]]
            if len(self) < KNOWN:
                self[key] = ids
            return ids
        plain = self.by_model and word.isalpha() and word.islower() and is_normalized("NFC", word)
        ids = self._ask_model(word) if plain else encode(self.tokenizer, word)
        if len(key) <= LONGEST:
            if len(self) < KNOWN:
                self[key] = ids
            else:
                if len(self.recent) >= RECENT:
                    self.recent.clear()
                self.recent[key] = ids
        return ids


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, bounds: list[int]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its number of ids and the ids, in as few bytes each as the largest needs."""
    encoder, last = None, np.array([end], "<u4").tobytes()
    for batch in slices(batches, "text", CHUNK):
        encoder = encoder or Encoder(tokenizer)
        ids = [np.frombuffer(encoder.encode(text.as_py() or "") + last, "<u4") for text in batch.column("text")]
        narrow = [own.astype(np.min_scalar_type(int(own.max()))).tobytes() for own in ids]
        part = np.searchsorted(bounds, batch.column("place").to_numpy(), side="right")
        columns = [pa.array(part, pa.int32()), batch.column("place"), batch.column("doc_id"), pa.array(list(map(len, ids)), pa.int64()), pa.array(narrow, pa.binary())]
        yield pa.record_batch(columns, names=["part", "place", "doc_id", "n", "ids"])


def _chunks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[3] * 4
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for part, own in groupby(rows, lambda row: row[0]):
        before = 0
        for chunk, docs in enumerate(_chunks(own)):
            ids = np.concatenate([np.frombuffer(narrow, f"<u{len(narrow) // n}").astype("<u4") for *_, n, narrow in docs])
            words, blocks = pack(ids)
            doc_ids, lengths = (np.array([doc[i] for doc in docs], "<i8") for i in (2, 3))
            row = [part, chunk, before, len(ids), doc_ids.tobytes(), lengths.tobytes(), words.astype("<u8").tobytes(), blocks.astype("<u4").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            names = ["part", "chunk", "before", "n_ids", "doc_ids", "lengths", "words", "blocks"]
            yield pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names=names)
            before += len(ids)


def _bounds(docs: DataFrame) -> list[int]:
    """Places at which new files begin, for files of about ``FILE`` bytes of text, ``MOST`` of them at most."""
    files = min((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE + 1, MOST)
    shares = [i / files for i in range(1, files)]
    return sorted(set(docs.agg(F.percentile_approx("place", shares, 10 * files + 10_000)).first()[0] or [])) if shares else []


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end: int, order: Column | None = None) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write the ids to ``path``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read; the id ``end``
    follows each document. Null text counts as empty; rows without an id come first and are read
    back with the id -1; rows that repeat an id are kept, one after the other. Texts are encoded where
    they are read, and only their ids move to the file that they belong to. Documents are written by
    ascending id, or by ascending ``order``, a whole number for each.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    docs = docs.select((doc_id if order is None else order).alias("place"), doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = mapped(docs, partial(_encode, tokenizer=tokenizer, end=end, bounds=_bounds(docs)), "part int, place long, doc_id long, n long, ids binary")
    # ids that repeat are told apart by their tokens, so that reruns agree
    ordered = encoded.repartition("part").sortWithinPartitions("part", "place", "ids")
    mapped(ordered, _write, FILES).write.parquet(path)


IDS = "doc_id long, start long, n_tokens long, ids binary"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            of = {name: batch.column(name)[row].as_py() for name in ("start", "n_ids", "doc_ids", "lengths", "words", "blocks")}
            ids = unpack(np.frombuffer(of["words"], "<u8"), np.frombuffer(of["blocks"], "<u4"), of["n_ids"]).astype("<u4")
            lengths = np.frombuffer(of["lengths"], "<i8")
            ends = np.cumsum(lengths)
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append([0], ends * 4).astype(np.int64)), pa.py_buffer(ids)])
            columns = [np.frombuffer(of["doc_ids"], "<i8"), of["start"] + ends - lengths, lengths]
            yield pa.record_batch([*map(pa.array, columns), texts.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids in all documents before this one; ``ids`` holds the document's
    ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILES).parquet(path)
    whole = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = whole.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    placed = files.join(F.broadcast(earlier), "part")  # at most MOST rows
    return mapped(placed.withColumn("start", F.col("earlier") + F.col("before")).drop("part", "chunk", "before", "earlier"), _read, IDS)
