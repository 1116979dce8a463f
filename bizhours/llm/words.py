"""Words and word shingles of whole text columns as 64-bit hashes, by array operations.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), with A-Z taken as
a-z. Hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BACK = pow(STEP, -1, 1 << 64)
SLICE = 1 << 20  # bytes of text in a batch
PIECE = 1 << 18  # bytes of text hashed at once, few enough for a processor's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _symbols() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(STEP))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in the bytes, and each text's first word among them."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    some = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][some], offsets[1:][some] - 1
    begins[first], ends[last] = inside[first], inside[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def word_hashes(texts: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column; text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``.

    With ``plain``, ASCII punctuation counts as white space.
    """
    data, offsets = utf8(texts)
    if plain:
        data = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)[data]
    begins, ends, starts = word_spans(data, offsets)
    symbols, found = _symbols(), np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        to = max(at + 1, int(np.searchsorted(begins, begins[at] + PIECE)))
        low, high = begins[at], ends[to - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(symbols[data[low:high]] * _powers(STEP, high - low), out=sums[1:])
        b, e = begins[at:to] - low, ends[at:to] - low
        found[at:to] = (sums[e] - sums[b]) * _powers(BACK, high - low)[b]
        at = to
    return mix(found), starts


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A shorter text has one shingle, its whole sequence; a text without words has none.
    """
    words, starts = word_hashes(texts)

    def rolled(length: int, part: np.ndarray) -> np.ndarray:
        runs = np.full(max(len(part) - length + 1, 0), length, np.uint64)
        for i in range(length):
            runs = runs * np.uint64(STEP) + part[i : i + len(runs)]
        return mix(runs)

    runs, sets = rolled(size, words), []
    for low, high in zip(starts[:-1], starts[1:], strict=True):
        n = high - low
        own = runs[low : high - size + 1] if n >= size else rolled(int(n), words[low:high]) if n else words[:0]
        sets.append(np.unique(own))
    return sets
