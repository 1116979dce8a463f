"""Simple-8b: integers packed into 64-bit words, decoded by array operations.

The top four bits of a word select how many numbers its other 60 bits hold, and how wide each is:
60 of one bit, 30 of two, and so on to two of 30. A number wider than 30 bits takes an escape word
of its own. Words never cross a block of ``BLOCK`` numbers, and the offset of each block's first
word is kept, so blocks decode independently of each other and all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Numbers in a word and bits for each, by selector; the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ROW = BLOCK + int(COUNTS.max())  # a block and room for a word that ends past it


def _choose(widths: np.ndarray) -> np.ndarray:
    """For each place in each block, the selector that packs most numbers from there on."""
    chosen = np.full((len(widths), BLOCK), len(COUNTS) - 1, np.uint8)
    widest, span = {1: widths}, 1
    while span * 2 <= COUNTS[0]:
        before = widest[span]
        widest[span * 2] = np.maximum(before[:, :-span], before[:, span:])
        span *= 2
    for selector in range(len(COUNTS) - 2, -1, -1):
        count, span = int(COUNTS[selector]), 1 << (int(COUNTS[selector]).bit_length() - 1)
        first, last = widest[span][:, :BLOCK], widest[span][:, count - span : count - span + BLOCK]
        chosen[np.maximum(first, last) <= WIDTHS[selector]] = selector
    return chosen


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold ``ids`` (non-negative, below 2**60), and the first word of each block."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, ROW), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    selectors = _choose(np.frexp(padded.astype(float))[1].astype(np.uint8))

    ends = np.full(blocks, BLOCK)
    ends[-1:] = len(ids) - (blocks - 1) * BLOCK
    at, rows, places, taken = np.zeros(blocks, np.int64), [], [], []
    live = np.flatnonzero(at < ends)
    while len(live):  # one word of every block at a time
        selector = selectors[live, at[live]]
        rows.append(live)
        places.append(at[live].copy())
        taken.append(selector)
        at[live] += COUNTS[selector]
        live = live[at[live] < ends[live]]
    if not rows:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    row, place, selector = map(np.concatenate, (rows, places, taken))
    order = np.argsort(row, kind="stable")
    row, place, selector = row[order], place[order], selector[order]

    words, numbers = selector.astype(np.uint64) << np.uint64(60), padded.ravel()
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        begin = row[of] * ROW + place[of]
        for i in range(COUNTS[s]):
            words[of] |= numbers[begin + i] << np.uint64(i * WIDTHS[s])
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` put into ``words``."""
    if not n:
        return np.empty(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets.astype(np.int64), len(words))))
    begin = row * ROW + before - before[offsets][row]
    numbers = np.zeros(len(offsets) * ROW, np.uint64)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s]):
            numbers[begin[of] + i] = words[of] >> np.uint64(i * WIDTHS[s]) & mask
    return numbers.reshape(-1, ROW)[:, :BLOCK].ravel()[:n]
