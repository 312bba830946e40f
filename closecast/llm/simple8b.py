"""Simple-8b coding of token ids in blocks, vectorised over many blocks at a time.

A 64-bit word holds a selector in its low four bits and then as many ids as fit
at the selector's width. Ids of 30 bits or more take an escape word of their own.
Blocks hold a fixed number of ids and begin on a word boundary; the words of
each block are counted, so any block can be found and decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
# Ids per word and bits per id, by selector; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PADDED = BLOCK_IDS + int(COUNTS.max())
HEADER_BITS = 4


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For every position of every padded block, the selector that packs the most ids from there.

    Where many narrow ids fit, fewer wide ones fit too, so the selectors that fit
    only need to be counted.
    """
    widest = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    best = np.full((len(ids), BLOCK_IDS), len(COUNTS) - 1, np.uint8)
    window, length = widest, 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        while length < count:  # the widest of the next `count` ids, from two overlapping shorter windows
            step = min(length, count - length)
            window = np.maximum(window[:, : window.shape[1] - step], window[:, step:])
            length += step
        best -= window[:, :BLOCK_IDS] <= np.uint8(WIDTHS[selector])
    return best


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks one after the other, and the number of words of each block."""
    n = len(ids)
    blocks = -(-n // BLOCK_IDS)
    padded = np.zeros((blocks, PADDED), np.uint64)
    sizes = np.full(blocks, BLOCK_IDS)
    if blocks:
        sizes[-1] = n - (blocks - 1) * BLOCK_IDS
        flat = np.zeros(blocks * BLOCK_IDS, np.uint64)
        flat[:n] = ids
        padded[:, :BLOCK_IDS] = flat.reshape(blocks, BLOCK_IDS)
    selectors = _selectors(padded)
    at, alive, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(alive):  # the next word of every block that is not finished
        chosen = selectors[alive, at[alive]]
        taken.append((alive, at[alive], chosen))
        at[alive] += COUNTS[chosen]
        alive = alive[at[alive] < sizes[alive]]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    block, start, chosen = (np.concatenate(x) for x in zip(*taken))
    order = np.argsort(block, kind="stable")
    block, start, chosen = block[order], start[order], chosen[order]
    words, flat = chosen.astype(np.uint64), padded.reshape(-1)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        first = block[mine] * PADDED + start[mine]
        packed = words[mine]
        for j in range(COUNTS[selector]):
            packed |= flat[first + j] << np.uint64(HEADER_BITS + j * WIDTHS[selector])
        words[mine] = packed
    return words, np.bincount(block, minlength=blocks)


def decode_ids(words: np.ndarray, words_per_block: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of consecutive blocks, of which only the last may be short."""
    blocks = len(words_per_block)
    chosen = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), words_per_block)
    first_word = np.cumsum(words_per_block) - words_per_block
    start = block * PADDED + before - before[first_word][block] if blocks else before
    out = np.zeros(blocks * PADDED, np.uint32)
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        width = int(WIDTHS[selector])
        packed, first = words[mine] >> np.uint64(HEADER_BITS), start[mine]
        for j in range(COUNTS[selector]):
            out[first + j] = packed & np.uint64((1 << width) - 1)
            packed >>= np.uint64(width)
    return out.reshape(blocks, PADDED)[:, :BLOCK_IDS].reshape(-1)[:n]
