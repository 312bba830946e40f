"""Fingerprints of texts by context-triggered piecewise hashing, and their likeness.

A text is cut where the hash of the eight bytes that follow ends in enough zero bits, so the cuts move with the
text around them and an edit changes only the pieces it touches. A fingerprint names the level (how many zero
bits) and holds two characters for each piece, at that level and at the next two. Two fingerprints are compared
at a level that both hold, by the edit distance of their pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PIECES = 64
LEVELS = 3
WINDOW = 8
BLOCK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
PAIRS = np.array([bytes((a, b)) for a in DIGITS for b in DIGITS])


def _window_hashes(data: bytes) -> np.ndarray:
    """A hash for every byte but the last ``WINDOW``, of the ``WINDOW`` bytes that begin there."""
    rolling = np.ndarray(len(data) - WINDOW, "<u8", data, strides=(1,)) + np.uint64(1)
    mixed = rolling * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed * MULTIPLIER >> np.uint64(8)


def _cuts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """(lowest bit set in the hash at each cut, sum of the hashes before it, sum of all hashes), block by block."""
    least = np.uint64(1 << max(0, len(data).bit_length() - BLOCK.bit_length()))
    padded, total, bits, sums = data + bytes(WINDOW), np.uint64(0), [], []
    for start in range(0, len(data), BLOCK):
        hashes = _window_hashes(padded[start : start + BLOCK + WINDOW])
        before = np.cumsum(hashes) - hashes + total
        total = before[-1] + hashes[-1]
        low = hashes & -hashes
        at = np.flatnonzero(low >= least)
        bits.append(low[at])
        sums.append(before[at])
    # a cut at the very beginning parts nothing
    bits, sums = np.concatenate(bits), np.concatenate(sums)
    return bits[sums != 0], sums[sums != 0], total


def fingerprint_of(text: str | None) -> str:
    """``level:pieces:pieces:pieces`` of a whole text; null is the empty text.

    The level is the lowest that gives at most ``MAX_PIECES`` pieces (for texts of over a megabyte, the lowest one
    tried grows with their length).
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return "0" + ":" * LEVELS
    with np.errstate(over="ignore"):
        bits, sums, total = _cuts(data)
        level = 0
        if len(bits) >= MAX_PIECES:
            level = int(np.partition(bits, -MAX_PIECES)[-MAX_PIECES]).bit_length()
        parts = [b"%d" % level]
        for finer in range(level, level + LEVELS):
            stay = bits >= np.uint64(1 << finer)
            bits, sums = bits[stay], sums[stay]
            pieces = np.diff(sums, prepend=np.uint64(0), append=total)
            parts.append(PAIRS[pieces * MULTIPLIER >> np.uint64(52)].tobytes())
    return b":".join(parts).decode()


def _pieces_alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions of pieces) as a share of all pieces."""
    a_pieces, b_pieces = ([x[i : i + 2] for i in range(0, len(x), 2)] for x in (a, b))
    places: dict[str, int] = {}
    for i, piece in enumerate(a_pieces):
        places[piece] = places.get(piece, 0) | 1 << i
    every = (1 << len(a_pieces)) - 1
    row = every  # a zero bit: the longest common subsequence grows at this piece of a
    for piece in b_pieces:
        meet = row & places.get(piece, 0)
        row = (row + meet | row - meet) & every
    common = len(a_pieces) - row.bit_count()
    return 2 * common / (len(a_pieces) + len(b_pieces))


def likeness_of(a: str, b: str) -> float:
    """0 (nothing in common, or no common level) to 1 (equal fingerprints)."""
    if a == b:
        return 1.0
    a_level, *a_parts = a.split(":")
    b_level, *b_parts = b.split(":")
    shift = int(b_level) - int(a_level)
    levels = zip(a_parts[shift:], b_parts) if shift >= 0 else zip(a_parts, b_parts[-shift:])
    # the finest level that both hold; an empty text has no pieces
    first = next(levels, ("", ""))
    return _pieces_alike(*first) if all(first) else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text. Equal texts have equal ones; a null text counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint_of)

    return of(text.cast("string"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(left, right)], dtype="float64")

    return of(a, b)
