"""Removal of long passages that occur more than once, byte by byte, in or across documents.

A passage of ``min_bytes`` is anchored at the sampled place within it that has the least hash, so equal passages
have equal anchors. Only anchors that occur twice matter. Where all their surroundings are equal too, every
passage there is repeated. For the others the surroundings are brought together and their suffixes
sorted, and a suffix whose previous or next one in that order begins with the same ``min_bytes`` is a
repeated passage: its longest match with an earlier or later place is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.benchmarks import joined_spans
from closecast.llm.shards import deal, whole_shards
from closecast.session import saved

MIN_BYTES = 400
# Bytes that are hashed at every place to choose anchors; a longer shared text makes fewer chance groups.
ANCHOR_BYTES = 256
# Text that is hashed at a time, and the bits that hold a place in it.
CHUNK_BYTES = 1 << 20
PLACE_BITS = 21
PART_ROWS = 2000

_rng = np.random.default_rng(400)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_rng.integers(1, 1 << 61)) * 8 + 5
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [
            np.cumprod(np.r_[np.uint64(1), np.full(n, np.uint64(base))], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _POWERS[0], _POWERS[1]


class WindowHashes:
    """Hashes of any stretch of a text from one running sum."""

    def __init__(self, text: np.ndarray):
        powers, self.inverse = _powers(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * powers[: len(text)], out=self.sums[1:])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[first]) * self.inverse[first])

    def all_of(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self._mixed((self.sums[size:] - self.sums[:n]) * self.inverse[:n])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(32)
        x *= np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        return x


def _least_in_window(x: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while length < size:
        step = min(length, size - length)
        x = np.minimum(x[:-step], x[step:])
        length += step
    return x


def find_anchors(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with the same anchor: text number, first and last start, hashes of the anchor and of the whole run."""
    lengths = np.array([len(t) for t in texts])
    base = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(texts), np.uint8)
    anchor_bytes = min(ANCHOR_BYTES, min_bytes)
    hashes = WindowHashes(text)
    grams = hashes.all_of(anchor_bytes)
    places = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    anchor = _least_in_window(places, min_bytes - anchor_bytes + 1) & np.uint64((1 << PLACE_BITS) - 1)
    number = np.repeat(np.arange(len(texts)), lengths)[: len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + min_bytes <= (base + lengths)[number])
    anchor, number = anchor[start].astype(np.int64), number[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (number[1:] != number[:-1])][: len(start)])
    first, last = start[new], start[np.r_[new[1:], len(start)] - 1] if len(new) else start[:0]
    whole = hashes.between(first, last + min_bytes) + (anchor[new] - first).astype(np.uint64)
    return number[new], first - base[number[new]], last - base[number[new]], grams[anchor[new]], whole


def _as_bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _anchors(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    def found(rows: list, offsets: list, texts: list) -> pa.RecordBatch:
        number, first, last, anchor, whole = find_anchors(texts, min_bytes)
        offset = np.array(offsets)[number]
        columns = [np.array(rows)[number], first + offset, last + offset, anchor.view(np.int64), whole.view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "first", "last", "shard", "whole"])

    rows, offsets, texts, size = [], [], [], 0
    step = CHUNK_BYTES // 2
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            data = _as_bytes(text)
            for at in range(0, len(data) - min_bytes + 1, step):  # long texts in overlapping pieces
                part = data[at : at + step + min_bytes - 1]
                if size + len(part) > CHUNK_BYTES + min_bytes:
                    yield found(rows, offsets, texts)
                    rows, offsets, texts, size = [], [], [], 0
                rows.append(row)
                offsets.append(at)
                texts.append(part)
                size += len(part)
    if rows:
        yield found(rows, offsets, texts)


def _cut_pieces(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The text around every anchor whose surroundings must be compared."""
    for batch in batches:
        for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("wanted")):
            data, wanted = _as_bytes(text), wanted.as_py()
            pieces = [data[w["first"] : w["last"] + min_bytes] for w in wanted]
            columns = [pa.array([row] * len(wanted), pa.int64()), pa.array([w["first"] for w in wanted], pa.int64()),
                       pa.array(pieces, pa.binary()), pa.array([w["shard"] for w in wanted], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "first", "piece", "shard"])


def repeated_starts(pieces: list[bytes], group: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of every passage that also starts elsewhere in a piece of the same group.

    The suffixes are put in order of group, a hash of their first ``min_bytes``, and position. Equal beginnings
    are then neighbours, and the nearest smaller and greater positions around a suffix are its earlier and later matches.
    """
    lengths = np.array([len(p) for p in pieces])
    base = np.cumsum(lengths) - lengths
    hashes = WindowHashes(np.frombuffer(b"".join(pieces), np.uint8)).all_of(min_bytes)
    piece = np.repeat(np.arange(len(pieces)), lengths)[: len(hashes)]
    start = np.flatnonzero(np.arange(len(hashes)) + min_bytes <= (base + lengths)[piece])
    piece, key = piece[start], hashes[start] ^ group[piece[start]].view(np.uint64)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    matched = np.sort(order[np.r_[False, same] | np.r_[same, False]]) if len(order) else order
    return piece[matched], start[matched] - base[piece[matched]]


def _compare(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for table in whole_shards(batches):
        row, first, group = (table.column(c).to_numpy() for c in ("row", "first", "shard"))
        piece, offset = repeated_starts(table.column("piece").to_pylist(), group, min_bytes)
        start = first[piece] + offset
        new = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)][: len(piece)])
        end = np.r_[new[1:], len(piece)][: len(new)] - 1
        columns = [row[piece[new]], start[new], start[end]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "first", "last"])


def _remove(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        n_bytes, spans, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = _as_bytes(text)
            removed = joined_spans([(r["first"], r["last"] + min_bytes) for r in runs or []])
            edges = [0, *(x for span in removed for x in span), len(data)]
            n_bytes.append(len(data))
            spans.append([{"start": a, "end": b} for a, b in removed])
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        columns = [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, part_rows: int = PART_ROWS) -> DataFrame:
    """Removes every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else, all copies alike.

    Needs ``doc_id`` and ``text``, taken as UTF-8; further columns are ignored. A null text is empty. Every row is
    a document, so a repeated row is a copy like any other.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (runs of removed bytes, end excluded) and ``kept``, the bytes that
    stay; a cut may fall within a character.
    """
    source = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    anchors = saved(
        source.where(F.octet_length("text") >= min_bytes).select("row", "text").mapInArrow(
            lambda b: _anchors(b, min_bytes), "row long, first long, last long, shard long, whole long"
        ),
        "anchors",
    )
    alike = saved(anchors.groupBy("shard", "whole").agg(F.count("*").alias("n")), "anchor-kinds")
    kinds = alike.groupBy("shard").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    kinds = saved(kinds.select("shard", F.col("kinds") > 1), "repeated-anchors").toDF("shard", "differ")
    repeated = saved(
        anchors.join(kinds, "shard").join(alike.where("n > 1").select("shard", "whole", "n"), ["shard", "whole"], "left")
        .select("row", "first", "last", "shard", "whole", "n", "differ"),
        "repeated",
    )
    # Of equal surroundings one copy is enough to compare the others with.
    single = repeated.where("differ and n is null")
    copies = repeated.where("differ and n > 1").groupBy("shard", "whole").agg(
        F.min(F.struct("row", "first", "last")).alias("one")
    ).select("one.row", "one.first", "one.last", "shard")
    wanted = single.select("row", "first", "last", "shard").unionByName(copies).groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "shard")).alias("wanted")
    )
    pieces = saved(
        source.join(wanted.hint("shuffle_hash"), "row").select("row", "text", "wanted")
        .mapInArrow(lambda b: _cut_pieces(b, min_bytes), "row long, first long, piece binary, shard long"),
        "pieces",
    )
    compared = deal(pieces, "row", part_rows).mapInArrow(
        lambda b: _compare(b, min_bytes), "row long, first long, last long"
    )
    runs = repeated.where("n > 1").select("row", "first", "last").unionByName(compared).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("runs")
    )
    return source.join(runs.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "runs").mapInArrow(
        lambda b: _remove(b, min_bytes),
        f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<start:long,end:long>>, kept binary",
    )
