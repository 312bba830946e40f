"""Best-fit packing of documents into token sequences of a fixed length.

Each task reads its documents in order and packs them online: a fixed number
of sequences is open at a time, held in a bit set keyed by their free space, so
the best fit is the lowest bit at or above a piece's length. When none fits and
no more may be opened, the fullest one is closed. The sequences still open when
a task ends are packed again in a second round of fewer tasks, longest piece
first. No task holds more than its open sequences, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.tokens import encode, word_ids
from closecast.session import saved

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
# Tasks of the first round whose open sequences one task of the second round packs again.
TASKS_PER_REPACK = 16
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, is_open boolean"
SECOND_ROUND = 1 << 62


class OpenSequences:
    """A bounded number of partly filled sequences with best-fit placement.

    ``add`` puts an item into the open sequence with the least free space that
    still holds it, and returns the sequences that this closed: a full one, or
    the fullest when a new one had to be opened beyond the limit.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[list]] = [[] for _ in range(capacity + 1)]
        self.free_bits = 0
        self.n_open = 0

    def _take(self, free: int) -> list:
        items = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return items

    def add(self, item, length: int) -> list[list]:
        closed = []
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            items = self._take(free)
        else:
            if self.n_open >= self.limit:
                closed.append(self._take((self.free_bits & -self.free_bits).bit_length() - 1))
            free, items = self.capacity, []
        items.append((item, self.capacity - free))
        free -= length
        if not free:
            return [*closed, items]
        self.by_free[free].append(items)
        self.free_bits |= 1 << free
        self.n_open += 1
        return closed

    def rest(self) -> Iterator[list]:
        while self.n_open:
            yield self._take((self.free_bits & -self.free_bits).bit_length() - 1)


def _pieces(batch: pa.RecordBatch, path: str, end_id: int, capacity: int) -> Iterator[tuple]:
    words, end = word_ids(path), end_id.to_bytes(4, "little")
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids = encode(text.as_py(), words) + end
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            yield doc_id, piece, at // 4, len(part) // 4, part


def _pack(pieces: Iterator[tuple], capacity: int, limit: int, first_id: int, last_round: bool) -> Iterator[pa.RecordBatch]:
    """Placed pieces in batches of whole sequences."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
         ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("is_open", pa.bool_())]
    )
    sequences, rows, n = OpenSequences(capacity, limit), [], first_id

    def batch() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return out

    for piece in pieces:
        for closed in sequences.add(piece, piece[3]):
            rows += [(*item, n, offset, False) for item, offset in closed]
            n += 1
        if len(rows) >= 2048:
            yield batch()
    for left in sequences.rest():
        rows += [(*item, n, offset, not last_round) for item, offset in left]
        n += 1
        if len(rows) >= 2048:
            yield batch()
    if rows:
        yield batch()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Packs every document's tokens into sequences of at most ``sequence_tokens``.

    Needs ``doc_id`` and ``text``; further columns are ignored. A document is its
    ids and ``end_id``; only one longer than a sequence is cut, and its last piece
    may be shorter. A null or empty text is the end id alone. Repeated rows are
    packed each on their own, and an empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset`` (its place in the sequence). The pieces of a sequence in order of
    ``offset`` fill it without gaps.
    """

    def first(batches):
        base = TaskContext.get().partitionId() << 32
        pieces = (p for b in batches for p in _pieces(b, tokenizer_path, end_id, sequence_tokens))
        yield from _pack(pieces, sequence_tokens, open_sequences, base, last_round=False)

    def second(batches):
        base = SECOND_ROUND | TaskContext.get().partitionId() << 32
        pieces = (tuple(r.values()) for b in batches for r in b.to_pylist())
        yield from _pack(pieces, sequence_tokens, open_sequences, base, last_round=True)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    placed = saved(source.mapInArrow(first, PLACED), "packing")
    tasks = max(1, source.rdd.getNumPartitions() // TASKS_PER_REPACK)
    left = (
        placed.where("is_open")
        .select("doc_id", "piece", "start", "length", "ids")
        .repartition(tasks, F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    )
    return placed.where("not is_open").unionByName(left.mapInArrow(second, PLACED)).drop("is_open")
