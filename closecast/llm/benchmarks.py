"""Search for benchmark passages in documents, after Wu and Manber.

The patterns are windows of consecutive benchmark words. A table keyed by
blocks of words says how far a search may jump: a block that no pattern holds
lets it skip nearly a whole window. Where the jump is zero, a bucket keyed by the
hash of the last block names the windows to compare directly.

The benchmark is read in blocks of items of a fixed number of words; each is sent to
the executors and searched for in all documents, and the findings are added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.words import words_of

WINDOW_WORDS = 10
BLOCK_WORDS = 2
# Benchmark words that are sent to the executors at a time.
WORDS_PER_BROADCAST = 200_000


class WindowSearch:
    """Finds windows of one length; the shorter windows of short items have searches of their own."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.longest = length - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[int, dict[bytes, set[str]]] = {}

    def add(self, window: list[bytes], item_id: str) -> None:
        for end in range(self.block, self.length + 1):
            key = b" ".join(window[end - self.block : end])
            self.shift[key] = min(self.shift.get(key, self.longest), self.length - end)
        self.buckets.setdefault(zlib.crc32(key), {}).setdefault(b" ".join(window), set()).add(item_id)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of every occurrence and the items that hold the window."""
        end, n, size, jump = self.length, len(words), self.block, self.shift.get
        while end <= n:
            key = b" ".join(words[end - size : end])
            step = jump(key, self.longest)
            if not step:
                items = self.buckets[zlib.crc32(key)].get(b" ".join(words[end - self.length : end]))
                if items:
                    yield end - self.length, items
                step = 1
            end += step


def searches_for(items: list[tuple[str, list[bytes]]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search per window length over the items' words."""
    by_length: dict[int, WindowSearch] = {}
    for item_id, words in items:
        length = min(window_words, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for at in range(len(words) - length + 1):
                search.add(words[at : at + length], item_id)
    return list(by_length.values())


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null")
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, words_of(text)))
        size += len(block[-1][1])
        if size >= WORDS_PER_BROADCAST:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Marks the documents that hold benchmark passages.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. A window
    is ``window_words`` consecutive words of an item, or a shorter item as a whole; items
    without words or id match nothing. A null text has no words. Rows sharing a doc_id are
    reported as one document.

    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``spans`` (runs of
    such words, as first word and length; runs from different blocks of items may overlap) and ``item_ids``
    (sorted as strings).
    """
    source = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, spans array<struct<start:long,length:long>>, item_ids array<string>"
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def search_with(sent):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, item_ids = [], [], []
                for text in batch.column("text"):
                    words = words_of(text.as_py())
                    hits, held = [], set()
                    for one in sent.value:
                        for start, ids in one.find(words):
                            hits.append((start, start + one.length))
                            held |= ids
                    n_words.append(len(words))
                    spans.append([{"start": a, "length": b - a} for a, b in joined_spans(hits)])
                    item_ids.append(sorted(held))
                columns = [pa.array(n_words, pa.int64()), pa.array(spans, spans_type),
                           pa.array(item_ids, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns], names=["doc_id", "n_words", "spans", "item_ids"]
                )

        return search

    context = docs.sparkSession.sparkContext
    found = reduce(DataFrame.unionByName, (
        source.mapInArrow(search_with(context.broadcast(searches_for(block, window_words))), schema)
        for block in _item_blocks(items)
    ))
    n_hit = """aggregate(array_sort(spans), named_struct('n', 0L, 'end', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.start + s.length - greatest(a.end, s.start)),
                               'end', greatest(a.end, s.start + s.length)), a -> a.n)"""
    return (
        found.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
        .select("doc_id", "n_words", F.expr(n_hit)
                .alias("n_hit"), "spans", "item_ids")
    )


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
