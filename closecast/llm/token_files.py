"""Token files: all documents' ids in one order, Simple-8b coded, written and read by Spark.

The files are Parquet, so any store that Spark reaches can hold them and lost
tasks are written again. A row is a segment of whole documents: their ids coded
in blocks, the words of each block, and each document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closecast.llm.simple8b import decode_ids, encode_ids
from closecast.llm.tokens import encode, word_ids

SEGMENT_IDS = 1 << 20
SEGMENT = (
    "shard int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "words binary, words_per_block binary"
)


def _segment(shard: int, before: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    words, per_block = encode_ids(ids)
    values = {
        "shard": pa.array([shard], pa.int32()),
        "ids_before": pa.array([before], pa.int64()),
        "n_ids": pa.array([len(ids)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "lengths": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
        "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
        "words_per_block": pa.array([per_block.astype("<u4").tobytes()], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(values)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    Needs ``doc_id`` and ``text``; further columns are ignored. A null or empty text
    is the end id alone, a null doc_id comes first, rows with equal ids are all
    written, and an empty table gives a table without rows.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_path), end_id.to_bytes(4, "little")
        shard = TaskContext.get().partitionId()
        before = size = 0
        doc_ids, parts = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                parts.append(encode(text.as_py(), words) + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(shard, before, doc_ids, parts)
                    before, size, doc_ids, parts = before + size, 0, [], []
        if doc_ids:
            yield _segment(shard, before, doc_ids, parts)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENT)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                per_block = np.frombuffer(row["words_per_block"], "<u4").astype(np.int64)
                ids = decode_ids(np.frombuffer(row["words"], "<u8"), per_block, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "at": pa.array(row["ids_before"] + starts, pa.int64()),
                    "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                })

    segments = spark.read.parquet(path)
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    found = segments.mapInArrow(documents, "shard int, doc_id long, at long, ids binary")
    return found.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "ids")
