"""Shards of rows that a task must see together: large ones are cut into parts, and every pair of parts meets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.session import saved


def deal(rows: DataFrame, item: str, part_rows: int) -> DataFrame:
    """Deals rows to tasks by ``shard`` so that any two rows of a shard meet in a task.

    A shard of more than ``part_rows`` rows is cut into parts by a hash of ``item``, and each part
    is sent to a shard of its own and to one with every other part. Rows come sorted by their new
    ``shard``, with ``part`` and ``mixed``: in a mixed shard only pairs of different parts are new.
    """
    large = saved(
        rows.groupBy("shard").count().where(F.col("count") > part_rows)
        .select("shard", F.ceil(F.col("count") / part_rows).cast("int").alias("parts")),
        "large-shards",
    )
    parts = F.coalesce("parts", F.lit(1))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return (
        rows.join(large, "shard", "left")
        .withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("shard", F.when(parts > 1, F.xxhash64("shard", low, high)).otherwise(F.col("shard")))
        .withColumn("mixed", F.col("part") != F.col("other"))
        .drop("parts", "other")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, joined and cut so that no shard is spread over two results."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        shards = batch.column("shard").to_numpy()
        end = int(np.searchsorted(shards, shards[-1]))
        if held and (end or shards[0] != held[-1].column("shard")[-1].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, end)])
            held = []
        elif end:
            yield pa.Table.from_batches([batch.slice(0, end)])
        held.append(batch.slice(end))
    if held:
        yield pa.Table.from_batches(held)
