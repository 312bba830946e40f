"""Near-duplicate embeddings by lattice hashing.

Random projections to eight dimensions are decoded to the nearest point of the E8 lattice, in several
tables. A vector is also put into the cells of the nearest neighbouring points. Vectors that share a cell
are compared by their cosine. A pair may share many cells; it counts only in the one with the smallest
key, so links are counted in place and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.components import connected_components
from closecast.llm.shards import deal, whole_shards
from closecast.llm.simhash import join_groups
from closecast.session import saved

MIN_COSINE = 0.95
TABLES = 4
NEIGHBOURS = 3
PART_ROWS = 2048
DIMENSIONS = 8
SEED = 17
# The 240 shortest vectors of the lattice: two coordinates of one, or all of a half with an even number of minus signs.
SHORTEST = np.array(
    [[(i == a) * s + (i == b) * t for i in range(DIMENSIONS)]
     for a, b in combinations(range(DIMENSIONS), 2) for s, t in product((1, -1), repeat=2)]
    + [v for v in product((0.5, -0.5), repeat=DIMENSIONS) if sum(x < 0 for x in v) % 2 == 0]
)


def _even_sum(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates sum to an even number."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest points of the E8 lattice, which is the even-sum points and the same shifted by a half."""
    whole, half = _even_sum(x), _even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cell_keys(unit: np.ndarray, tables: int = TABLES, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Keys of each vector's cells in all tables: its own and those of the nearest neighbouring points.

    The length of the vectors is part of the keys, so that only vectors of one length share a cell.
    """
    rng = np.random.default_rng(SEED)
    of_length = np.uint64(unit.shape[1]) << np.uint64(40)
    keys = []
    for _ in range(tables):
        x = unit @ rng.standard_normal((unit.shape[1], DIMENSIONS))
        mixer = rng.integers(1, 1 << 62, DIMENSIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        own = nearest_e8(x)
        closest = np.argpartition(-((x - own) @ SHORTEST.T), neighbours, axis=1)[:, :neighbours]
        points = np.concatenate([own[:, None], own[:, None] + SHORTEST[closest]], axis=1)
        keys.append(((2 * points).astype(np.int64).astype(np.uint64) * mixer).sum(axis=2) + of_length)
    return np.concatenate(keys, axis=1).view(np.int64)


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector"))
        for length in pc.unique(lengths):
            rows = batch.filter(pc.equal(lengths, length))
            keys = cell_keys(_unit(rows.column("vector")))
            n = keys.shape[1]
            row = np.repeat(np.arange(len(keys)), n)
            columns = [rows.column(c).take(pa.array(row)) for c in ("node", "copies", "vector")]
            cells = pa.FixedSizeListArray.from_arrays(keys[row].reshape(-1), n).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*columns, cells, pa.array(keys.reshape(-1))], ["node", "copies", "vector", "cells", "shard"]
            )


def _compare(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """For every vector with links in a cell: their number, and a vector that stands for its linked group."""
    for table in whole_shards(batches):
        shard = table.column("shard").to_numpy()
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(shard)]):
            if end - start < 2:
                continue
            rows = table.slice(start, end - start).combine_chunks()
            node, copies, part = (rows.column(c).to_numpy() for c in ("node", "copies", "part"))
            unit = _unit(rows.column("vector").combine_chunks())
            a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
            if rows.column("mixed")[0].as_py():
                a, b = a[part[a] != part[b]], b[part[a] != part[b]]
            group = join_groups(np.arange(len(node)), a, b)
            cells = np.sort(rows.column("cells").combine_chunks().flatten().to_numpy().reshape(len(node), -1), axis=1)
            cell, links = rows.column("cell")[0].as_py(), np.zeros(len(node), np.int64)
            for at in range(0, len(a), 1 << 16):
                i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                earlier = np.zeros(len(i), bool)  # the pair shares a cell with a smaller key
                for one in cells[i].T:
                    earlier |= (one < cell) & (cells[j] == one[:, None]).any(axis=1)
                np.add.at(links, i[~earlier], copies[j[~earlier]])
                np.add.at(links, j[~earlier], copies[i[~earlier]])
            linked = np.unique(np.r_[a, b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (node[linked], links[linked], node[group[linked]])], ["node", "links", "root"]
            )


def link_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """Links vectors with a cosine of at least ``min_cosine`` and names the groups they form.

    Needs ``vec_id`` (unique) and ``embedding``; further columns are ignored. Equal vectors are compared once for all of
    them. A vector that is null, empty or zero, or holds a null or non-finite component, links with nothing. Vectors of
    different lengths never link with each other.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest vec_id of the group) and ``kept`` for the first of each group.
    """
    embedding = F.col("embedding").cast("array<double>")
    usable = F.expr(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    )
    rows = saved(
        vectors.select("vec_id", embedding.alias("vector")).select(
            "vec_id", F.when(usable, F.col("vector")).alias("vector"),
            F.when(usable, F.struct(F.xxhash64("vector").alias("x"), F.hash("vector").alias("y"))).alias("same"),
        ),
        "vectors",
    )
    nodes = saved(
        rows.where("same is not null").groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    cells = nodes.select("node", "copies", "vector").mapInArrow(
        _cells, "node long, copies long, vector array<double>, cells array<long>, shard long"
    ).withColumn("cell", F.col("shard"))
    found = saved(
        deal(cells, "node", part_rows).mapInArrow(lambda b: _compare(b, min_cosine), "node long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = saved(
        nodes.select("same", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")),
        "vector-groups",
    )
    return rows.select("vec_id", "same").join(named, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
