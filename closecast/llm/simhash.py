"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are one node. Two fingerprints that differ in few bits agree on at least
two of some equal blocks of bits, so the nodes are dealt into shards by every pair of blocks, and each
shard builds a BK-tree of its own, whose children are keyed by their distance to the
parent. A search only follows the edges that can lead within the radius. A shard returns
a tree of links and not all pairs; the links of all shards are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.llm.components import connected_components
from closecast.llm.shards import deal, whole_shards
from closecast.session import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BITS = 64
# Fingerprints of a shard that one tree holds; two parts of a larger shard share a tree.
PART_ROWS = 4096
# Pairs of query and tree node that are looked at together.
FRONTIER = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set where over half of the word shingles' hashes have it set; without words it is zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(n)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            columns = [batch.column("doc_id"), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(of_batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class BKForest:
    """BK-trees of several shards side by side; ``shard`` must be sorted and values distinct within a shard."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        self.root = np.searchsorted(shard, shard)
        rest = np.flatnonzero(self.root != np.arange(len(values)))
        parent, edges, nodes = self.root[rest], [], []
        while len(rest):
            edge = parent * (BITS + 1) + np.bitwise_count(values[rest] ^ values[parent])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            nodes.append(rest[first])
            stays = np.ones(len(rest), bool)
            stays[first] = False
            parent, rest = rest[first][which][stays], rest[stays]
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order], np.concatenate(nodes)[order] if nodes else edges

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and node at most ``radius`` bits apart, level by level."""
        node = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield queries[near], node[near]
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            n = high - low
            child = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            queries, node = np.repeat(queries, n), self.nodes[child]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of linked items; a group is named by its smallest item."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]


def _tree_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within each shard, at most one per value."""
    forest, group = BKForest(values, shard), np.arange(len(values))
    reach = np.cumsum(np.bincount(forest.root, minlength=len(values))[forest.root])
    for part in np.split(np.arange(len(values)), np.searchsorted(reach, np.arange(FRONTIER, reach[-1], FRONTIER))):
        for a, b in forest.within(part, radius):
            group = join_groups(group, a, b)
    linked = np.flatnonzero(group != np.arange(len(values)))
    return values[linked], values[group[linked]]


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    rows = nodes.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in whole_shards(batches):
            values, shard = (shards.column(c).to_numpy() for c in ("fingerprint", "shard"))
            a, b = _tree_links(values.view(np.uint64), shard, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return deal(rows, "fingerprint", part_rows).select("shard", "fingerprint").mapInArrow(links, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Needs ``doc_id`` and ``text``; further columns are ignored. Texts without words have the fingerprint
    zero and are linked like any other. Repeated rows are returned as often as they come;
    a null doc_id is never a group's name unless its whole group has none.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest doc_id of the group.
    """
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprint-nodes")
    groups = connected_components(link_fingerprints(nodes, max_bits))
    named = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    named = saved(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = saved(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
