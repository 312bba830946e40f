"""SimHash groups against all pairs of fingerprints, over made-up values and texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from closecast.llm.components import connected_components
from closecast.llm.simhash import fingerprint, link_fingerprints, simhash_groups


def groups_of(items, linked) -> dict:
    """Smallest reachable item of each item, by repeated passes over all pairs."""
    name = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and name[a] != name[b]:
                    name[a] = name[b] = min(name[a], name[b])
                    changed = True
    return name


def test_fingerprint_by_definition():
    for text in ("One two  THREE four\tfive é É six", "a b", "a a a a a a a", "x"):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        want = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want
    assert fingerprint(None) == fingerprint("") == fingerprint(" \t\n") == 0


def test_links_connect_all_near_values(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 3, 5, 9]))) for c in centres for _ in range(60)}
    values = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = groups_of(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    for part_rows in (4096, 7):  # whole shards, and shards cut into parts
        found = {r.node: r.component for r in connected_components(link_fingerprints(nodes, 4, part_rows)).collect()}
        assert {v: found.get(v, v) for v in values} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(1, 1), (5, 4), (5, 4)]
    df = spark.createDataFrame(links, "a long, b long")
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 340)]} | {4: 4, 5: 4}
    assert {r.node: r.component for r in connected_components(df).collect()} == want
    assert connected_components(df.where("a = b")).count() == 0


def test_groups_of_texts(spark):
    rng = random.Random(2)
    long = [f"w{rng.randrange(900)}" for _ in range(3000)]
    changed = [*long[:1500], "other", *long[1501:]]
    docs = [(9, " ".join(long)), (4, " ".join(changed)), (6, " ".join(long)), (6, " ".join(long)), (7, "alone here"), (8, None),
            (3, ""), (None, "nobody's")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(df).collect() if r.doc_id)
    assert got == [(3, 3), (4, 4), (6, 4), (6, 4), (7, 7), (8, 3), (9, 4)]
    assert simhash_groups(df.limit(0)).count() == 0
