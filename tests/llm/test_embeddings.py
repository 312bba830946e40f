"""Lattice hashing against all pairs of made-up vectors."""

from __future__ import annotations

import numpy as np

from closecast.llm.embeddings import SHORTEST, link_embeddings, nearest_e8


def test_nearest_lattice_point():
    rng = np.random.default_rng(3)
    x = rng.normal(0, 2, (500, 8))
    near = nearest_e8(x)
    assert len(SHORTEST) == 240 and np.allclose((SHORTEST**2).sum(axis=1), 2)
    for neighbour in SHORTEST:  # no neighbouring lattice point is closer
        assert (((x - near) ** 2).sum(axis=1) <= ((x - near - neighbour) ** 2).sum(axis=1) + 1e-9).all()


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 32))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(0, 0.12, (300, 32))
    x[50:60] = x[50]
    x[60] = 3 * x[50]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [1.0] * 31, [1e-9, 2.0], [0.0] * 32, [float("nan")] * 32, [float("inf"), *[1.0] * 31], [None, *[1.0] * 31], []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95 - 1e-12
    name = np.arange(300)
    for _ in range(300):
        name = np.where(near, name[None, :], 999).min(axis=1)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, links int")
    for part_rows in (2048, 5):  # whole cells, and cells cut into parts
        got = {r.vec_id: r for r in link_embeddings(df, part_rows=part_rows).collect()}
        assert len(got) == len(rows)
        found = sum(got[i].n_links for i in range(300))
        assert all(got[i].n_links <= near[i].sum() - 1 for i in range(300))
        assert found >= 0.98 * (near.sum() - 300)
        assert np.mean([got[i].component_id == name[i] for i in range(300)]) > 0.98
        assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1006))
    assert link_embeddings(df.limit(0)).count() == 0
