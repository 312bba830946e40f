"""Removal of repeated passages against a count of every passage, over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from closecast.llm.repeats import remove_repeats


def expected(texts, size):
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("size", [20, 400])
def test_equals_count_of_all_passages(spark, size):
    rng = random.Random(size)

    def text(n):
        return "".join(rng.choices("abcdé ", k=n))

    shared = [text(n) for n in (size // 2, size - 1, size, size + 1, 2 * size, 5 * size)]
    texts = [text(rng.randrange(3 * size)) + "".join(rng.choice(shared) + text(rng.randrange(size)) for _ in range(rng.randrange(4)))
             for _ in range(120)]
    texts += [texts[3], texts[3], "x" * 3 * size, "ab" * size + "c" + "ab" * size, "", None, shared[5], shared[5] + shared[4]]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    want = expected([(t or "").encode() for t in texts], size)
    for part_rows in (2000, 3):  # whole groups, and groups cut into parts
        got = sorted(remove_repeats(df, size, part_rows).collect(), key=lambda r: r.doc_id)
        assert [(r.n_bytes, sum(b - a for a, b in r.removed), len(r.removed), bytes(r.kept)) for r in got] == want
    assert remove_repeats(df.limit(0), size).count() == 0
