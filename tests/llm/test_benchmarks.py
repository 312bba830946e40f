"""Benchmark search against direct comparison at every word, over small made-up texts."""

from __future__ import annotations

import random
import re

from closecast.llm import benchmarks
from closecast.llm.benchmarks import find_benchmark_text


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, size):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        wanted = words(item)
        n = min(size, len(wanted))
        windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def test_equals_direct_comparison(spark, monkeypatch):
    rng = random.Random(3)
    def text(n):
        return " ".join(rng.choices(["Aa", "b", "c,", "É", "d\x00e"], k=n))
    items = [(i, text(rng.choice([0, 1, 3, 4, 9]))) for i in range(2, 14)] + [(20, None), (21, "..."), (22, items_copy := text(8)),
                                                                             (23, items_copy)]
    docs = [(i, text(rng.choice([0, 2, 5, 60]))) for i in range(60)] + [(100, None), (101, items_copy.upper()), (102, "Aa")]
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_ids string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for limit in (10**6, 10):  # in one block of items, and in several
        monkeypatch.setattr(benchmarks, "WORDS_PER_BROADCAST", limit)
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_text(docs_df, items_df, 4).collect()}
        assert got == {i: expected(t, items, 4) for i, t in docs}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_text(docs, items).collect()] == [(2, 0, [])]
    assert find_benchmark_text(docs.limit(0), items).count() == 0
