"""Spelling variants against a comparison of all pairs of words, on small made-up vocabularies."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from closecast.llm.spellings import Acceptor, near_words, spelling_forms


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(rng: random.Random, count: int, letters: str = "aabé") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randrange(6, 10))) for _ in range(count)]


def test_acceptor_is_minimal_and_lists_every_pair_once():
    words = sorted(set(made_up_words(random.Random(1), 150)) | {"", "a"})
    machine = Acceptor(words)
    assert sorted(machine.common(machine.start, machine.start)) == words
    endings = [frozenset(machine.common(state, state)) for state in range(len(machine.states))]
    assert len(set(endings)) == len(endings)
    found = [tuple(sorted(pair)) for pair in machine.near_pairs()]
    assert sorted(found) == sorted(pair for pair in combinations(words, 2) if one_edit(*pair))


def test_large_groups_are_dealt_out(spark):
    words = sorted(set(made_up_words(random.Random(2), 200, "ab")))
    df = spark.createDataFrame([(w, 7) for w in words], "word string, n long")
    want = {pair for a, b in combinations(words, 2) if one_edit(a, b) for pair in ((a, b), (b, a))}
    for part_words in (3, 1000):
        got = [(r.word, r.near) for r in near_words(df, 6, part_words).collect()]
        assert len(got) == len(want) and set(got) == want


def test_forms_and_roots(spark):
    rng = random.Random(3)
    words = [w for w in made_up_words(rng, 120) for _ in range(rng.choice([1, 4, 5, 6, 30, 200]))]
    words += ["abcdefg"] * 125 + ["abcdef"] * 25 + ["abcde"] * 99 + ["abcdeff"] * 5
    counts = {w: n for w, n in Counter(words).items() if n >= 5 and len(w) >= 6}
    want = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit(x, word)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 5 * n else None
        want[word] = (form, n, len(near), counts.get(form))
    df = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    got = {r.word: r for r in spelling_forms(df).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word
    assert (got["abcdeff"].form, got["abcdeff"].root) == ("abcdefg", "abcdefg")
    assert spelling_forms(df.limit(0)).count() == 0
