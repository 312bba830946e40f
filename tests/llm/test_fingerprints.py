"""Piecewise fingerprints: whole texts, edits of known size and the edit distance of pieces."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from closecast.llm import fingerprints
from closecast.llm.fingerprints import fingerprint, fingerprint_of, likeness, likeness_of


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijé", k=rng.randrange(2, 9))) for _ in range(words))


def plain_alike(a: list, b: list) -> float:
    """Edit distance with insertions and deletions only, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(before[j - 1] if x == y else 1 + min(before[j], row[-1]))
    return 1 - row[-1] / (len(a) + len(b))


def test_pieces_are_compared_by_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices(["AA", "Ab", "bb", "cA"], k=rng.randrange(1, 65)) for _ in "ab")
        assert abs(fingerprints._pieces_alike("".join(a), "".join(b)) - plain_alike(a, b)) < 1e-12


def test_likeness_follows_the_size_of_the_edit():
    rng = random.Random(3)
    for words in (60, 500, 20_000):
        text, other = made_up_text(rng, words), made_up_text(rng, words)
        middle = len(text) // 2
        near = likeness_of(fingerprint_of(text), fingerprint_of(text[:middle] + "X" + text[middle:]))
        half = likeness_of(fingerprint_of(text), fingerprint_of(text[:middle] + other[middle:]))
        assert near > 0.85 and 0.25 < half < 0.75
        assert likeness_of(fingerprint_of(text), fingerprint_of(other)) < 0.15
        assert likeness_of(fingerprint_of(text), fingerprint_of(text)) == 1
        # a common level is found although one text is longer
        assert likeness_of(fingerprint_of(text), fingerprint_of(text + " " + other)) > 0.4


def test_blocks_do_not_show(monkeypatch):
    text = made_up_text(random.Random(4), 3000)
    whole = fingerprint_of(text)
    monkeypatch.setattr(fingerprints, "BLOCK", 1 << 13)
    assert fingerprint_of(text) == whole


def test_odd_texts(spark):
    texts = [None, "", "a", "a", "\x00" * 5000, "ab" * 100_000, "é😀"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, fingerprint string")
    prints = df.select("id", fingerprint(F.col("text")).alias("print"))
    got = {r.id: r.print for r in prints.collect()}
    assert got[0] == got[1] and got[2] == got[3] != got[1] and len(set(got.values())) == 5
    pairs = prints.select("id", likeness(F.col("print"), F.lit(got[2])).alias("alike"), likeness(F.col("print"), F.lit(None).cast("string")).alias("none"))
    assert {r.id: (r.alike, r.none) for r in pairs.collect()} == {i: (float(i in (2, 3)), None) for i in range(len(texts))}
    assert df.limit(0).select(fingerprint(F.col("text"))).count() == 0
