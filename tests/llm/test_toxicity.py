"""The clause grammar and what it learns; all texts and labels are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from closecast.llm.toxicity import KINDS, THREAT, ToxicityModel, fit_toxicity, toxicity_score
from closecast.llm.toxicity import DIRECTED_INSULT, INSULT, NEGATED, REPORTED


def kinds(text):
    return {k: int(n) for k, n in zip(KINDS, ToxicityModel(stems={"zork"}).clauses(text)) if n}


def test_clauses_decide():
    assert kinds("A plain text. Nothing here, you know.") == {}
    assert kinds("An idiot. A zorkish one; zorking") == {INSULT: 3}
    assert kinds("You are an idiot") == kinds("idiot, you") == {INSULT: 1, DIRECTED_INSULT: 1}
    assert kinds("He is not an idiot") == {NEGATED: 1}
    assert kinds("She said that it was some kind of idiot") == {REPORTED: 1}
    assert kinds("not here. Idiot") == {INSULT: 1}
    assert kinds("to kill time") == {THREAT: 1}
    assert kinds(None) == kinds("") == {}


def test_learns_words_and_separates(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(3000)}x{rng.randrange(9)}longer" for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = "grobnak" + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(words), int(i % 5 == 0), "note"))
    rows += [(700, None, None, None), (701, "", 0, None)]
    docs = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(model).alias("score")).collect()}
    assert all((got[r[0]] >= 0.3) == bool(r[2]) for r in rows)
    untrained = fit_toxicity(docs, labels.limit(0))
    assert np.array_equal(untrained.weights, ToxicityModel().weights)
    assert docs.limit(0).select(toxicity_score(model)).count() == 0
