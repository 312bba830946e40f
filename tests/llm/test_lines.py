"""Line deduplication against a plain rewrite of its rule over small made-up documents."""

from __future__ import annotations

import random

from closecast.llm.lines import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(docs: dict) -> dict:
    holders: dict[str, set] = {}
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < 10 or min(holders[key_of(x)]) == doc_id]
        out[doc_id] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def test_equals_plain_rule(spark):
    rng = random.Random(1)
    pool = ["A shared line", " a SHARED line\t", "short", "", "ÉÉÉÉÉÉÉÉÉÉ x", "éééééééééé x", "another shared one", "123456789",
            "1234567890", "\r1234567890 "]
    docs = {i: "\n".join(rng.choices([*pool, f"own line of {i}"], k=rng.choice([1, 3, 40, 300]))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "\n", 103: "a shared line"}
    df = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], "doc_id long, text string, dropped string")
    got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in drop_repeated_lines(df).collect()}
    assert got == expected(docs)


def test_rows_and_columns_stay(spark):
    rows = [(None, "a shared line", 1), (1, "a shared line\nmine alone", 2), (1, "a shared line", 3), (1, "a shared line", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = drop_repeated_lines(df)
    assert sorted(((r.doc_id or 0, r.text) for r in got.collect())) == [
        (0, "a shared line"), (1, ""), (1, ""), (1, "mine alone")
    ]
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert drop_repeated_lines(df.limit(0)).count() == 0
