"""Raw export reading, request envelopes, key operators and batch predictions."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closecast.operators import keys
from closecast.plans import models, requests
from closecast.sources.raw import read_posts, read_raw


def test_read_raw_round_trip(spark, sf0001, tmp_path):
    table = pq.read_table(os.path.join(sf0001, "issue_items.parquet")).to_pylist()
    by_repo: dict[str, list] = {}
    for row in sorted(table, key=lambda r: (r["repo"], r["src_pos"])):
        item = {k: v for k, v in row.items() if k not in ("repo", "src_pos")}
        # absent keys stay absent; present JSON text is embedded as JSON
        for k in ("pull_request", "milestone"):
            if item[k] is None:
                del item[k]
            else:
                item[k] = json.loads(item[k])
        by_repo.setdefault(row["repo"], []).append(item)
    for repo, items in by_repo.items():
        with open(tmp_path / (repo.replace("/", "__") + ".json"), "w") as fh:
            json.dump(items, fh)
    got = read_raw(spark, str(tmp_path))
    want = spark.read.parquet(os.path.join(sf0001, "issue_items.parquet"))
    assert got.count() == want.count()
    g = got.select("repo", "id", "title", (F.col("pull_request").isNotNull()).alias("pr"),
                   (F.col("milestone").isNotNull() & (F.col("milestone") != "null")).alias("ms"),
                   "user.login").groupBy("repo", "id", "title", "pr", "ms", "login").count()
    w = want.select("repo", "id", "title", (F.col("pull_request").isNotNull()).alias("pr"),
                    (F.col("milestone").isNotNull() & (F.col("milestone") != "null")).alias("ms"),
                    "user.login").groupBy("repo", "id", "title", "pr", "ms", "login").count()
    assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0


def test_both_forms_and_bad_exports(spark, tmp_path):
    # made-up export items for the test
    items = [{"id": i, "title": f"line\none {i}", "pull_request": None, "more": {"a": [1]}} for i in range(300)]
    (tmp_path / "o__lines.json").write_text("\n".join(json.dumps(i) for i in items) + "\r\n\n")
    (tmp_path / "o__array.json").write_text("\n" + json.dumps(items, indent=2))
    for split in ("64b", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = read_raw(spark, str(tmp_path)).select("repo", "src_pos", "id", "title", "pull_request", "milestone").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        for repo in ("o/lines", "o/array"):
            rows = sorted((r for r in got if r.repo == repo), key=lambda r: r.src_pos)
            assert [(r.id, r.title) for r in rows] == [(i["id"], i["title"]) for i in items]
            assert {(r.pull_request, r.milestone) for r in rows} == {("null", None)}
    for i, bad in enumerate(['{"id": 1}\n{"id": ', '[{"id": 1}] x', '[{"id": 1}', '{"id": 1}\n3', '[4]', '{"id": 1} {"id": 2}']):
        folder = tmp_path / f"bad-{i}"
        folder.mkdir()
        (folder / "o__bad.json").write_text(bad)
        with pytest.raises(Exception, match="not valid JSON: o__bad.json"):
            read_raw(spark, str(folder)).collect()


def test_arrays_are_read_in_splits(spark, tmp_path):
    # made-up export items with braces, quotes and backslashes in their texts
    texts = ["}", "{", '"}', "\\", '\\"{', "a}, {", "é]}", "", "}" * 40, "x" * 900]
    items = [{"id": i, "title": texts[i % 10], "user": {"login": texts[i % 7], "type": "User"}} for i in range(200)]
    (tmp_path / "o__one.json").write_text(json.dumps(items, ensure_ascii=False))
    (tmp_path / "o__none.json").write_text("[ ]\n")
    for split in (400, 1 << 27):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = read_raw(spark, str(tmp_path)).select("repo", "src_pos", "id", "title", "user.login", F.input_file_name().alias("part")).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        rows = sorted(got, key=lambda r: r.src_pos)
        assert [(r.repo, r.id, r.title, r.login) for r in rows] == [("o/one", i["id"], i["title"], i["user"]["login"]) for i in items]
        assert split > 400 or len({r.part for r in rows}) > 5
    for i, bad in enumerate(['[{"id": 1},]', '[{"id": 1} {"id": 2}]', '[{"id": 1}[]', '[{"id": 1}}, {"id": 2]', '[', '[{"id": 1}, 2]', '[{"id": "1}]', '[[{"id": 1}]]']):
        folder = tmp_path / f"bad-{i}"
        folder.mkdir()
        (folder / "o__bad.json").write_text(bad)
        with pytest.raises(Exception, match="not valid JSON: o__bad.json"):
            read_raw(spark, str(folder)).collect()


def test_posts(spark):
    # made-up request bodies for the test
    good = {"title": "a", "repo": "o/r", "author_association": "NONE", "user_login": "u", "created_at": "2025-01-01T00:00:00Z"}
    one, two = json.dumps(good), json.dumps(good | {"title": "b", "body": "é {x"})
    bodies = [
        one, f'{{"source": "x", "issues": [{one}, {two}], "more": 1}}', '{"issues": []}', '{"issues": null}', '{"issues": {}}', "not json",
        f'{{"issues": [{one}, {{"title": 3}}]}}', f"[{one}]", f'{{"issues": [{one}, 5]}}', one + " x", None, f'{{"issues": [{one}]}}',
    ]
    posts = spark.createDataFrame(list(enumerate(bodies)), "post_id long, body string")
    accepted, rejected = read_posts(posts)
    got = sorted((r.post_id, r.position, r.total, r.title, r.body) for r in accepted.collect())
    assert got == [(0, 0, 1, "a", ""), (1, 0, 2, "a", ""), (1, 1, 2, "b", "é {x"), (11, 0, 1, "a", "")]
    reasons = {r.post_id: r.reason for r in rejected.collect()}
    assert set(reasons) == set(range(12)) - {0, 1, 11}
    assert reasons[2] == "issues: empty" and reasons[3] == reasons[4] == "issues: not a list" and reasons[5] == "not a JSON object"
    assert reasons[6].startswith("request 1: title: not a string") and reasons[8] == "request 1: payload: not a JSON object"


def test_key_operators(spark):
    df = spark.createDataFrame([("r", "1"), ("r", "2"), ("s", "1")], "repo string, issue_id string")
    picked = spark.createDataFrame([("r", "2")], "repo string, issue_id string")
    assert keys.lookup_keys(df, picked, ["repo", "issue_id"]).count() == 1
    assert keys.exclude_keys(df, picked, ["repo", "issue_id"]).count() == 2
    assert keys.union_keys(df, picked, df, key=["repo", "issue_id"]).count() == 3
    with pytest.raises(ValueError):
        keys.lookup_keys(df, spark.createDataFrame([("x", "9")], "repo string, issue_id string"),
                         ["repo", "issue_id"])


def test_predict_batches_all_or_nothing(spark, sf0001):
    out = models.predict_batches(spark, sf0001).toPandas()
    env = {r["batch_id"]: r for r in requests.batch_envelope(spark, sf0001).collect()}
    accepted = {b for b, r in env.items() if r["accepted"]}
    assert set(out.batch_id) == accepted
    for b, grp in out.groupby("batch_id"):
        assert len(grp) == env[b]["total"] and (grp.total == env[b]["total"]).all()
        assert list(grp.sort_values(["pos", "request_id"]).request_id) == list(env[b]["request_ids"])
    assert out.p_close_7d.notna().all()