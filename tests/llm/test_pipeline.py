"""The corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(12)

    def text(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    passage, line, long = text(30), text(12), text(2000)
    docs = {i: f"{text(40)}\n{text(40)}" for i in range(40)}
    docs |= {50: f"{text(40)} idiot. You idiot. An idiot", 51: f"{text(30)}\n{line}", 52: f"{text(30)}\n{line}",
             53: long, 54: long + " more", 55: f"{text(20)} {passage} {text(20)}", 56: None, 57: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == kept.columns
        after.write.parquet(f"{tmp_path}/{i}")
        kept = spark.read.parquet(f"{tmp_path}/{i}")
        seen.append({r.doc_id: r.text for r in kept.collect()})
    assert set(docs) - set(seen[0]) == {50}
    assert line in seen[1][51] and line not in seen[1][52] and set(seen[1]) == set(seen[0])
    assert set(seen[1]) - set(seen[2]) == {54, 57}
    assert set(seen[2]) - set(seen[3]) == {55}

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == set(seen[3])
    assert all(len(ids) == 4 * n for ids, n in zip(packed.ids, packed.length))
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()
    assert np.frombuffer(packed.ids[packed.doc_id == 56].iloc[0], "<u4").tolist() == [0]


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    rng = random.Random(21)

    def text(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    passage, line = text(30), text(12)
    twice, known, other = text(60), text(60), f"{text(60)}\n{line}"
    rows = [(1, twice), (1, twice), (None, twice), (None, known), (None, known), (2, text(50)), (2, other), (3, f"{text(30)}\n{line}"),
            (None, f"{text(20)} {passage}"), (None, None), (4, None), (4, "")]
    # extra columns with names that the operators use themselves
    docs = spark.createDataFrame([(*row, i, i, i) for i, row in enumerate(rows)],
                                 "doc_id long, text string, chars int, n_dropped int, component_id int")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def after(stage, of=docs):
        result = stage(spark, of, str(tmp_path))
        assert result.columns == of.columns
        return {r.chars: r for r in result.collect()}

    assert len(after(corpus_pipeline.drop_toxic)) == len(rows)
    lines = after(corpus_pipeline.drop_lines)
    assert len(lines) == len(rows) and all(r.n_dropped == r.component_id == i for i, r in lines.items())
    assert line in lines[6].text and line not in lines[7].text
    copies = after(corpus_pipeline.drop_near_copies)
    assert len(copies) == 7 and len({0, 1} & set(copies)) == 1 and len({3, 4} & set(copies)) == 1
    assert {5, 6, 7, 8} <= set(copies) and {10, 11} & set(copies)
    assert set(range(len(rows))) - set(after(corpus_pipeline.drop_benchmark_text)) == {8}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
