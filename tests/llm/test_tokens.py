"""Word-wise encoding against the tokenizer itself, packing and token files as exact round trips."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from closecast.llm.packing import OpenSequences, pack_documents
from closecast.llm.simple8b import decode_ids, encode_ids
from closecast.llm.token_files import read_token_files, write_token_files
from closecast.llm.tokens import encode, tokenizer_file, word_ids

TEXTS = [
    "Plain words, and more. It's the dog's... isn't it?", "ÉÀÜ éàü étude ΣΑΣ ΌΣΟΣ İstanbul ﬁn K Å", "tab\tnew\nline\r\x0b\x0c\x1c\x85\xa0 x",
    "日本語 текст ,. .,, a1b2 12345 «quoted». word».", "", " ", "\n\n", None, "x" * 5000, "ß ẞ ŉ ǆ ǅ ʰ ͅ ª º ٣ Ⅷ", "emoji 👩‍👩‍👧 end.", "A.b,C", "the,", "THE.",
]


@pytest.fixture(scope="module")
def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("word_bpe_49k.json")


@lru_cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def ids_of(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_tokenizer(path):
    rng = random.Random(1)
    alphabet = "abcXYZ éÉßçñ.,;'\"-!?\n\t019«»—́"
    for text in TEXTS + ["".join(rng.choices(alphabet, k=60)) for _ in range(400)]:
        assert np.frombuffer(encode(text, word_ids(path)), "<u4").tolist() == ids_of(path, text), text


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("limit", [2, 50_000, 2**32])
def test_simple8b_round_trip(n, limit):
    ids = np.random.default_rng(n).integers(0, limit, n).astype(np.uint32)
    ids[3 : n // 2] = 0
    words, per_block = encode_ids(ids)
    assert (decode_ids(words, per_block, n) == ids).all() and per_block.sum() == len(words)


def test_token_files_round_trip(spark, path, tmp_path):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    write_token_files(df, path, f"{tmp_path}/tokens")
    got = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [r[0] for r in want]
    at = 0
    for r, (_, text, _) in zip(got, want):
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == [*ids_of(path, text), 2]
        at += len(r.ids) // 4
    write_token_files(df.limit(0), path, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_best_fit_takes_the_fullest_and_closes_it():
    bins = OpenSequences(10, 2)
    assert bins.add("a", 6) == [] and bins.add("b", 3) == [] and bins.add("c", 7) == []
    assert bins.add("d", 3) == [[("c", 0), ("d", 7)]]
    assert bins.add("e", 5) == [] and bins.add("f", 9) == [[("a", 0), ("b", 6)]]
    assert list(bins.rest()) == [[("f", 0)], [("e", 0)]]


def test_packing_is_whole_and_tight(spark, path):
    rng = random.Random(5)
    rows = [(i, " ".join(["word"] * rng.choice([0, 3, 20, 70, 300]))) for i in range(300)] + [(400, None), (401, ""), (1, "again")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, piece int")
    p = pack_documents(df, path, sequence_tokens=100, open_sequences=8).toPandas()
    assert p.length.sum() == sum(len(ids_of(path, t)) + 1 for _, t in rows)
    p = p.sort_values(["sequence_id", "offset"])
    assert (p.offset == p.groupby("sequence_id").length.cumsum() - p.length).all()
    assert (p.groupby("sequence_id").length.sum() <= 100).all()
    assert p.sequence_id.nunique() <= 1.05 * -(-p.length.sum() // 100) + 1
    long = p[p.doc_id.isin(p[p.piece > 0].doc_id)].sort_values(["doc_id", "piece"])
    assert (long.start == 100 * long.piece).all()
    assert pack_documents(df.limit(0), path).count() == 0
