"""License scan: base phrases against a plain word search, and how overlapping detections are resolved."""

from __future__ import annotations

import random
import re
from re import _parser

from closecast.llm.licenses import BASE, license_detections, scan_licenses, signature_rules


def expected(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, (label, _) in BASE.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}))


def test_base_phrases_equal_word_search(spark):
    rng = random.Random(6)
    pool = ["GNU", "general", "public", "license", "License,", "apache", "MIT", "cc", "by", "CC-BY", "é", "ü1", "mit\n", "x\x00y"]
    texts = [" ".join(rng.choices(pool, k=rng.choice([0, 3, 80]))) for _ in range(150)]
    texts += [None, "", "...", "GNU General\tPublic--License", "mit licenses", "ccc by", "İ mit license cc by",
              "cc by cc by mit license " * 2000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_outer_detection_counts(spark):
    texts = ["released under the GNU Lesser General Public License version 3", "CC BY-NC-SA 4.0", "a bsd license",
             "SPDX-License-Identifier: GPLv3", "nothing"]
    df = spark.createDataFrame([(1, t) for t in [*texts, texts[2]]], "doc_id long, text string")
    got = sorted((r.labels, r.score) for r in scan_licenses(df).collect())
    assert got == [([], 0.0), (["bsd"], 0.6), (["bsd"], 0.6), (["cc-by", "cc-by-nc-sa"], 0.9), (["gpl"], 0.95), (["lgpl"], 0.95)]
    assert scan_licenses(df.limit(0)).count() == 0
    assert len(signature_rules()) > 200


def matched_texts(parsed):
    """Every text that a parsed pattern matches, with one turn of each repeat."""
    texts = [""]
    for op, arg in parsed:
        parts = {
            "LITERAL": lambda: [chr(arg)],
            "IN": lambda: [chr(v if str(kind) == "LITERAL" else v[0]) for kind, v in arg],
            "MAX_REPEAT": lambda: [""] * (arg[0] == 0) + matched_texts(arg[2]),
            "SUBPATTERN": lambda: matched_texts(arg[-1]),
            "BRANCH": lambda: [text for branch in arg[1] for text in matched_texts(branch)],
        }[str(op)]()
        texts = [text + part for text in texts for part in parts]
    return texts


def test_every_rule_fires_on_its_own_example(spark):
    examples = []
    for _, keyword, pattern, priority, *_ in signature_rules():
        texts = matched_texts(_parser.parse(pattern))
        assert all(keyword in text.split() for text in texts), pattern
        examples.append((priority, texts[-1]))
    found = license_detections(spark.createDataFrame(examples, "doc_id long, text string"))
    fired = {r.doc_id for r in found.where("doc_id = priority").select("doc_id").collect()}
    assert [text for i, text in examples if i not in fired] == []


def test_notices_identifiers_and_short_names(spark):
    examples = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice": "isc",
        "you may not use this file except in compliance with the License.": "apache",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd", "Apache-2.0": "apache",
        "BSD-3-Clause": "bsd", "licensed under MIT": "mit", "https://www.gnu.org/licenses/gpl-3.0": "gpl",
    }
    df = spark.createDataFrame(list(enumerate(examples)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(df).collect()}
    assert [got[i] for i in range(len(examples))] == [[label] for label in examples.values()]
