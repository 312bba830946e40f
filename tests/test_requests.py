"""Request validation, batch envelope and serving skew against reference SQL, plus edge cases."""

from __future__ import annotations

import pytest

from closecast.functions.rules import parse_instant
from closecast.operators import requests as req
from closecast.plans import requests
from closecast.session import configure
from tests.conftest import assert_same, duck

CASES = [
    ("validate_requests", requests.VALIDATE_REQUESTS_SQL),
    ("batch_envelope", requests.BATCH_ENVELOPE_SQL),
    ("serving_features_skew", requests.SERVING_FEATURES_SKEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(requests, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)


def test_validation_edge_cases(spark):
    # made-up payloads for the test
    full = '"title": "t", "repo": "o/r", "author_association": "NONE", "user_login": "u"'
    payloads = [
        (1, '{' + full + ', "created_at": "2025-06-15T23:30:00-05:00"}'),
        (2, '{' + full + ', "body": "", "created_at": "2025-06-15 23:30:00Z"}'),
        (3, '{"repo": "o/r", "author_association": "NONE", "user_login": "u", "created_at": "2025-06-15T00:00:00Z"}'),
        (4, '{"foo": 1}'),
        (5, '{' + full + ', "created_at": "yesterday"}'),
        (6, '{' + full + ', "body": null, "created_at": "2025-06-15T00:00:00Z"}'),
        (7, '{"title": "t", "repo": 12345, "author_association": "NONE", "user_login": "u", "created_at": "2025'),
        (8, '[1, 2]'),
        (9, '{' + full + ', "created_at": "2025-02-30T00:00:00Z", "extra": true}'),
    ]
    df = spark.createDataFrame(payloads, "request_id long, payload string")
    got = {r["request_id"]: (r["is_valid"], list(r["errors"]), r["body"])
           for r in req.validate_requests(df).collect()}
    assert got[1] == (True, [], "")
    assert got[2] == (True, [], "")
    assert got[3][0] is False and got[3][1] == ["title: missing"]
    assert got[4][1][0] == "title: missing" and len(got[4][1]) == 5
    assert got[5][1] == ["created_at: not an ISO 8601 date-time"]
    assert got[6][1] == ["body: not a string"]
    assert got[7][1] == ["payload: not a JSON object"]
    assert got[8][1] == ["payload: not a JSON object"]
    assert got[9][1] == ["created_at: not an ISO 8601 date-time"]


def test_odd_payloads_and_offsets(spark):
    """Payloads are made up: text after the object is an error, repeated keys and short offsets are not."""
    configure(spark)
    fields = '"title": "t", "repo": "r", "author_association": "NONE", "user_login": "u"'
    good = ["2025-01-02T03:04:05+0530", "2025-01-02T03:04:05+05", "2025-01-02 03:04:05Z"]
    payloads = [f'{{{fields}, "created_at": "{t}"}}' for t in good] + [f'{{{fields}, "title": "x", "created_at": "{good[2]}"}}']
    bad = [payloads[2] + tail for tail in (" garbage", "{}", "]", "}", ', {"a": 1}', ', "a": 1')]
    bad += [payloads[0].replace(good[0], t) for t in ("12:30", "2025")]
    df = spark.createDataFrame(list(enumerate(payloads + bad)), "request_id long, payload string")
    valid = [r.is_valid for r in req.validate_requests(df).orderBy("request_id").collect()]
    assert valid == [True] * len(payloads) + [False] * len(bad)


def test_a_time_alone_is_no_instant(spark):
    df = spark.createDataFrame([("12:30",), ("2025",), ("2025-01-02T00:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(parse_instant(df.t)).collect()] == [True, True, False]
