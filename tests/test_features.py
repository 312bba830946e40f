"""Feature jobs against their reference SQL, and properties of the split and baselines."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from closecast.operators import features as feat
from closecast.operators import history, sampling, weights
from closecast.plans import features
from tests.conftest import assert_same, duck

CASES = [
    ("text_features", features.TEXT_FEATURES_SQL),
    ("time_features", features.TIME_FEATURES_SQL),
    ("author_prior_count", features.AUTHOR_PRIOR_COUNT_SQL),
    ("author_history", features.AUTHOR_HISTORY_SQL),
    ("asof_author_count", features.ASOF_AUTHOR_COUNT_SQL),
    ("feature_profile", features.FEATURE_PROFILE_SQL),
    ("fit_vocabulary", features.FIT_VOCABULARY_SQL),
    ("one_hot_encode", features.ONE_HOT_ENCODE_SQL),
    ("fit_scaler", features.FIT_SCALER_SQL),
    ("standardize_features", features.STANDARDIZE_FEATURES_SQL),
    ("class_weights", features.CLASS_WEIGHTS_SQL),
    ("group_weights", features.GROUP_WEIGHTS_SQL),
    ("majority_baseline", features.MAJORITY_BASELINE_SQL),
    ("leakage_audit", features.LEAKAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(features, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)


def test_split_sizes_are_exact(spark, sf001):
    rows = features.stratified_split(spark, sf001).groupBy("split", "target").count().collect()
    counts = {(r["split"], r["target"]): r["count"] for r in rows}
    n = sum(counts.values())
    test = counts.get(("test", 0), 0) + counts.get(("test", 1), 0)
    assert test == math.ceil(0.2 * n)
    m = n - test
    val = counts.get(("validation", 0), 0) + counts.get(("validation", 1), 0)
    assert val == math.ceil(0.2 * m)
    pos = sum(v for (s, t), v in counts.items() if t == 1)
    quota = sampling.largest_remainder(test, {0: n - pos, 1: pos})
    assert counts.get(("test", 1), 0) == quota[1]


def test_split_ignores_partitioning(spark, sf001):
    a = features.stratified_split(spark, sf001)
    b = sampling.stratified_split(
        features._domain(spark, sf001, "train").select("repo", "issue_id", "target").repartition(7, "issue_id")
    )
    diff = a.join(b.withColumnRenamed("split", "split_b"), ["repo", "issue_id"]).where(
        F.col("split") != F.col("split_b")
    )
    assert diff.count() == 0


def test_largest_remainder_example():
    assert sum(sampling.largest_remainder(2052, {0: 6474, 1: 3786}).values()) == 2052


def test_prior_baseline_rate_within_bound(spark, sf001):
    df = features.prior_baseline(spark, sf001)
    train = features._domain(spark, sf001, "train")
    rate = train.agg(F.avg("target")).collect()[0][0]
    dom = features._domain(spark, sf001, "train").select("repo", "issue_id", "domain").unionByName(
        features._domain(spark, sf001, "ood").select("repo", "issue_id", "domain")
    )
    for r in df.join(dom, ["repo", "issue_id"]).groupBy("domain").agg(
        F.avg("prediction").alias("share"), F.count(F.lit(1)).alias("n")
    ).collect():
        bound = 4 * math.sqrt(rate * (1 - rate) / r["n"]) + 1 / r["n"]
        assert abs(r["share"] - rate) <= bound


def _brute_holdout(pdf, fraction, label="target"):
    """Per class, the first largest-remainder share of rows in (hash, key) order."""
    n = len(pdf)
    counts = pdf[label].value_counts().to_dict()
    quota = sampling.largest_remainder(math.ceil(Fraction(str(fraction)) * n), counts)
    keep = set()
    for c, grp in pdf.groupby(label):
        ordered = grp.sort_values(["_h", "repo", "issue_id"])
        keep |= set(map(tuple, ordered[["repo", "issue_id"]].head(quota[c]).to_numpy().tolist()))
    return keep


@pytest.mark.parametrize("bucket_bits,max_edge_rows", [(14, 100_000), (3, 4), (2, 1)])
def test_refined_edge_buckets_give_the_brute_force_holdout(spark, bucket_bits, max_edge_rows):
    # small made-up table: a heavy class, a light class, keys sharing repos and ids
    rows = [("r%d" % (i % 3), str(i // 3), int(i % 7 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "repo string, issue_id string, target int")
    got = sampling.exact_holdout(df, "target", 0.2, 42, "test", ["repo", "issue_id"],
                                 bucket_bits=bucket_bits, max_edge_rows=max_edge_rows)
    chosen = {(r["repo"], r["issue_id"]) for r in got.where(F.col("_holdout")).collect()}
    assert got.count() == 600
    hashed = df.withColumn("_h", sampling.seeded_hash(42, "test", F.col("repo"), F.col("issue_id"))).toPandas()
    assert chosen == _brute_holdout(hashed, 0.2)


def test_holdout_of_a_single_class_and_of_everything(spark):
    df = spark.createDataFrame([("a", str(i), 1) for i in range(50)], "repo string, issue_id string, target int")
    whole = sampling.exact_holdout(df, "target", 1.0, 7, "test", ["repo", "issue_id"], bucket_bits=2, max_edge_rows=1)
    assert whole.where(F.col("_holdout")).count() == 50
    none = sampling.exact_holdout(df, "target", 0.0, 7, "test", ["repo", "issue_id"], bucket_bits=2, max_edge_rows=1)
    assert none.where(F.col("_holdout")).count() == 0


def test_one_scan_history_counts_equal_brute_force(spark):
    # made-up rows: one author writes most of them, creation times repeat, some logins are null
    t0 = datetime(2024, 1, 1)
    train, probes = [], []
    for i in range(300):
        login = None if i % 17 == 0 else ("hot" if i % 3 else f"a{i % 5}")
        row = ("r%d" % (i % 2), str(i), login, t0 + timedelta(hours=i // 4))
        (probes if i % 4 == 3 else train).append(row)
    schema = "repo string, issue_id string, user_login string, created_at timestamp"
    got = history.with_history_counts(spark.createDataFrame(train, schema), spark.createDataFrame(probes, schema))
    got = {(r["repo"], r["issue_id"]): r["author_prior_count"] for r in got.collect()}
    assert len(got) == len(train) + len(probes)
    for repo, issue, login, ts in train:
        want = 0 if login is None else sum(
            1 for r2, i2, l2, t2 in train if l2 == login and (t2, r2, i2) < (ts, repo, issue)
        )
        assert got[(repo, issue)] == want
    for repo, issue, login, ts in probes:
        want = 0 if login is None else sum(1 for _, _, l2, t2 in train if l2 == login and t2 <= ts)
        assert got[(repo, issue)] == want


def test_many_category_values(spark):
    n = 20_000
    rows = spark.range(n).select(
        F.concat(F.lit("o/"), "id").alias("repo"), F.col("id").cast("string").alias("issue_id"), F.lit(None).cast("string").alias("author_association"),
        (F.col("id") % 2).cast("int").alias("target"),
    )
    table = feat.vocabulary_table(rows).where("column = 'repo'").toPandas().sort_values("position")
    assert list(table.value) == sorted(f"o/{i}" for i in range(n)) and list(table.position) == list(range(n))
    encoded = feat.one_hot_long(rows.where("issue_id % 5000 = 7"), feat.fit_vocabulary(rows))
    assert encoded.count() == 4 * (n + 1)
    assert sorted(r.feature for r in encoded.where("value = 1 and repo = 'o/7'").collect()) == ["aa_UNKNOWN", "repo_o/7"]
    assert weights.group_weights(rows).where("weight = 1").count() == n
