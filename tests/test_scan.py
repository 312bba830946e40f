"""The range-partitioned running scan equals the window it replaces, also under skew and unions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from closecast.operators.history import asof_author_count, author_prior_count
from closecast.operators.scan import segmented_scan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # made-up rows: one hot key holds most rows, plus a null key and ties on the order column
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randint(0, 15), i, float(rng.randint(0, 40)))
            for i in range(700)]
    return spark.createDataFrame(rows, "g string, t int, k int, v double")


@pytest.mark.parametrize("op,value,inclusive", [
    ("sum", None, True), ("sum", None, False), ("sum", "v", True), ("min", "v", True), ("min", "v", False),
    ("max", "v", True), ("max", "v", False),
])
def test_scan_equals_window(spark, skewed, op, value, inclusive):
    got = segmented_scan(skewed, ["g"], ["t", "k"], value=value, op=op, inclusive=inclusive, out="r",
                         num_partitions=9)
    frame = Window.partitionBy("g").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    fn = {"sum": F.sum, "min": F.min, "max": F.max}[op]
    want = skewed.withColumn("e", fn(F.lit(1) if value is None else F.col(value)).over(frame))
    if op == "sum":
        want = want.withColumn("e", F.coalesce("e", F.lit(0)))
    joined = got.select("k", "r").join(want.select("k", "e"), "k")
    assert joined.count() == skewed.count()
    assert joined.where(~F.col("r").cast("double").eqNullSafe(F.col("e").cast("double"))).count() == 0


def test_scan_under_union(spark, skewed):
    a = segmented_scan(skewed, ["g"], ["t", "k"], out="r", num_partitions=5).withColumn("side", F.lit(1))
    b = segmented_scan(skewed, ["g"], ["t", "k"], out="r", num_partitions=3).withColumn("side", F.lit(2))
    both = a.unionByName(b).groupBy("k").agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    assert both.where(F.col("lo") != F.col("hi")).count() == 0


def test_history_examples(spark):
    # one author at times 1, 3, 3; probes at 0, 1, 2, 3, 9 and a new author
    train = spark.createDataFrame(
        [("r", "a", "u", 1), ("r", "b", "u", 3), ("r", "c", "u", 3), ("r", "d", None, 2)],
        "repo string, issue_id string, user_login string, t int",
    ).withColumn("created_at", F.timestamp_seconds("t"))
    prior = {r["issue_id"]: r["author_prior_count"] for r in author_prior_count(train).collect()}
    assert prior == {"a": 0, "b": 1, "c": 2, "d": 0}
    probes = spark.createDataFrame(
        [("o", str(t), "u", t) for t in (0, 1, 2, 3, 9)] + [("o", "new", "v", 5), ("o", "none", None, 5)],
        "repo string, issue_id string, user_login string, t int",
    ).withColumn("created_at", F.timestamp_seconds("t"))
    got = {r["issue_id"]: r["author_prior_count"] for r in asof_author_count(train, probes).collect()}
    assert got == {"0": 0, "1": 1, "2": 1, "3": 3, "9": 3, "new": 0, "none": 0}
