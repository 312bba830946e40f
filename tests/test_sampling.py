"""Queries without an exact SQL answer, checked against brute force: coverage sample and approximate quantiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from closecast.plans import evaluation


def test_coverage_sample_laws(spark, sf001):
    got = evaluation.coverage_sample(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/model_scores.parquet").where(
        (F.col("model") == "weighted_network") & (F.col("seed") == 42) & (F.col("split") == "test")
    ).select("repo", "issue_id", "target").toPandas()
    present = set(map(tuple, rows[["repo", "target"]].drop_duplicates().to_numpy().tolist()))
    cover = got[got.reason == "coverage"]
    assert set(map(tuple, cover[["repo", "target"]].to_numpy().tolist())) == present
    assert len(cover) == len(present)
    r = max(25 - len(cover), 0)
    pos = max(1, math.floor(r * rows.target.mean())) if r else 0
    quota = got[got.reason == "quota"]
    supply = rows.merge(cover[["repo", "issue_id"]], how="left", indicator=True)
    supply = supply[supply._merge == "left_only"]
    assert (quota.target == 1).sum() == min(pos, int((supply.target == 1).sum()))
    assert (quota.target == 0).sum() == min(r - pos, int((supply.target == 0).sum()))
    assert not got.duplicated(["repo", "issue_id"]).any()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = evaluation.approx_score_quantiles(spark, sf001).toPandas()
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet").toPandas()
    for (model, seed, split), grp in scores.groupby(["model", "seed", "split"]):
        values = np.sort(grp.probability.to_numpy())
        n = len(values)
        mine = got[(got.model == model) & (got.seed == seed) & (got.split == split)]
        assert len(mine) == 9 and (mine.rows == n).all()
        for q, v in zip(mine.q, mine.value):
            assert v in values
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = math.ceil(q * n)
            slack = 0.001 * n
            assert lo - slack <= target <= hi + slack or abs(target - lo) <= slack or abs(target - hi) <= slack
