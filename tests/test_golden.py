"""Freezing a golden set: raw fields match the cleaned rows, expected outputs match the bundle's scores."""

from __future__ import annotations

import numpy as np
import pandas as pd

from closecast.models import network
from closecast.models.bundle import load_bundle
from closecast.operators import gates
from closecast.plans import cleaning, models
from tests.conftest import duck


def test_frozen_golden_set_matches_cleaned_rows_and_bundle_scores(spark, sf001):
    got = models.freeze_golden(spark, sf001).toPandas()
    assert 0 < len(got) <= 25 and not got.duplicated(["repo", "issue_id"]).any()

    data = models.training_data(spark, sf001)
    test = data.matrix.where("split = 'test'").toPandas()
    present = set(zip(test.repo, test.target))
    assert present <= set(zip(got.repo, got.true_label))
    assert len(got) == min(25, len(test)) or len(got) == len(present)

    bundle = load_bundle(spark, models.bundle_path(spark, sf001))
    feats = bundle.spec.feature_order
    rows = test.set_index(["repo", "issue_id"]).loc[list(zip(got.repo, got.issue_id))]
    z, _ = network.forward(bundle.state.arrays(), rows[feats].to_numpy(dtype=np.float64))
    want = network.sigmoid(z).ravel()

    cleaned = duck(sf001).execute(cleaning.CLEAN_ISSUES_SQL).df().set_index(["repo", "issue_id"])
    for r, p in zip(got.itertuples(), want):
        c = cleaned.loc[(r.repo, r.issue_id)]
        assert r.title == c.title and r.body == c.body
        assert r.author_association == c.author_association or (pd.isna(r.author_association) and pd.isna(c.author_association))
        assert "T" not in r.created_at
        assert pd.Timestamp(r.created_at).tz_convert(None) == pd.Timestamp(c.created_at)
        assert r.true_label == int(c.target)
        assert abs(r.expected_probability - p) <= 5e-7
        assert r.expected_class == ("close_within_7d" if p >= 0.5 else "stays_open_past_7d")

    floor = gates.golden_f1_floor(spark.createDataFrame(got)).collect()[0]
    assert floor["bands_consistent"] and floor["n_issues"] == len(got)


def test_worse_model_misses_the_golden_floor(spark):
    # made-up issues and scores
    labels = [1, 1, 1, 0, 0]
    names = [gates.POSITIVE_CLASS if y else gates.NEGATIVE_CLASS for y in labels]
    golden = spark.createDataFrame(
        [("a/b", str(i), y, name) for i, (y, name) in enumerate(zip(labels, names))],
        "repo string, issue_id string, true_label int, expected_class string",
    )

    def check(probabilities):
        rows = [("m", 1, "a/b", str(i), "test", i, p) for i, p in enumerate(probabilities)]
        scores = spark.createDataFrame(
            rows, "model string, seed int, repo string, issue_id string, split string, score_id long, probability double"
        )
        return gates.golden_f1_check(golden, scores, "m", 1).first()

    assert tuple(check([0.9, 0.8, 0.7, 0.1, 0.2])) == (5, 5, 1.0, 0.95, True)
    assert tuple(check([0.9, 0.1, 0.7, 0.6, 0.2])) == (5, 5, 2 / 3, 0.95, False)
    assert tuple(check([0.9, 0.8, 0.7, 0.1])) == (5, 4, 1.0, 0.95, False)
