"""Drift, calibration, explanation and scan profile against plain Python on small or whole tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from closecast.models import network
from closecast.models.bundle import load_bundle
from closecast.operators import evaluation as ev
from closecast.operators.drift import CATEGORIES, request_drift
from closecast.operators.explain import feature_groups, feature_means
from closecast.operators.features import TEXT_FEATURES, TIME_FEATURES
from closecast.operators.requests import validate_requests
from closecast.operators.scoring import serving_inputs
from closecast.plans import features, models
from closecast.sources.tables import load


def test_drift_equals_plain_shares(spark):
    rng = np.random.default_rng(4)
    numbers = TEXT_FEATURES + TIME_FEATURES

    def rows(n: int) -> pd.DataFrame:
        frame = pd.DataFrame(rng.integers(0, 12, (n, len(numbers))) * rng.integers(1, 3), columns=numbers)
        return frame.assign(repo=rng.choice(["a/a", "a/b", "A/b"], n), author_association=rng.choice(["NONE", None], n))

    baseline, requests = rows(50), rows(40).assign(week=rng.choice(["w1", "w2"], 40))
    got = {(r.week, r.feature): r for r in request_drift(spark.createDataFrame(requests), spark.createDataFrame(baseline)).collect()}
    assert len(got) == 2 * (len(numbers) + len(CATEGORIES))
    for (week, feature), row in got.items():
        mine, base = requests[requests.week == week][feature], baseline[feature]
        assert row.requests == len(mine)
        if feature in CATEGORIES:
            a, b = (x.fillna("UNKNOWN").value_counts(normalize=True) for x in (mine, base))
            want = a.sub(b, fill_value=0).abs().sum() / 2
        else:
            want = max(abs((base <= x).mean() - (mine <= x).mean()) for x in [*mine, *base])
        assert row.distance == pytest.approx(want)
    empty = request_drift(spark.createDataFrame(requests), spark.createDataFrame(baseline).limit(0)).collect()
    assert {r.distance for r in empty} == {None}


def test_calibration_example_and_laws(spark):
    rows = [("m", 1, "test", 0.1, 0), ("m", 1, "test", 0.2, 1), ("m", 1, "test", 0.3, 0), ("m", 1, "test", 0.4, 1), ("m", 1, "ood", 0.15, 1),
            ("m", 1, "ood", 0.9, 0), ("m", 1, "ood", 0.0, 1), ("n", 1, "ood", 0.5, 1)]
    rows += [("k", 2, "test", p, y) for p, y in ((0.5, 1), (0.5, 0), (0.5, 0), (0.7, 0), (0.7, 1), (0.9, 1))]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "score_id long, model string, seed int, split string, probability double, target int")
    got = {r.score_id: r.calibrated for r in ev.calibrate_probabilities(df).collect()}
    want = [0, 0.5, 0.5, 1, 0.25, 1, 0, None, 1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 1]
    assert [got[i] for i in range(len(rows))] == [None if w is None else pytest.approx(w) for w in want]


def test_scan_profile_covers_the_history(spark, sf001):
    rows = features.author_history(spark, sf001).toPandas().sort_values(["user_login", "created_at", "repo", "issue_id"])
    got = features.scan_partition_profile(spark, sf001).toPandas().sort_values("partition")
    assert got["rows"].sum() == len(rows) and len(got) > 1
    hot = rows.user_login.value_counts()
    login = min(hot[hot == hot.max()].index)
    start = 0
    for r in got.itertuples():
        part = rows.iloc[start : start + r.rows]
        assert (r.first_login, r.first_repo, r.first_issue_id) == tuple(part.iloc[0][["user_login", "repo", "issue_id"]])
        assert (r.authors, r.hot_login, r.hot_rows) == (part.user_login.nunique(), login, (part.user_login == login).sum())
        start += r.rows


def test_explanations_follow_from_the_network(spark, sf001):
    got = models.explain_predictions(spark, sf001).toPandas().sort_values(["request_id", "rank"])
    bundle = load_bundle(spark, models.bundle_path(spark, sf001))
    order = bundle.spec.feature_order
    valid = validate_requests(load(spark, sf001, "prediction_requests")).where("is_valid")
    inputs = serving_inputs(valid, bundle, ["request_id"]).toPandas().set_index("request_id").sort_index()
    means, x = np.array(feature_means(models.training_data(spark, sf001).matrix, order)), inputs[order].to_numpy()

    def probability(values: np.ndarray) -> np.ndarray:
        return network.sigmoid(network.forward(bundle.state.arrays(), values)[0])

    effects = {}
    for name, places in feature_groups(order).items():
        changed = x.copy()
        changed[:, places] = means[places]
        effects[name] = probability(x) - probability(changed)
    assert len(effects) == 13 and len(got) == 3 * len(inputs)
    table = pd.DataFrame(effects, index=inputs.index)
    sizes = np.sort(-table.abs().to_numpy(), axis=1)[:, :3]
    assert np.allclose(-got.effect.abs().to_numpy().reshape(-1, 3), sizes)
    assert all(abs(table.at[r.request_id, r.feature] - r.effect) < 1e-12 for r in got.itertuples())
    assert np.allclose(got.probability.to_numpy().reshape(-1, 3), probability(x)[:, None])
