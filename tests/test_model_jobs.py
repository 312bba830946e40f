"""Jobs around the production network: their values follow from the saved weights and the written inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from closecast.models import network
from closecast.models.bundle import Bundle, load_bundle
from closecast.operators import gates
from closecast.operators.requests import validate_requests
from closecast.operators.scoring import serving_inputs
from closecast.plans import models
from closecast.sources.tables import load
from tests.conftest import rows_of

KEY = ["repo", "issue_id"]


@pytest.fixture(scope="module")
def scores(spark, sf001) -> pd.DataFrame:
    """Scores of the network as trained, before it is loaded from its bundle."""
    return models.fit_weighted_network(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def bundle(spark, sf001, scores) -> Bundle:
    return load_bundle(spark, models.bundle_path(spark, sf001))


def forward(bundle: Bundle, rows: pd.DataFrame) -> np.ndarray:
    return network.sigmoid(network.forward(bundle.state.arrays(), rows[bundle.spec.feature_order].to_numpy(np.float64))[0])


def test_saved_network_gives_the_scores_of_the_fit(spark, sf001, scores, bundle):
    inputs = models.build_training_features(spark, sf001).where("split in ('test', 'ood')").toPandas()
    want = inputs.assign(probability=forward(bundle, inputs))
    assert rows_of(scores, [*KEY, "split", "target", "probability"]) == rows_of(want, [*KEY, "split", "target", "probability"])
    assert set(scores.best_epoch) == {bundle.best_epoch}


def test_round_trip_is_exact(spark, sf001):
    got = models.model_bundle_roundtrip(spark, sf001)
    assert got.count() and got.where("not identical or not same_spec").isEmpty()


def test_request_scores(spark, sf001, bundle):
    valid = validate_requests(load(spark, sf001, "prediction_requests")).where("is_valid")
    inputs = serving_inputs(valid, bundle, ["request_id"]).toPandas()
    want = inputs.assign(probability=forward(bundle, inputs))
    got = models.score_requests(spark, sf001).toPandas()
    assert rows_of(got, ["request_id", "probability"]) == rows_of(want, ["request_id", "probability"])
    assert (got.predicted_class == (got.probability >= 0.5)).all() and (abs(got.p_close_7d - got.probability) <= 0.00005001).all()


def test_model_info_and_report(spark, sf001, scores, bundle):
    info = models.model_info(spark, sf001).collect()[0]
    report = gates.run_report(spark.createDataFrame(scores.drop(columns="best_epoch"))).collect()[0]
    assert (info.f1, info.p_at_5, info.ood_p_at_5) == pytest.approx((report.f1, report.p_at_5, report.ood_p_at_5))
    assert info.features == bundle.spec.feature_order and info.train_repos == bundle.train_repos
    test = scores[scores.split == "test"]

    def f1(rows) -> float:
        hits = ((rows.probability >= 0.5) & (rows.target == 1)).sum()
        return 2 * hits / max((rows.probability >= 0.5).sum() + rows.target.sum(), 1)

    weak = [repo for repo, rows in test.groupby("repo") if f1(rows) < f1(test)]
    assert [text.split(":")[0] for text in info.known_limitations[:-1]] == weak


def test_serving_skew_lists_changed_classes(spark, sf001):
    got = models.serving_skew(spark, sf001).toPandas()
    assert (got.serving_class != got.offline_class).all()
    assert ((got.serving_probability >= 0.5) == got.serving_class).all() and ((got.offline_probability >= 0.5) == got.offline_class).all()
    golden = load(spark, sf001, "golden_issues")
    assert golden.join(spark.createDataFrame(got[KEY], "repo string, issue_id string"), KEY).count() == len(got)
