"""The model ladder: reloaded models score as before, and the comparison follows from the written scores."""

from __future__ import annotations

import pytest

from closecast.models import ladder, learners
from tests.conftest import rows_of

FEATURES = ["a", "b", "noise"]
ROUNDS = 10


@pytest.fixture(scope="module")
def scores(planted, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ladder"))
    ladder.fit_ladder(planted, FEATURES, path, max_rounds=ROUNDS)
    return ladder.score_ladder(planted, FEATURES, path).toPandas()


def test_reloaded_models_score_as_before(planted, scores):
    columns = ["split", "repo", "issue_id", "target", "probability"]
    fits = {"logistic": learners.fit_logistic(planted, FEATURES), "boosted": learners.fit_boosted(planted, FEATURES, max_rounds=ROUNDS).scores}
    for name, fresh in fits.items():
        assert rows_of(scores[scores.model == name], columns) == rows_of(fresh.toPandas(), columns)
    assert scores.groupby("model").size().nunique() == 1 and scores.model.nunique() == 6


def test_comparison(spark, scores):
    got = {r.model: r for r in ladder.compare_ladder(spark.createDataFrame(scores)).collect()}
    test = scores[scores.split == "test"]

    def f1(rows) -> float:
        hits = ((rows.probability >= 0.5) & (rows.target == 1)).sum()
        return 2 * hits / max((rows.probability >= 0.5).sum() + rows.target.sum(), 1)

    for name, rows in test.groupby("model"):
        assert got[name].test_rows == len(rows) and got[name].ood_rows == 0 and got[name].ood_f1 is None
        assert got[name].f1 == pytest.approx(f1(rows))
        assert got[name].worst_repo_f1 == pytest.approx(min(f1(part) for _, part in rows.groupby("repo")))
        assert got[name].accepted == (f1(rows) > got["prior_random"].f1 and got[name].worst_repo_f1 > 0)
    best = min((r for r in got.values() if r.accepted), key=lambda r: (-r.worst_repo_f1, -r.f1, r.model))
    assert [r.model for r in got.values() if r.selected] == [best.model]
