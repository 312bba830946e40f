"""Evaluation, ranking and gate jobs against their reference SQL, plus edge cases."""

from __future__ import annotations

import pytest

from closecast.plans import evaluation
from tests.conftest import assert_same, duck

CASES = [
    ("binary_metrics", evaluation.BINARY_METRICS_SQL),
    ("slice_metrics", evaluation.SLICE_METRICS_SQL),
    ("classification_report", evaluation.CLASSIFICATION_REPORT_SQL),
    ("score_distribution", evaluation.SCORE_DISTRIBUTION_SQL),
    ("weighted_log_loss", evaluation.WEIGHTED_LOG_LOSS_SQL),
    ("seed_summary", evaluation.SEED_SUMMARY_SQL),
    ("model_comparison", evaluation.MODEL_COMPARISON_SQL),
    ("precision_at_k", evaluation.PRECISION_AT_K_SQL),
    ("top_ranked", evaluation.TOP_RANKED_SQL),
    ("ood_report", evaluation.OOD_REPORT_SQL),
    ("slice_gate", evaluation.SLICE_GATE_SQL),
    ("baseline_gate", evaluation.BASELINE_GATE_SQL),
    ("select_model", evaluation.SELECT_MODEL_SQL),
    ("stability_verdict", evaluation.STABILITY_VERDICT_SQL),
    ("run_report", evaluation.RUN_REPORT_SQL),
    ("confidence_bands", evaluation.CONFIDENCE_BANDS_SQL),
    ("classify_and_caveat", evaluation.CLASSIFY_AND_CAVEAT_SQL),
    ("golden_regression_check", evaluation.GOLDEN_REGRESSION_CHECK_SQL),
    ("golden_f1_floor", evaluation.GOLDEN_F1_FLOOR_SQL),
    ("best_iteration", evaluation.BEST_ITERATION_SQL),
    ("golden_release_gate", evaluation.GOLDEN_RELEASE_GATE_SQL),
    ("calibration_report", evaluation.CALIBRATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(evaluation, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)
