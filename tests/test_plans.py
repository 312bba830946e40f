"""Plan checks: cleaning, features and metrics stay in the JVM, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from closecast.plans import cleaning, evaluation, features, models, requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    cleaning.flatten_items, cleaning.cleaning_funnel, cleaning.cleaned, features.text_features,
    features.time_features, features.one_hot_encode, evaluation.binary_metrics, evaluation.slice_metrics,
    evaluation.precision_at_k, evaluation.weighted_log_loss, evaluation.classify_and_caveat,
    requests.validated, requests.batch_envelope,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_snapshot_filters_are_pushed_down(spark, sf001):
    plan = _plan(cleaning.cleaned(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), In(repo" in plan


def test_metrics_read_only_needed_columns(spark, sf001):
    plan = _plan(evaluation.binary_metrics(spark, sf001))
    assert "ReadSchema: struct<model:string,seed:int,split:string,target:int,probability:double>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(evaluation.top_ranked(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_copies_are_limited_before_the_shuffle(spark, sf001):
    plan = _plan(cleaning.cleaned(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_funnel_has_no_window_over_copies(spark, sf001):
    plan = _plan(cleaning.cleaning_funnel(spark, sf001))
    assert "Window" not in plan and "HashAggregate" in plan


def test_coverage_quotas_are_ordered_limits(spark, sf001):
    plan = _plan(evaluation.coverage_sample(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Window [" not in plan or "WindowGroupLimit" in plan


def test_batch_predictions_gather_no_batch(spark, sf0001):
    plan = _plan(models.predict_batches(spark, sf0001))
    assert "collect_list" not in plan and "ObjectHashAggregate" not in plan


def test_no_text_crosses_a_shuffle(spark, sf001):
    plan = _plan(features.text_features(spark, sf001))
    above, shuffle, below = plan.partition("Exchange hashpartitioning")
    assert shuffle and "body_length" in above and "body#" not in above and "body#" in below
