"""Streaming jobs over a snapshot folder, run to completion (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.models.bundle import load_bundle
from closecast.plans.cleaning import SNAPSHOT_CTE
from closecast.plans.models import bundle_path
from closecast.session import configure, source_path
from closecast.sources.tables import anchors_at, registry_at
from closecast.streaming import jobs


def stream_clean_issues(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    out = source_path(spark, "cleaned-issue-stream", root)
    items = jobs.read_stream(spark, root, "issue_items")
    jobs.start_clean_stream(items, registry_at(spark, root), anchors_at(spark, root), out)
    return jobs.read_clean_table(spark, out)


def stream_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    out = source_path(spark, "stream_validate_requests", root)
    jobs.start_validate_stream(jobs.read_stream(spark, root, "prediction_requests"), out)
    return jobs.read_validated(spark, out)


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scores the requests that have arrived since the last call and returns all predictions of the present model.

    Predictions and checkpoint belong to the folder and the model, so a new model scores all requests anew.
    """
    configure(spark)
    path = bundle_path(spark, root)
    bundle = load_bundle(spark, path)
    out = source_path(spark, "request-score-stream", f"{root} {path}")
    jobs.start_score_stream(jobs.read_stream(spark, root, "prediction_requests"), bundle,
                            registry_at(spark, root), out)
    return jobs.read_predictions(spark, out)


# Reference SQL (DuckDB dialect): the incrementally maintained table equals batch cleaning.
STREAM_CLEAN_ISSUES_SQL = SNAPSHOT_CTE + r"""
SELECT repo, issue_id, created_at, state_reason, time_to_close_hours, target, domain FROM cleaned
"""
