"""Open issues and how likely they are to be resolved in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.functions import rules
from closecast.models import network
from closecast.models.bundle import Bundle
from closecast.operators.cleaning import flatten_items, latest_copies
from closecast.operators.features import raw_feature_frame
from closecast.operators.gates import scope_caveat
from closecast.sources.tables import Anchors, Registry, ts_literal


def open_issues(raw: DataFrame) -> DataFrame:
    """Issues that are open in their latest landed copy, with their unscaled features.

    Pull requests, automated authors and rows without a creation time are left out. The features are computed on the copies,
    so only narrow rows are grouped.
    """
    keep = [
        "repo", "id", "src_pos", "issue_id", "title", "state", "created_at", "user_login", "user_type", "author_association",
        "is_pull_request",
    ]
    copies = raw_feature_frame(flatten_items(raw), keep)
    return latest_copies(copies).where(
        (F.col("state") == "open") & ~F.col("is_pull_request") & F.col("created_at").isNotNull()
        & ~rules.is_bot(F.col("user_login"), F.col("user_type"))
    )


def triage(inputs: DataFrame, bundle: Bundle, registry: Registry, anchors: Anchors) -> DataFrame:
    """The chance of each issue to be resolved within the horizon, and the hours that are left of it.

    ``inputs`` holds the model's features with repo, issue_id, title and created_at.
    """
    p = F.col("_p")
    scored = inputs.select(
        "repo", "issue_id", "title", "created_at", network.probability_column(bundle.state, bundle.spec.feature_order).alias("_p")
    )
    return scored.select(
        "repo", "issue_id", "title", "created_at",
        (F.lit(anchors.horizon_hours) - rules.hours_between(F.col("created_at"), ts_literal(anchors.scraped_at))).alias("hours_left"),
        rules.round_half_away(p, 4).alias("p_close_7d"),
        rules.is_positive(p).alias("predicted_class"),
        rules.serving_band(p).alias("confidence_band"),
        scope_caveat(F.col("repo"), registry).alias("scope_caveat"),
    )
