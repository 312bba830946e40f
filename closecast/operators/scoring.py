"""Request-time scoring: serving features, the network's probability and its decoration.

Serving features deliberately follow the request-time rules: the serving
stack-trace pattern, hour and weekday read from the wall-clock digits of the
sender's text, and no author history (the count is 0 before scaling). The
whole path is one shuffle-free projection plus an Arrow-batched forward pass,
so a batch table and a stream score identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecast.functions.rules import is_positive, round_half_away, serving_band
from closecast.functions.text import SERVING, text_feature_columns, wall_clock_parts
from closecast.models import network
from closecast.models.bundle import Bundle
from closecast.operators.features import model_columns
from closecast.sources.tables import Registry

UNSEEN_REPO = "unseen_repo"
WEAK_SLICE = "weak_slice"


def serving_raw_features() -> dict[str, Column]:
    cols = dict(text_feature_columns(F.col("title"), F.col("body"), SERVING))
    parts = wall_clock_parts(F.col("created_at_text"))
    cols.update({
        "hour_of_day": parts["hour"],
        "day_of_week": parts["day_of_week"],
        "is_weekend": F.when(parts["day_of_week"] >= 5, 1).otherwise(0).cast("int"),
        "month": parts["month"],
        "author_prior_count": F.lit(0),
    })
    return cols


def serving_inputs(valid: DataFrame, bundle: Bundle, keep: list[str]) -> DataFrame:
    return valid.select(*keep, *model_columns(bundle.spec, serving_raw_features()))


def caveat(repo: Column, train_repos: list[str], weak_repos: list[str]) -> Column:
    return (
        F.when(repo.isNull() | ~repo.isin(train_repos), F.lit(UNSEEN_REPO))
        .when(repo.isin(weak_repos), F.lit(WEAK_SLICE))
        .otherwise(F.lit(None).cast("string"))
    )


def predict(valid: DataFrame, bundle: Bundle, registry: Registry, keep: list[str]) -> DataFrame:
    """Probability, class (from the unrounded value), band, caveat and version per valid request."""
    inputs = serving_inputs(valid, bundle, keep + ["repo"] if "repo" not in keep else keep)
    p = network.probability_column(bundle.state, bundle.spec.feature_order)
    scored = inputs.select(*[c for c in inputs.columns if c not in bundle.spec.feature_order], p.alias("_p"))
    weak = [r for r in bundle.train_repos if registry.weak.get(r)]
    top = F.array(*[F.lit(f) for f in bundle.spec.feature_order[:3]])
    return scored.select(
        *keep,
        round_half_away(F.col("_p"), 4).alias("p_close_7d"),
        is_positive(F.col("_p")).alias("predicted_class"),
        serving_band(F.col("_p")).alias("confidence_band"),
        top.alias("top_features"),
        caveat(F.col("repo"), bundle.train_repos, weak).alias("scope_caveat"),
        F.lit(bundle.version).alias("model_version"),
        F.col("_p").alias("probability"),
    )
