"""Audit of candidate columns before training: what separates the classes too well may have leaked from the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.features import TEXT_FEATURES, TIME_FEATURES
from closecast.operators.scan import segmented_scan

# Columns whose value is only final when an issue is closed.
KNOWN_LATER = ("comments", "n_labels", "n_assignees", "has_milestone", "time_to_close_hours")
ALL_REPOS = "__all__"


def leakage_audit(rows: DataFrame) -> DataFrame:
    """Per repo (and over all) and column: the share of (positive, negative) pairs in which the positive has the larger value.

    Equal values count one half. Rows are first counted per distinct value; a range-partitioned running sum then gives each
    value the negatives below it, so no column is sorted in one task. Nulls are left out; without values of both classes
    ``auc`` is null. ``rows`` needs repo, target and the audited columns.
    """
    names = [*KNOWN_LATER, *TEXT_FEATURES, *TIME_FEATURES]
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in names])
    counts = [F.sum(c).cast("long").alias(c) for c in ("positives", "negatives")]
    per_repo = (
        rows.select("repo", "target", F.inline(values))
        .groupBy("repo", "column", "value")
        .agg(F.count_if(F.col("target") == 1).alias("positives"), F.count_if(F.col("target") == 0).alias("negatives"))
    ).checkpoint()
    overall = per_repo.groupBy("column", "value").agg(*counts).withColumn("repo", F.lit(ALL_REPOS))
    # a null value keeps its group in the result but counts for nothing
    known = F.col("value").isNotNull()
    both = per_repo.unionByName(overall).select(
        "repo", "column", "value", *[F.when(known, F.col(c)).otherwise(0).alias(c) for c in ("positives", "negatives")]
    )
    below = segmented_scan(both, ["repo", "column"], ["value"], value="negatives", out="below", inclusive=False)
    positives, negatives, smaller = (F.col(c).cast("decimal(18,0)") for c in ("positives", "negatives", "below"))
    sums = below.groupBy("repo", "column").agg(
        F.sum(F.col("positives") + F.col("negatives")).cast("long").alias("rows"),
        F.count("value").alias("distinct_values"),
        F.sum(positives * (2 * smaller + negatives)).cast("double").alias("won"),
        *counts,
    )
    pairs = 2.0 * F.col("positives") * F.col("negatives")
    return sums.select(
        "repo", "column", "rows", "distinct_values", F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
        (~F.col("column").isin(*KNOWN_LATER)).alias("known_at_filing"),
    )
