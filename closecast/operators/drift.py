"""How far incoming requests have moved away from the issues that the model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.operators.features import TEXT_FEATURES, TIME_FEATURES, association
from closecast.operators.scan import segmented_scan

CATEGORIES = ["repo", "author_association"]


def _counts(rows: DataFrame, by: list[str], numbers: bool, name: str) -> DataFrame:
    """Rows per ``by``, feature and value, of the numeric features or of the categories."""
    columns = {c: F.col(c).cast("double") for c in TEXT_FEATURES + TIME_FEATURES} if numbers else {
        "repo": F.col("repo"), "author_association": association(F.col("author_association"))
    }
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), value.alias("value")) for c, value in columns.items()])
    return rows.select(*by, F.inline(pairs)).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias(name))


def request_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per week and feature, the distance between the requests' values and the baseline's.

    For numbers it is the largest gap between the two cumulative shares, which always lies at a requested value or just below
    one, so the baseline is only looked up there. For categories it is half the sum of the shares' differences. Both inputs
    hold unscaled features; ``requests`` also has ``week``. Without a baseline the distance is null.
    """
    total = baseline.count()
    by = ["week", "feature"]
    asked, known = _counts(requests, ["week"], True, "n").checkpoint(), _counts(baseline, [], True, "known")
    values = known.unionByName(asked.select("feature", "value", F.lit(0).cast("long").alias("known"))).groupBy("feature", "value")
    below = segmented_scan(values.agg(F.sum("known").alias("known")), ["feature"], ["value"], value="known", inclusive=False, out="below")
    placed = segmented_scan(asked, by, ["value"], value="n", inclusive=False, out="asked_below").join(below, ["feature", "value"])
    week = F.sum("n").over(Window.partitionBy(*by))  # at most one row per distinct value
    sized = placed.withColumn("requests", week)

    def gap(baseline_rows, request_rows):
        return F.abs(F.try_divide(baseline_rows, F.lit(total)) - request_rows / F.col("requests"))

    widest = F.greatest(gap(F.col("below"), F.col("asked_below")), gap(F.col("below") + F.col("known"), F.col("asked_below") + F.col("n")))
    numbers = sized.groupBy(*by).agg(F.first("requests").alias("requests"), F.max(widest).alias("distance"))

    named = _counts(requests, ["week"], False, "n").withColumn("requests", week)
    both = named.join(_counts(baseline, [], False, "known"), ["feature", "value"], "left")
    share = F.try_divide(F.coalesce("known", F.lit(0)), F.lit(total))
    # values that no request of the week has add their whole baseline share: 1 less the shares of those it has
    apart = (1 + F.sum(F.abs(share - F.col("n") / F.col("requests")) - share)) / 2
    categories = both.groupBy(*by).agg(F.first("requests").alias("requests"), apart.alias("distance"))
    return numbers.unionByName(categories)
