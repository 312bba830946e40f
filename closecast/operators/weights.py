"""Training weights: per class (ratio or balanced) and per group (equal share per repo).

Both are a grouped count over the training rows followed by arithmetic. The two
class weights are applied as literals, group weights by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO = "ratio"
BALANCED = "balanced"


def class_counts(train: DataFrame, label: str = "target") -> dict[int, int]:
    rows = train.groupBy(label).count().collect()
    counts = {0: 0, 1: 0}
    counts.update({int(r[label]): int(r["count"]) for r in rows})
    return counts


def class_weight_values(counts: dict[int, int], mode: str) -> dict[int, float | None]:
    """Per-class weights; a class without rows gets None."""
    n, pos, neg = counts[0] + counts[1], counts[1], counts[0]
    if mode == RATIO:
        return {0: 1.0 if neg else None, 1: (neg / pos) if pos else None}
    if mode == BALANCED:
        return {c: (n / (2 * k)) if k else None for c, k in counts.items()}
    raise ValueError(f"unknown class weight mode {mode!r}")


def class_weights(train: DataFrame, label: str = "target") -> DataFrame:
    """One row per (mode, target): rows and weight."""
    counts = class_counts(train, label)
    data = []
    for mode in (RATIO, BALANCED):
        w = class_weight_values(counts, mode)
        data += [(mode, c, counts[c], w[c]) for c in (0, 1)]
    return train.sparkSession.createDataFrame(data, "mode string, target int, rows long, weight double")


def group_weights(train: DataFrame, by: str = "repo") -> DataFrame:
    """One row per group: rows and weight n / (groups x rows of the group)."""
    counts = train.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("g")).collect()[0]
    n, g = int(totals["n"] or 0), int(totals["g"] or 0)
    return counts.select(
        by, "rows", (F.lit(float(n)) / (F.lit(float(g)) * F.col("rows"))).alias("weight")
    )


def weight_column(values: dict, key: Column, default: float = 1.0) -> Column:
    """Row weight looked up from a small driver-side table; missing keys weigh ``default``."""
    expr = None
    for k, v in values.items():
        cond = key == F.lit(k)
        val = F.lit(float(v) if v is not None else default)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
