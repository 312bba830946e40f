"""Evaluation of scored rows: confusion counts, sliced F1, ranking and score spread.

Input is a table of scored rows ``(model, seed, split, repo, issue_id, target,
probability)``; a run is (model, seed). Every metric is one grouped
aggregation with map-side partial aggregation, so a run holding a large share
of rows does not pin a task. Per-slice numbers are additive counts, so the
overall row is derived from the per-repo rows rather than a second scan.
Top-k uses ``row_number() <= k``, which Spark limits per group on the map side.
Exact quartiles come from the counts of distinct values and a range-partitioned
scan over them; an exact percentile aggregate would hold a whole group in one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.rules import is_positive, safe_ratio
from closecast.operators.scan import segmented_scan

RUN = ["model", "seed"]
RUN_SPLIT = ["model", "seed", "split"]
OVERALL = "__all__"


def confusion(scores: DataFrame, by: list[str]) -> DataFrame:
    """rows, positives, tp, fp, fn, tn per group (prediction: probability >= 0.5)."""
    pred = is_positive(F.col("probability"))
    y = F.col("target") == 1
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y).alias("positives"),
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
    )


def f1_col() -> Column:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def metric_cols() -> list[Column]:
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return [
        safe_ratio(tp + tn, F.col("rows")).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        f1_col().alias("f1"),
    ]


def binary_metrics(scores: DataFrame, by: list[str] = RUN_SPLIT) -> DataFrame:
    c = confusion(scores, by)
    return c.select(*by, "rows", "tp", "fp", "fn", "tn", *metric_cols())


def slice_counts(scores: DataFrame, by: list[str] = RUN_SPLIT, slice_col: str = "repo") -> DataFrame:
    """Confusion counts per (by, repo) plus an overall row per ``by`` with repo '__all__'."""
    per = confusion(scores, by + [slice_col])
    counts = ["rows", "positives", "tp", "fp", "fn", "tn"]
    overall = per.groupBy(*by).agg(*[F.sum(c).cast("long").alias(c) for c in counts]).withColumn(
        slice_col, F.lit(OVERALL)
    )
    return per.withColumn("is_overall", F.lit(False)).unionByName(overall.withColumn("is_overall", F.lit(True)))


def slice_metrics(scores: DataFrame, by: list[str] = RUN_SPLIT) -> DataFrame:
    s = slice_counts(scores, by)
    return s.select(*by, "repo", "is_overall", "rows", "positives", f1_col().alias("f1"))


def classification_report(scores: DataFrame, by: list[str] = RUN_SPLIT) -> DataFrame:
    c = confusion(scores, by)
    tp, fp, fn, tn, rows = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1, f1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, rows)

    def entry(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    entries = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        entry("weighted avg", safe_ratio(p0 * s0 + p1 * s1, rows), safe_ratio(r0 * s0 + r1 * s1, rows),
              safe_ratio(f0 * s0 + f1 * s1, rows), rows),
        entry("accuracy", acc, acc, acc, rows),
    )
    return c.select(*by, F.inline(entries))


def exact_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float]) -> DataFrame:
    """(by, q, value) with linear interpolation between order statistics at (rows - 1) x q.

    Equal values are counted first; only distinct ones are put in order, by a range-partitioned running sum of their counts.
    """
    values = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows"))
    last = F.sum("_rows") - 1
    wanted = values.groupBy(*by).agg(*[(last * F.lit(q)).alias(f"_at{i}") for i, q in enumerate(qs)])
    places = F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"_at{i}").alias("_at")) for i, q in enumerate(qs)])
    through = segmented_scan(values, by, [value], value="_rows", out="_through")

    def value_at(place: Column) -> Column:
        return F.max(F.when((place < F.col("_through")) & (place >= F.col("_through") - F.col("_rows")), F.col(value)))

    low, high = value_at(F.floor("_at")), value_at(F.ceil("_at"))
    return through.join(wanted.select(*by, F.inline(places)), by).groupBy(*by, "q").agg(
        (low + (high - low) * F.first(F.col("_at") - F.floor("_at"))).alias("value")
    )


def score_distribution(scores: DataFrame, by: list[str] = RUN_SPLIT) -> DataFrame:
    p = F.col("probability")
    stats = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.min(p).alias("min"), F.max(p).alias("max"),
        F.avg(p).alias("mean"), F.stddev_pop(p).alias("std"),
    )
    quart = exact_quantiles(scores, by, "probability", [0.25, 0.5, 0.75])
    wide = quart.groupBy(*by).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"),
    )
    return stats.join(wide, by).select(*by, "rows", "min", "q25", "median", "q75", "max", "mean", "std")


APPROX_QS = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def approx_score_quantiles(scores: DataFrame, by: list[str] = RUN_SPLIT, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles (rank error about rows / accuracy); bounded memory per group."""
    approx = F.percentile_approx(F.col("probability"), F.array(*[F.lit(q) for q in APPROX_QS]), accuracy)
    agg = scores.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), approx.alias("_vals"))
    qs = F.array(*[F.lit(q) for q in APPROX_QS])
    return agg.select(*by, F.inline(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))), "rows").select(
        *by, F.col("q").cast("double").alias("q"), "rows", F.col("value").cast("double").alias("value")
    )


def calibration_report(scores: DataFrame, by: list[str] = RUN_SPLIT) -> DataFrame:
    """Predicted against observed rate in ten probability bins, and the gaps' mean weighted by rows."""
    p = F.col("probability")
    bin_of = sum((p >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    bins = scores.groupBy(*by, bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"), F.avg("target").alias("observed_rate")
    ).withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))
    run = Window.partitionBy(*by)
    error = F.sum(F.col("rows") * F.abs("gap")).over(run) / F.sum("rows").over(run)
    return bins.withColumn("calibration_error", error)


def calibrate_probabilities(scores: DataFrame, split: str = "test") -> DataFrame:
    """(score_id, calibrated): each run's probabilities corrected by the best non-decreasing fit to its test outcomes.

    Equal probabilities are first merged into one weighted point, and each run is fitted by Spark's isotonic regression,
    which runs in a straight line between neighbouring points. A run without test rows gets nulls.
    """
    rows = scores.select(*RUN, "split", "score_id", "probability", F.col("target").cast("double").alias("target"))
    points = rows.where(F.col("split") == split).groupBy(*RUN, "probability").agg(
        F.avg("target").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    ).checkpoint()
    regression = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight", predictionCol="calibrated")

    def corrected(run) -> DataFrame:
        mine = (F.col("model") == run["model"]) & (F.col("seed") == run["seed"])
        own = rows.where(mine).select("score_id", "probability")
        if not run["tested"]:
            return own.select("score_id", F.lit(None).cast("double").alias("calibrated"))
        return regression.fit(points.where(mine)).transform(own).select("score_id", "calibrated")

    runs = rows.groupBy(*RUN).agg(F.max(F.col("split") == split).alias("tested")).collect()  # one row per trained model
    if not runs:
        return rows.select("score_id", F.lit(None).cast("double").alias("calibrated"))
    with ThreadPoolExecutor() as pool:
        return reduce(DataFrame.unionByName, pool.map(corrected, runs))


def weighted_log_loss(scores: DataFrame, by: list[str] = RUN_SPLIT, eps: float = 1e-7) -> DataFrame:
    """Class-weighted log loss per group, divided by the row count (not the weight sum)."""
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    z = F.log(p / (1 - p))

    def softplus(x: Column) -> Column:
        return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))

    y = F.col("target").cast("double")
    agg = scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(y).alias("_pos"),
        F.sum(y * softplus(-z)).alias("_pos_loss"),
        F.sum((1 - y) * softplus(z)).alias("_neg_loss"),
    )
    pos_weight = F.try_divide(F.col("_n") - F.col("_pos"), F.col("_pos"))
    return agg.select(
        *by,
        pos_weight.alias("pos_weight"),
        ((pos_weight * F.col("_pos_loss") + F.col("_neg_loss")) / F.col("_n")).alias("loss"),
        ((F.col("_pos_loss") + F.col("_neg_loss")) / F.col("_n")).alias("plain_loss"),
    )


def seed_summary(scores: DataFrame, model: str = "boosted", split: str = "test") -> DataFrame:
    runs = scores.where((F.col("model") == model) & (F.col("split") == split))
    per = slice_metrics(runs)
    return per.groupBy(F.col("repo").alias("slice")).agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.avg("f1").alias("mean_f1"),
        F.stddev_samp("f1").alias("std_f1"),
        F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"),
    )


def model_comparison(scores: DataFrame, split: str = "test") -> DataFrame:
    test = scores.where(F.col("split") == split)
    s = slice_counts(test, RUN)
    overall = s.where(F.col("is_overall")).select(*RUN, *metric_cols())
    repos = s.where(~F.col("is_overall")).groupBy(*RUN).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("repo", f1_col().alias("f1"))))).alias("repo_f1"),
        F.min(f1_col()).alias("worst_repo_f1"),
    )
    return overall.join(repos, RUN, "left").select(
        *RUN, "accuracy", "precision", "recall", "f1", "repo_f1", "worst_repo_f1"
    )


def rank_order() -> list[Column]:
    return [F.col("probability").desc(), F.col("repo").asc(), F.col("issue_id").asc()]


def top_rows(scores: DataFrame, by: list[str], k: int) -> DataFrame:
    """Rows ranked 1..k per group by probability (ties by repo, issue_id)."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*rank_order()))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def top_ranked(scores: DataFrame, k: int = 10, by: list[str] = RUN_SPLIT) -> DataFrame:
    return top_rows(scores, by, k).select(
        *by, F.col("rank").cast("int").alias("rank"), "repo", "issue_id", "probability",
        F.col("target").cast("int").alias("target"),
    )


def precision_at_k(
    scores: DataFrame, overall_ks: tuple[int, ...] = (5, 10, 20), slice_ks: tuple[int, ...] = (5, 10),
    by: list[str] = RUN_SPLIT,
) -> DataFrame:
    """Hits among the k highest scores per slice; null when the slice has fewer than k rows."""

    def per(group: list[str], ks: tuple[int, ...], slice_expr: Column) -> DataFrame:
        kmax = max(ks)
        top = top_rows(scores, group, kmax)
        hits = top.groupBy(*group).agg(*[
            F.sum(F.when(F.col("rank") <= k, F.col("target")).otherwise(0)).cast("long").alias(f"_h{k}") for k in ks
        ])
        rows = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"))
        joined = rows.join(hits, group, "left")
        entries = F.array(*[
            F.struct(F.lit(k).alias("k"),
                     F.when(F.col("rows") >= k, F.col(f"_h{k}")).alias("hits"),
                     F.when(F.col("rows") >= k, F.col(f"_h{k}") / F.lit(float(k))).alias("p_at_k"))
            for k in ks
        ])
        return joined.select(*by, slice_expr.alias("slice"), "rows", F.inline(entries))

    overall = per(by, overall_ks, F.lit(OVERALL))
    repos = per(by + ["repo"], slice_ks, F.col("repo"))
    return overall.unionByName(repos).select(
        *by, "slice", F.col("k").cast("int").alias("k"), "rows", F.col("hits").cast("long").alias("hits"),
        F.col("p_at_k").cast("double").alias("p_at_k"),
    )


def ood_report(scores: DataFrame, split: str = "ood") -> DataFrame:
    ood = scores.where(F.col("split") == split)
    s = slice_counts(ood, RUN).select(
        *RUN, F.col("repo").alias("slice"), "rows",
        (F.col("positives") / F.col("rows")).cast("double").alias("positive_rate"), f1_col().alias("f1"),
    )
    pk = precision_at_k(ood, by=RUN)
    wide = pk.groupBy(*RUN, "slice").agg(*[
        F.max(F.when(F.col("k") == k, F.col("p_at_k"))).alias(f"p_at_{k}") for k in (5, 10, 20)
    ])
    return s.join(wide, RUN + ["slice"], "left").select(
        *RUN, "slice", "rows", "positive_rate", "f1", "p_at_5", "p_at_10", "p_at_20"
    )
