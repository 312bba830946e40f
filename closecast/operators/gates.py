"""Acceptance gates and regression checks over scored runs.

Gates are queries on the per-run metric tables (a handful of rows per run),
joined to bars that are computed from the baseline runs or read from the
repo registry rather than pasted in. A failed gate is a ``False`` value in the
result, never an exception, so a report can still be written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.rules import golden_band, is_positive, round_half_away, safe_ratio, serving_band
from closecast.operators import evaluation as ev
from closecast.sources.tables import Registry

RUN = ev.RUN
BASELINES = (("majority", 42), ("prior_random", 42), ("logistic", 42))
F1_TARGET = 0.5237
P5_TARGET = 0.70
OOD_P5_TARGET = 0.55
POSITIVE_CLASS = "close_within_7d"
NEGATIVE_CLASS = "stays_open_past_7d"


def _test(scores: DataFrame, split: str = "test") -> DataFrame:
    return scores.where(F.col("split") == split)


def slice_gate(scores: DataFrame, registry: Registry, split: str = "test") -> DataFrame:
    """Each repo's F1 must be strictly above its bar (a missing bar is 0)."""
    per = ev.slice_metrics(_test(scores, split), RUN).where(~F.col("is_overall"))
    bars = F.create_map(*[x for r in registry.repos() for x in (F.lit(r), F.lit(registry.f1_bar[r]).cast("double"))])
    bar = F.coalesce(F.element_at(bars, F.col("repo")), F.lit(0.0)) if registry.repos() else F.lit(0.0)
    gated = per.select(*RUN, "repo", "f1", bar.alias("bar")).withColumn("passes", F.col("f1") > F.col("bar"))
    run_passes = F.min(F.col("passes").cast("int")).over(Window.partitionBy(*RUN)) == 1
    return gated.withColumn("run_passes", run_passes)


def overall_f1(scores: DataFrame, split: str = "test") -> DataFrame:
    return ev.binary_metrics(_test(scores, split), RUN).select(*RUN, "f1")


def baseline_gate(scores: DataFrame, baselines=BASELINES, split: str = "test") -> DataFrame:
    """Which baseline runs each run strictly beats on overall F1."""
    f1 = overall_f1(scores, split)
    wanted = F.struct(F.col("model"), F.col("seed")).isin(
        *[F.struct(F.lit(m).alias("model"), F.lit(s).cast("int").alias("seed")) for m, s in baselines]
    )
    bars = [(r["model"], r["seed"], r["f1"]) for r in f1.where(wanted).collect()]
    entries = F.array(*[
        F.struct(F.lit(m).alias("baseline"), F.lit(s).cast("int").alias("b_seed"), F.lit(v).cast("double").alias("bar_f1"))
        for m, s, v in bars
    ]) if bars else F.array().cast("array<struct<baseline:string,b_seed:int,bar_f1:double>>")
    pairs = f1.select(*RUN, "f1", F.inline(entries)).where(
        ~((F.col("model") == F.col("baseline")) & (F.col("seed") == F.col("b_seed")))
    )
    return pairs.select(*RUN, "baseline", "f1", "bar_f1", (F.col("f1") > F.col("bar_f1")).alias("beats"))


def select_model(scores: DataFrame, reference=("prior_random", 42), split: str = "test") -> DataFrame:
    """The acceptable run with the best worst-repo F1 (then best F1, then model and seed)."""
    comp = ev.model_comparison(scores, split)
    bar_rows = comp.where((F.col("model") == reference[0]) & (F.col("seed") == reference[1])).select("f1").collect()
    bar = bar_rows[0]["f1"] if bar_rows else None
    if bar is None:
        return comp.where(F.lit(False)).select(*RUN, "f1", "worst_repo_f1")
    ok = comp.where((F.col("f1") > F.lit(bar)) & (F.col("worst_repo_f1") > 0))
    best = ok.orderBy(F.col("worst_repo_f1").desc(), F.col("f1").desc(), F.col("model").asc(), F.col("seed").asc())
    return best.limit(1).select(*RUN, "f1", "worst_repo_f1")


def stability_verdict(scores: DataFrame, model: str = "boosted", bar_run=("logistic", 42), split: str = "test",
                      noise_at: int = 3) -> DataFrame:
    """REAL when no seed beats the bar, NOISE when ``noise_at`` or more do, else BORDERLINE."""
    f1 = overall_f1(scores, split)
    bar_rows = f1.where((F.col("model") == bar_run[0]) & (F.col("seed") == bar_run[1])).select("f1").collect()
    bar = F.lit(bar_rows[0]["f1"] if bar_rows else None).cast("double")
    out = f1.where(F.col("model") == model).agg(
        F.count(F.lit(1)).alias("seeds"),
        bar.alias("bar"),
        F.count_if(F.col("f1") > bar).alias("above"),
    )
    verdict = F.when(F.col("above") == 0, "REAL").when(F.col("above") >= noise_at, "NOISE").otherwise("BORDERLINE")
    return out.select("seeds", "bar", "above", verdict.alias("verdict"))


def run_report(scores: DataFrame, model: str = "weighted_network", seed: int = 42) -> DataFrame:
    """Test and held-out metrics of one run with the three pass verdicts (one row)."""
    run = scores.where((F.col("model") == model) & (F.col("seed") == seed))
    test = ev.binary_metrics(_test(run, "test"), RUN).select(*RUN, "accuracy", "precision", "recall", "f1")
    pk = ev.precision_at_k(run, overall_ks=(5,), slice_ks=(5,), by=["model", "seed", "split"]).where(
        (F.col("slice") == ev.OVERALL) & (F.col("k") == 5)
    )
    p5 = pk.where(F.col("split") == "test").select(*RUN, F.col("p_at_k").alias("p_at_5"))
    ood = ev.binary_metrics(_test(run, "ood"), RUN).select(*RUN, F.col("f1").alias("ood_f1"))
    ood_p5 = pk.where(F.col("split") == "ood").select(*RUN, F.col("p_at_k").alias("ood_p_at_5"))
    keys = scores.sparkSession.createDataFrame([(model, seed)], "model string, seed int")
    joined = keys.join(test, RUN, "left").join(p5, RUN, "left").join(ood, RUN, "left").join(ood_p5, RUN, "left")
    return joined.select(
        *RUN, "accuracy", "precision", "recall", "f1", "p_at_5", "ood_f1", "ood_p_at_5",
        F.coalesce(round_half_away(F.col("f1"), 4) >= F.lit(F1_TARGET), F.lit(False)).alias("f1_pass"),
        F.coalesce(F.col("p_at_5") >= F.lit(P5_TARGET), F.lit(False)).alias("p5_pass"),
        F.coalesce(F.col("ood_p_at_5") >= F.lit(OOD_P5_TARGET), F.lit(False)).alias("ood_p5_pass"),
    )


def nested_run_report(report: DataFrame) -> DataFrame:
    """The run report as one nested document: training, ranking, held-out and criteria."""
    return report.select(
        "model", "seed",
        F.struct("accuracy", "precision", "recall", "f1").alias("training"),
        F.struct(F.col("p_at_5").alias("in_domain_p_at_5"), F.col("p5_pass").alias("in_domain_p_at_5_pass")).alias(
            "precision_at_k"
        ),
        F.struct("ood_f1", "ood_p_at_5", F.col("ood_p5_pass").alias("ood_p_at_5_pass")).alias("ood"),
        F.struct(F.col("f1_pass").alias("in_domain_f1_pass"), F.col("p5_pass").alias("in_domain_p_at_5_pass"),
                 F.col("ood_p5_pass").alias("ood_p_at_5_pass")).alias("success_criteria"),
    )


def confidence_bands(scores: DataFrame) -> DataFrame:
    p = F.col("probability")
    return scores.select("score_id", serving_band(p).alias("serving_band"), golden_band(p).alias("golden_band"))


def scope_caveat(repo, registry: Registry):
    """None for a known strong training repo, 'unseen_repo' outside training, 'weak_slice' for weak ones."""
    train = [r for r in registry.repos("train")]
    weak = [r for r in train if registry.weak.get(r)]
    return (
        F.when(~repo.isin(train) | repo.isNull(), F.lit("unseen_repo"))
        .when(repo.isin(weak), F.lit("weak_slice"))
        .otherwise(F.lit(None).cast("string"))
    )


def classify_and_caveat(scores: DataFrame, registry: Registry) -> DataFrame:
    p = F.col("probability")
    cls = is_positive(p)
    return scores.select(
        "score_id",
        round_half_away(p, 4).alias("p_close_7d"),
        cls.alias("predicted_class"),
        F.when(cls, POSITIVE_CLASS).otherwise(NEGATIVE_CLASS).alias("golden_class"),
        scope_caveat(F.col("repo"), registry).alias("scope_caveat"),
    )


def fresh_probabilities(scores: DataFrame, model: str, seed: int) -> DataFrame:
    """One probability per issue of a model run: the test split comes first, then the smallest score id."""
    return scores.where((F.col("model") == model) & (F.col("seed") == seed)).groupBy("repo", "issue_id").agg(
        F.min_by("probability", F.struct(F.when(F.col("split") == "test", 0).otherwise(1), "score_id"))
        .alias("probability")
    )


def golden_regression_check(golden: DataFrame, scores: DataFrame, model: str = "weighted_network",
                            seed: int = 42, tolerance: float = 1e-4) -> DataFrame:
    """Per golden issue: probability drift, class flip and failure; unmatched issues fail."""
    fresh = fresh_probabilities(scores, model, seed)
    g = golden.select("issue_id", "repo", "expected_probability", "expected_class")
    j = g.join(fresh, ["repo", "issue_id"], "left")
    drift = F.abs(F.col("probability") - F.col("expected_probability"))
    flip = is_positive(F.col("probability")) != (F.col("expected_class") == F.lit(POSITIVE_CLASS))
    return j.select(
        "issue_id", "repo", "expected_probability", "probability", drift.alias("drift"),
        flip.alias("class_flip"),
        (F.col("probability").isNull() | (drift >= F.lit(tolerance)) | F.coalesce(flip, F.lit(True))).alias("fails"),
    )


def freeze_golden(picked: DataFrame, scores: DataFrame, kept: DataFrame, body_chars: int | None = None) -> DataFrame:
    """A frozen regression set: each picked issue with its raw request fields and the expected outputs.

    ``picked`` holds the chosen (repo, issue_id, target) rows, ``scores`` the model's scored rows and ``kept``
    the flattened copies that pass the cleaning rules, carrying the landed
    creation text as ``raw_created_at``. Raw fields come from the copy cleaning
    keeps (smallest export position); the body is cut only if
    ``body_chars`` is given, and the creation text gets a space for the ``T``. Class and band
    use the unrounded probability; the stored probability is rounded to 6
    places.
    """
    keys = picked.select("repo", "issue_id", F.col("target").cast("int").alias("true_label"))
    # one probability per issue; a table with several scored copies keeps the smallest score id
    one = F.min_by("probability", "score_id") if "score_id" in scores.columns else F.min("probability")
    prob = scores.join(keys.select("repo", "issue_id"), ["repo", "issue_id"]).groupBy("repo", "issue_id").agg(
        one.alias("_p")
    )
    first = kept.join(keys.select("repo", "issue_id"), ["repo", "issue_id"]).groupBy("repo", "issue_id").agg(
        F.min(F.struct(
            "src_pos", "title",
            (F.substring("body", 1, body_chars) if body_chars else F.col("body")).alias("body"),
            "author_association", "user_login",
            F.regexp_replace(F.col("raw_created_at"), "T", " ").alias("created_at"),
        )).alias("_raw")
    ).select("repo", "issue_id", "_raw.*")
    p = F.col("_p")
    return keys.join(prob, ["repo", "issue_id"]).join(first, ["repo", "issue_id"]).select(
        "issue_id", "repo", "title", "body", "author_association", "user_login", "created_at", "true_label",
        F.when(is_positive(p), POSITIVE_CLASS).otherwise(NEGATIVE_CLASS).alias("expected_class"),
        round_half_away(p, 6).alias("expected_probability"),
        golden_band(p).alias("expected_band"),
    )


def golden_f1_floor(golden: DataFrame, margin: float = 0.05) -> DataFrame:
    pred = F.col("expected_class") == F.lit(POSITIVE_CLASS)
    y = F.col("true_label") == 1
    agg = golden.agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count_if(y).alias("n_positive"),
        F.count_if(~y).alias("n_negative"),
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.bool_and(F.col("expected_band") == golden_band(F.col("expected_probability"))).alias("bands_consistent"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    f1 = safe_ratio(2 * tp, 2 * tp + fp + fn)
    return agg.select(
        "n_issues", "n_positive", "n_negative",
        safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"), f1.alias("f1"),
        round_half_away(f1 - F.lit(margin), 2).alias("f1_floor"),
        "bands_consistent",
    )


def _f1_of(predicted: Column, y: Column) -> Column:
    """F1 as an aggregate; rows without a prediction do not count."""
    tp = F.count_if(predicted & y)
    return safe_ratio(2 * tp, 2 * tp + F.count_if(predicted != y))


def golden_f1_check(golden: DataFrame, scores: DataFrame, model: str = "weighted_network", seed: int = 42,
                    margin: float = 0.05) -> DataFrame:
    """Whether a model run still reaches the F1 floor of the frozen issues: one row.

    The run's F1 is taken over the frozen issues that it scored; ``holds`` is false if it missed any of them.
    """
    y = F.col("true_label") == 1
    frozen = _f1_of(F.col("expected_class") == F.lit(POSITIVE_CLASS), y)
    return golden.join(fresh_probabilities(scores, model, seed), ["repo", "issue_id"], "left").agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count("probability").alias("n_scored"),
        _f1_of(is_positive(F.col("probability")), y).alias("f1"),
        round_half_away(frozen - F.lit(margin), 2).alias("f1_floor"),
    ).withColumn("holds", (F.col("n_scored") == F.col("n_issues")) & (F.col("f1") >= F.col("f1_floor")))


def golden_release_gate(golden: DataFrame, scores: DataFrame, model: str = "weighted_network", seed: int = 42,
                        margin: float = 0.05, tolerance: float = 1e-4) -> DataFrame:
    """One row: whether a model may ship, by its fresh scores of the frozen issues (of several, the smallest score id).

    It must have scored every issue, reach the F1 floor, change no expected class and drift by less than ``tolerance``.
    """
    run = scores.where((F.col("model") == model) & (F.col("seed") == seed))
    fresh = run.groupBy("repo", "issue_id").agg(F.min_by("probability", "score_id").alias("probability"))
    p, y = F.col("probability"), F.col("true_label") == 1
    predicted, expected = is_positive(p), F.col("expected_class") == F.lit(POSITIVE_CLASS)
    gate = golden.join(fresh, ["repo", "issue_id"], "left").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(p.isNull()).alias("missing"),
        _f1_of(predicted, y).alias("f1"),
        round_half_away(_f1_of(expected, y) - F.lit(margin), 2).alias("f1_floor"),
        F.max(F.abs(p - F.col("expected_probability"))).alias("max_drift"),
        F.count_if(predicted != expected).alias("class_flips"),
    )
    reached = F.col("f1") >= F.col("f1_floor")
    whole = (F.col("missing") == 0) & (F.col("class_flips") == 0) & F.coalesce(F.col("max_drift") < tolerance, F.lit(False))
    return gate.select("*", reached.alias("f1_pass"), (reached & whole).alias("passes"))


__all__ = [
    "slice_gate", "baseline_gate", "select_model", "stability_verdict", "run_report", "nested_run_report",
    "confidence_bands", "classify_and_caveat", "freeze_golden", "golden_regression_check", "golden_f1_floor",
    "golden_f1_check", "golden_release_gate", "serving_band",
]
