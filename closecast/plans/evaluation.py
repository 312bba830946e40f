"""Evaluation, ranking and gate jobs over the scored-rows table of a snapshot folder.

``model_scores`` holds one row per (model run, issue) on the test split and
the held-out repos; ``repo_registry`` supplies per-repo bars and weak slices;
``golden_issues`` is the frozen regression set; ``training_curves`` holds the
per-step losses of training runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.operators import curves, gates
from closecast.operators import evaluation as ev
from closecast.operators import sampling
from closecast.session import configure, work_path
from closecast.sources import landing
from closecast.sources.tables import load, registry_at


def _scores(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return load(spark, root, "model_scores")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.binary_metrics(_scores(spark, root))


def slice_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.slice_metrics(_scores(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(_scores(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ev.score_distribution(_scores(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ev.approx_score_quantiles(_scores(spark, root))


def weighted_log_loss(spark: SparkSession, root: str) -> DataFrame:
    return ev.weighted_log_loss(_scores(spark, root))


def seed_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.seed_summary(_scores(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ev.model_comparison(_scores(spark, root))


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    return ev.precision_at_k(_scores(spark, root))


def top_ranked(spark: SparkSession, root: str) -> DataFrame:
    return ev.top_ranked(_scores(spark, root))


def ood_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.ood_report(_scores(spark, root))


def slice_gate(spark: SparkSession, root: str) -> DataFrame:
    return gates.slice_gate(_scores(spark, root), registry_at(spark, root))


def baseline_gate(spark: SparkSession, root: str) -> DataFrame:
    return gates.baseline_gate(_scores(spark, root))


def select_model(spark: SparkSession, root: str) -> DataFrame:
    return gates.select_model(_scores(spark, root))


def stability_verdict(spark: SparkSession, root: str) -> DataFrame:
    return gates.stability_verdict(_scores(spark, root))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the production run's report as one nested JSON document and returns the flat row."""
    report = gates.run_report(_scores(spark, root)).cache()
    landing.write_report(gates.nested_run_report(report), work_path(spark, "run_report"))
    return report


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    return gates.confidence_bands(_scores(spark, root))


def classify_and_caveat(spark: SparkSession, root: str) -> DataFrame:
    return gates.classify_and_caveat(_scores(spark, root), registry_at(spark, root))


def _production_test(spark: SparkSession, root: str) -> DataFrame:
    return _scores(spark, root).where(
        (F.col("model") == "weighted_network") & (F.col("seed") == 42) & (F.col("split") == "test")
    )


def coverage_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.coverage_sample(_production_test(spark, root), n=25, seed=42)


def golden_regression_check(spark: SparkSession, root: str) -> DataFrame:
    return gates.golden_regression_check(load(spark, root, "golden_issues"), _scores(spark, root))


def golden_f1_floor(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return gates.golden_f1_floor(load(spark, root, "golden_issues"))


def calibrate_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return ev.calibrate_probabilities(_scores(spark, root))


def golden_release_gate(spark: SparkSession, root: str) -> DataFrame:
    """Decides from the fresh scores of the frozen issues whether the production model may ship."""
    configure(spark)
    return gates.golden_release_gate(load(spark, root, "golden_issues"), load(spark, root, "model_scores"))


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.calibration_report(_scores(spark, root))


def golden_f1_check(spark: SparkSession, root: str) -> DataFrame:
    """Compares the production model's F1 on the frozen issues with the floor frozen with them."""
    configure(spark)
    return gates.golden_f1_check(load(spark, root, "golden_issues"), load(spark, root, "model_scores"))


def best_iteration(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return curves.best_iteration(load(spark, root, "training_curves"))


# Reference SQL (DuckDB dialect) over the same tables registered as views, used by the tests.
# ``CONFUSION_CTE`` states the prediction rule (probability >= 0.5) and the confusion counts once.
CONFUSION_CTE = r"""
WITH s AS (SELECT *, probability >= 0.5 AS pred, target = 1 AS y FROM model_scores),
c AS (
  SELECT model, seed, split, repo, count(*) AS rows, count(*) FILTER (y) AS positives,
         count(*) FILTER (pred AND y) AS tp, count(*) FILTER (pred AND NOT y) AS fp,
         count(*) FILTER (NOT pred AND y) AS fn, count(*) FILTER (NOT pred AND NOT y) AS tn
  FROM s GROUP BY model, seed, split, repo
),
o AS (
  SELECT model, seed, split, sum(rows) AS rows, sum(positives) AS positives, sum(tp) AS tp, sum(fp) AS fp,
         sum(fn) AS fn, sum(tn) AS tn
  FROM c GROUP BY model, seed, split
)
"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0)"


F1_SQL = _ratio("2 * tp", "2 * tp + fp + fn")

BINARY_METRICS_SQL = CONFUSION_CTE + f"""
SELECT model, seed, split, rows, tp, fp, fn, tn, {_ratio("tp + tn", "rows")} AS accuracy,
       {_ratio("tp", "tp + fp")} AS precision, {_ratio("tp", "tp + fn")} AS recall, {F1_SQL} AS f1
FROM o
"""

SLICE_METRICS_SQL = CONFUSION_CTE + f"""
SELECT model, seed, split, repo, false AS is_overall, rows, positives, {F1_SQL} AS f1 FROM c
UNION ALL
SELECT model, seed, split, '__all__', true, rows, positives, {F1_SQL} FROM o
"""

CLASSIFICATION_REPORT_SQL = CONFUSION_CTE + f"""
, k AS (
  SELECT model, seed, split, rows,
         {_ratio("tn", "tn + fn")} AS p0, {_ratio("tn", "tn + fp")} AS r0, {_ratio("2 * tn", "2 * tn + fn + fp")} AS f0,
         tn + fp AS s0,
         {_ratio("tp", "tp + fp")} AS p1, {_ratio("tp", "tp + fn")} AS r1, {F1_SQL} AS f1, tp + fn AS s1,
         {_ratio("tp + tn", "rows")} AS acc
  FROM o
)
SELECT model, seed, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k
UNION ALL SELECT model, seed, split, '1', p1, r1, f1, s1 FROM k
UNION ALL SELECT model, seed, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows FROM k
UNION ALL SELECT model, seed, split, 'weighted avg', {_ratio("p0 * s0 + p1 * s1", "rows")},
                 {_ratio("r0 * s0 + r1 * s1", "rows")}, {_ratio("f0 * s0 + f1 * s1", "rows")}, rows FROM k
UNION ALL SELECT model, seed, split, 'accuracy', acc, acc, acc, rows FROM k
"""

SCORE_DISTRIBUTION_SQL = r"""
SELECT model, seed, split, count(*) AS rows, min(probability) AS min,
       quantile_cont(probability, 0.25) AS q25, quantile_cont(probability, 0.5) AS median,
       quantile_cont(probability, 0.75) AS q75, max(probability) AS max, avg(probability) AS mean,
       stddev_pop(probability) AS std
FROM model_scores GROUP BY model, seed, split
"""

WEIGHTED_LOG_LOSS_SQL = r"""
WITH p AS (
  SELECT model, seed, split, CAST(target AS DOUBLE) AS y,
         ln(least(greatest(probability, 1e-7), 1 - 1e-7) / (1 - least(greatest(probability, 1e-7), 1 - 1e-7))) AS z
  FROM model_scores
),
a AS (
  SELECT model, seed, split, count(*) AS n, sum(y) AS pos,
         sum(y * (greatest(-z, 0) + ln(1 + exp(-abs(z))))) AS pos_loss,
         sum((1 - y) * (greatest(z, 0) + ln(1 + exp(-abs(z))))) AS neg_loss
  FROM p GROUP BY model, seed, split
)
SELECT model, seed, split, (n - pos) / nullif(pos, 0) AS pos_weight,
       ((n - pos) / nullif(pos, 0) * pos_loss + neg_loss) / n AS loss, (pos_loss + neg_loss) / n AS plain_loss
FROM a
"""

SEED_SUMMARY_SQL = CONFUSION_CTE + f"""
, f AS (
  SELECT repo AS slice, {F1_SQL} AS f1 FROM c WHERE model = 'boosted' AND split = 'test'
  UNION ALL SELECT '__all__', {F1_SQL} FROM o WHERE model = 'boosted' AND split = 'test'
)
SELECT slice, count(*) AS n_seeds, avg(f1) AS mean_f1, stddev_samp(f1) AS std_f1, min(f1) AS min_f1,
       max(f1) AS max_f1
FROM f GROUP BY slice
"""

MODEL_COMPARISON_SQL = CONFUSION_CTE + f"""
, r AS (
  SELECT model, seed, map_from_entries(list({{'k': repo, 'v': {F1_SQL}}} ORDER BY repo)) AS repo_f1,
         min({F1_SQL}) AS worst_repo_f1
  FROM c WHERE split = 'test' GROUP BY model, seed
)
SELECT o.model, o.seed, {_ratio("tp + tn", "rows")} AS accuracy, {_ratio("tp", "tp + fp")} AS precision,
       {_ratio("tp", "tp + fn")} AS recall, {F1_SQL} AS f1, repo_f1, worst_repo_f1
FROM o JOIN r ON o.model = r.model AND o.seed = r.seed WHERE o.split = 'test'
"""

RANKED_CTE = r"""
WITH all_rank AS (
  SELECT *, row_number() OVER (PARTITION BY model, seed, split
                               ORDER BY probability DESC, repo, issue_id) AS rnk,
         count(*) OVER (PARTITION BY model, seed, split) AS n
  FROM model_scores
),
repo_rank AS (
  SELECT *, row_number() OVER (PARTITION BY model, seed, split, repo
                               ORDER BY probability DESC, repo, issue_id) AS rnk,
         count(*) OVER (PARTITION BY model, seed, split, repo) AS n
  FROM model_scores
),
pk AS (
  SELECT model, seed, split, '__all__' AS slice, k, any_value(n) AS rows,
         sum(CASE WHEN rnk <= k THEN target ELSE 0 END) AS h
  FROM all_rank CROSS JOIN (VALUES (5), (10), (20)) ks(k) GROUP BY model, seed, split, k
  UNION ALL
  SELECT model, seed, split, repo, k, any_value(n), sum(CASE WHEN rnk <= k THEN target ELSE 0 END)
  FROM repo_rank CROSS JOIN (VALUES (5), (10)) ks(k) GROUP BY model, seed, split, repo, k
)
"""

PRECISION_AT_K_SQL = RANKED_CTE + r"""
SELECT model, seed, split, slice, CAST(k AS INTEGER) AS k, rows,
       CAST(CASE WHEN rows >= k THEN h END AS BIGINT) AS hits,
       CASE WHEN rows >= k THEN h / k END AS p_at_k
FROM pk
"""

TOP_RANKED_SQL = RANKED_CTE + r"""
SELECT model, seed, split, CAST(rnk AS INTEGER) AS rank, repo, issue_id, probability, target
FROM all_rank WHERE rnk <= 10
"""

OOD_REPORT_SQL = RANKED_CTE.replace("FROM model_scores", "FROM model_scores WHERE split = 'ood'") + f"""
, s AS (SELECT *, probability >= 0.5 AS pred, target = 1 AS y FROM model_scores WHERE split = 'ood'),
c AS (
  SELECT model, seed, repo AS slice, count(*) AS rows, avg(target) AS positive_rate,
         count(*) FILTER (pred AND y) AS tp, count(*) FILTER (pred AND NOT y) AS fp,
         count(*) FILTER (NOT pred AND y) AS fn
  FROM s GROUP BY model, seed, repo
  UNION ALL
  SELECT model, seed, '__all__', count(*), avg(target), count(*) FILTER (pred AND y),
         count(*) FILTER (pred AND NOT y), count(*) FILTER (NOT pred AND y)
  FROM s GROUP BY model, seed
),
w AS (
  SELECT model, seed, slice,
         max(CASE WHEN k = 5 AND rows >= 5 THEN h / 5 END) AS p_at_5,
         max(CASE WHEN k = 10 AND rows >= 10 THEN h / 10 END) AS p_at_10,
         max(CASE WHEN k = 20 AND rows >= 20 THEN h / 20 END) AS p_at_20
  FROM pk GROUP BY model, seed, slice
)
SELECT c.model, c.seed, c.slice, c.rows, c.positive_rate, {F1_SQL} AS f1, p_at_5, p_at_10, p_at_20
FROM c LEFT JOIN w ON c.model = w.model AND c.seed = w.seed AND c.slice = w.slice
"""

SLICE_GATE_SQL = CONFUSION_CTE + f"""
, g AS (
  SELECT c.model, c.seed, c.repo, {F1_SQL} AS f1, coalesce(r.f1_bar, 0.0) AS bar
  FROM c LEFT JOIN repo_registry r ON c.repo = r.repo WHERE c.split = 'test'
)
SELECT model, seed, repo, f1, bar, f1 > bar AS passes, bool_and(f1 > bar) OVER (PARTITION BY model, seed) AS run_passes
FROM g
"""

BASELINE_GATE_SQL = CONFUSION_CTE + f"""
, f AS (SELECT model, seed, {F1_SQL} AS f1 FROM o WHERE split = 'test'),
b AS (
  SELECT model AS baseline, seed AS b_seed, f1 AS bar_f1 FROM f
  WHERE (model, seed) IN (('majority', 42), ('prior_random', 42), ('logistic', 42))
)
SELECT f.model, f.seed, baseline, f1, bar_f1, f1 > bar_f1 AS beats
FROM f CROSS JOIN b WHERE NOT (f.model = b.baseline AND f.seed = b.b_seed)
"""

SELECT_MODEL_SQL = CONFUSION_CTE + f"""
, f AS (SELECT model, seed, {F1_SQL} AS f1 FROM o WHERE split = 'test'),
w AS (SELECT model, seed, min({F1_SQL}) AS worst_repo_f1 FROM c WHERE split = 'test' GROUP BY model, seed),
bar AS (SELECT f1 AS bar FROM f WHERE model = 'prior_random' AND seed = 42)
SELECT f.model, f.seed, f1, worst_repo_f1
FROM f JOIN w USING (model, seed) CROSS JOIN bar
WHERE f1 > bar AND worst_repo_f1 > 0
ORDER BY worst_repo_f1 DESC, f1 DESC, f.model, f.seed LIMIT 1
"""

STABILITY_VERDICT_SQL = CONFUSION_CTE + f"""
, f AS (SELECT model, seed, {F1_SQL} AS f1 FROM o WHERE split = 'test'),
bar AS (SELECT f1 AS bar FROM f WHERE model = 'logistic' AND seed = 42),
a AS (SELECT count(*) AS seeds, any_value(bar) AS bar, count(*) FILTER (f1 > bar) AS above
      FROM f CROSS JOIN bar WHERE model = 'boosted')
SELECT seeds, bar, above,
       CASE WHEN above = 0 THEN 'REAL' WHEN above >= 3 THEN 'NOISE' ELSE 'BORDERLINE' END AS verdict
FROM a
"""

RUN_REPORT_SQL = RANKED_CTE + CONFUSION_CTE.replace("WITH s AS", ", s AS") + f"""
, t AS (SELECT * FROM o WHERE model = 'weighted_network' AND seed = 42 AND split = 'test'),
od AS (SELECT * FROM o WHERE model = 'weighted_network' AND seed = 42 AND split = 'ood'),
p5 AS (SELECT split, CASE WHEN rows >= 5 THEN h / 5 END AS p FROM pk
       WHERE model = 'weighted_network' AND seed = 42 AND slice = '__all__' AND k = 5)
SELECT 'weighted_network' AS model, 42 AS seed, {_ratio("t.tp + t.tn", "t.rows")} AS accuracy,
       {_ratio("t.tp", "t.tp + t.fp")} AS precision, {_ratio("t.tp", "t.tp + t.fn")} AS recall,
       {_ratio("2 * t.tp", "2 * t.tp + t.fp + t.fn")} AS f1,
       (SELECT p FROM p5 WHERE split = 'test') AS p_at_5,
       {_ratio("2 * od.tp", "2 * od.tp + od.fp + od.fn")} AS ood_f1,
       (SELECT p FROM p5 WHERE split = 'ood') AS ood_p_at_5,
       coalesce(round({_ratio("2 * t.tp", "2 * t.tp + t.fp + t.fn")}, 4) >= 0.5237, false) AS f1_pass,
       coalesce((SELECT p FROM p5 WHERE split = 'test') >= 0.70, false) AS p5_pass,
       coalesce((SELECT p FROM p5 WHERE split = 'ood') >= 0.55, false) AS ood_p5_pass
FROM t CROSS JOIN od
"""

CONFIDENCE_BANDS_SQL = r"""
SELECT score_id,
       CASE WHEN probability >= 0.65 OR probability <= 0.35 THEN 'high'
            WHEN probability >= 0.45 AND probability <= 0.55 THEN 'low' ELSE 'medium' END AS serving_band,
       CASE WHEN probability >= 0.75 OR probability <= 0.25 THEN 'high'
            WHEN probability >= 0.6 OR probability <= 0.4 THEN 'medium' ELSE 'low' END AS golden_band
FROM model_scores
"""

CLASSIFY_AND_CAVEAT_SQL = r"""
SELECT s.score_id, round(s.probability, 4) AS p_close_7d, s.probability >= 0.5 AS predicted_class,
       CASE WHEN s.probability >= 0.5 THEN 'close_within_7d' ELSE 'stays_open_past_7d' END AS golden_class,
       CASE WHEN r.repo IS NULL OR r.domain <> 'train' THEN 'unseen_repo'
            WHEN r.weak_slice THEN 'weak_slice' END AS scope_caveat
FROM model_scores s LEFT JOIN repo_registry r ON s.repo = r.repo
"""

GOLDEN_REGRESSION_CHECK_SQL = r"""
WITH f AS (
  SELECT repo, issue_id, arg_min(probability, (CASE WHEN split = 'test' THEN 0 ELSE 1 END, score_id)) AS probability
  FROM model_scores WHERE model = 'weighted_network' AND seed = 42 GROUP BY repo, issue_id
)
SELECT g.issue_id, g.repo, g.expected_probability, f.probability,
       abs(f.probability - g.expected_probability) AS drift,
       (f.probability >= 0.5) <> (g.expected_class = 'close_within_7d') AS class_flip,
       f.probability IS NULL OR abs(f.probability - g.expected_probability) >= 1e-4
         OR coalesce((f.probability >= 0.5) <> (g.expected_class = 'close_within_7d'), true) AS fails
FROM golden_issues g LEFT JOIN f ON g.repo = f.repo AND g.issue_id = f.issue_id
"""

GOLDEN_F1_FLOOR_SQL = r"""
WITH g AS (SELECT expected_class = 'close_within_7d' AS pred, true_label = 1 AS y, * FROM golden_issues),
a AS (
  SELECT count(*) AS n_issues, count(*) FILTER (y) AS n_positive, count(*) FILTER (NOT y) AS n_negative,
         count(*) FILTER (pred AND y) AS tp, count(*) FILTER (pred AND NOT y) AS fp,
         count(*) FILTER (NOT pred AND y) AS fn,
         bool_and(expected_band = CASE WHEN expected_probability >= 0.75 OR expected_probability <= 0.25 THEN 'high'
                                       WHEN expected_probability >= 0.6 OR expected_probability <= 0.4 THEN 'medium'
                                       ELSE 'low' END) AS bands_consistent
  FROM g
)
SELECT n_issues, n_positive, n_negative, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       round(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) - 0.05, 2) AS f1_floor, bands_consistent
FROM a
"""

GOLDEN_RELEASE_GATE_SQL = r"""
WITH f AS (
  SELECT repo, issue_id, arg_min(probability, score_id) AS p FROM model_scores
  WHERE model = 'weighted_network' AND seed = 42 GROUP BY repo, issue_id
),
g AS (
  SELECT true_label = 1 AS y, expected_class = 'close_within_7d' AS was, p, p >= 0.5 AS now, abs(p - expected_probability) AS drift
  FROM golden_issues LEFT JOIN f USING (repo, issue_id)
),
a AS (
  SELECT count(*) AS issues, count(*) - count(p) AS missing,
         coalesce(2 * count(*) FILTER (now AND y) / nullif(count(*) FILTER (now) + count(*) FILTER (y AND p IS NOT NULL), 0), 0.0) AS f1,
         round(coalesce(2 * count(*) FILTER (was AND y) / nullif(count(*) FILTER (was) + count(*) FILTER (y), 0), 0.0) - 0.05, 2)
           AS f1_floor,
         max(drift) AS max_drift, count(*) FILTER (now <> was) AS class_flips
  FROM g
)
SELECT *, f1 >= f1_floor AS f1_pass,
       f1 >= f1_floor AND missing = 0 AND class_flips = 0 AND coalesce(max_drift < 0.0001, false) AS passes
FROM a
"""

CALIBRATION_REPORT_SQL = r"""
WITH b AS (
  SELECT model, seed, split, CAST(len(list_filter(range(1, 10), lambda b: probability >= b / 10)) AS INTEGER) AS bin,
         count(*) AS rows, avg(probability) AS mean_probability, avg(target) AS observed_rate
  FROM model_scores GROUP BY ALL
)
SELECT *, observed_rate - mean_probability AS gap,
       sum(rows * abs(observed_rate - mean_probability)) OVER r / sum(rows) OVER r AS calibration_error
FROM b WINDOW r AS (PARTITION BY model, seed, split)
"""

BEST_ITERATION_SQL = r"""
WITH v AS (
  SELECT run_id, model, seed, step, loss,
         min(loss) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_min
  FROM training_curves WHERE split = 'val'
),
i AS (SELECT *, prior_min IS NULL OR loss < prior_min AS improving FROM v),
l AS (
  SELECT *, max(CASE WHEN improving THEN step END) OVER (PARTITION BY run_id ORDER BY step
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM i
)
SELECT run_id, any_value(model) AS model, any_value(seed) AS seed, count(*) AS steps,
       CAST(max(CASE WHEN improving THEN step END) AS INTEGER) AS best_step, min(loss) AS best_loss,
       CAST(coalesce(min(CASE WHEN step - latest = CASE WHEN model = 'boosted' THEN 20 ELSE 10 END THEN step END),
                     max(step)) AS INTEGER) AS stop_step
FROM l GROUP BY run_id
"""
