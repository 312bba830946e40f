"""Feature jobs over the cleaned issue table of a snapshot folder.

"Training rows" here are the cleaned rows of the training domain; held-out
(OOD) rows only ever look their author up in the training history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecast.functions import rules
from closecast.operators import audit
from closecast.operators import cleaning as clean
from closecast.operators import features as feat
from closecast.operators import drift, history, sampling, weights
from closecast.operators.requests import validate_requests
from closecast.plans.cleaning import SNAPSHOT_CTE, cleaned
from closecast.session import configure, saved
from closecast.sources.tables import anchors_at, load, registry_at

TRAIN, OOD = "train", "ood"
ROW_COLUMNS = ["repo", "issue_id", "user_login", "created_at", "author_association", "target", "domain"]
COPY_COLUMNS = ["repo", "id", "src_pos", "issue_id", "user_login", "created_at", "closed_at", "state_reason", "author_association"]


def _domain(spark: SparkSession, root: str, domain: str) -> DataFrame:
    return cleaned(spark, root).where(F.col("domain") == F.lit(domain))


def feature_rows(spark: SparkSession, root: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Key, author, time, label, domain and unscaled text and time features of every cleaned row (lazy), and ``carry``.

    The features are computed on the landed copies, before the shuffle that finds the first copy of each issue, so no
    title or body crosses it.
    """
    configure(spark)
    registry, anchors = registry_at(spark, root), anchors_at(spark, root)
    items = load(spark, root, "issue_items")
    clean.require_registered(items, registry)
    kept = feat.raw_feature_frame(clean.kept_copies(items, registry, anchors), [*COPY_COLUMNS, *carry])
    rows = clean.labelled_first_copies(kept, registry, anchors.horizon_hours)
    return rows.select(*ROW_COLUMNS, "time_to_close_hours", *carry, *feat.TEXT_FEATURES, *feat.TIME_FEATURES)


def feature_base(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``feature_rows``, checkpointed once: several branches read them."""
    return feature_rows(spark, root).checkpoint(eager=True)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training-domain rows with features and the author's prior training count."""
    return history.with_prior_count(feature_rows(spark, root).where(F.col("domain") == TRAIN))


def text_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_rows(spark, root).select("repo", "issue_id", *feat.TEXT_FEATURES)


def time_features(spark: SparkSession, root: str) -> DataFrame:
    return feature_rows(spark, root).select("repo", "issue_id", *feat.TIME_FEATURES)


def author_prior_count(spark: SparkSession, root: str) -> DataFrame:
    return history.author_prior_count(_domain(spark, root, TRAIN))


def author_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the author history table and returns it as written."""
    table = history.author_history(_domain(spark, root, TRAIN)).select(
        "user_login", "created_at", "repo", "issue_id", "author_count_through"
    )
    return saved(table, "author_history")


def scan_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    return history.scan_partition_profile(_domain(spark, root, TRAIN))


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compares each week's valid requests with the training issues, feature by feature."""
    baseline = feature_rows(spark, root).where(F.col("domain") == TRAIN).checkpoint()
    valid = validate_requests(load(spark, root, "prediction_requests")).where("is_valid")
    week = F.to_date(F.date_trunc("week", "received_at")).alias("week")
    requests = feat.raw_feature_frame(valid.withColumn("week", week), ["week", "repo", "author_association"]).checkpoint()
    return drift.request_drift(requests, baseline)


def asof_author_count(spark: SparkSession, root: str) -> DataFrame:
    return history.asof_author_count(_domain(spark, root, TRAIN), _domain(spark, root, OOD))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    # only the author, time and key columns are needed: checkpoint them once, then one scan counts both domains
    rows = cleaned(spark, root).select("repo", "issue_id", "user_login", "created_at", "domain").checkpoint(eager=True)
    both = history.with_history_counts(rows.where(F.col("domain") == TRAIN), rows.where(F.col("domain") == OOD))
    return history.feature_profile(both.select("domain", history.COUNT))


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    """How well each candidate column alone separates the classes, per repo, and whether it is known at filing time."""
    rows = feature_rows(spark, root, tuple(c for c in audit.KNOWN_LATER if c != "time_to_close_hours"))
    return audit.leakage_audit(rows)


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return feat.vocabulary_table(_domain(spark, root, TRAIN))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    vocab = feat.fit_vocabulary(_domain(spark, root, TRAIN))
    return feat.one_hot_long(cleaned(spark, root), vocab)


def fit_scaler(spark: SparkSession, root: str) -> DataFrame:
    return feat.scaler_table(training_rows(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    base = feature_base(spark, root)
    # one scan gives the training rows their prior counts and the held-out rows their as-of counts
    both = history.with_history_counts(base.where(F.col("domain") == TRAIN), base.where(F.col("domain") == OOD))
    scaler = feat.fit_scaler(both.where(F.col("domain") == TRAIN))
    return feat.standardize(both, scaler, keep=["repo", "issue_id"])


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    # the split reads its input three times (two bucket counts and the assignment): checkpoint the
    # narrow key and label columns once instead of re-running cleaning over the raw export each time
    rows = _domain(spark, root, TRAIN).select("repo", "issue_id", "target").checkpoint(eager=True)
    return sampling.stratified_split(rows, seed=42).select("repo", "issue_id", "target", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return weights.class_weights(_domain(spark, root, TRAIN))


def group_weights(spark: SparkSession, root: str) -> DataFrame:
    return weights.group_weights(_domain(spark, root, TRAIN))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the most frequent training class (0 on a tie) and scores it per domain."""
    counts = weights.class_counts(_domain(spark, root, TRAIN))
    majority = 1 if counts[1] > counts[0] else 0
    rows = cleaned(spark, root)
    agg = rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )
    tp = F.col("positives") if majority == 1 else F.lit(0)
    fp = (F.col("rows") - F.col("positives")) if majority == 1 else F.lit(0)
    fn = F.lit(0) if majority == 1 else F.col("positives")
    correct = F.col("positives") if majority == 1 else F.col("rows") - F.col("positives")
    return agg.select(
        "domain", "rows", F.lit(majority).cast("int").alias("majority_class"), "positives",
        rules.safe_ratio(correct, F.col("rows")).alias("accuracy"),
        rules.safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def prior_baseline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Predicts positive at random at the training positive rate, per row from (seed, key)."""
    train = _domain(spark, root, TRAIN)
    rate = train.agg(F.avg("target")).collect()[0][0] or 0.0
    rows = cleaned(spark, root).select("repo", "issue_id", "target")
    return sampling.prior_predictions(rows, float(rate), seed).select("repo", "issue_id", "target", "prediction")


# Reference SQL (DuckDB dialect) over the same tables registered as views, used by the tests.

WORD_RE = r"[^\p{Z}\t-\r\x1c-\x1f\x85]+"
TRACE_TRAINING_RE = r"Traceback|\.py:\p{Nd}+"

TEXT_FEATURES_SQL = SNAPSHOT_CTE + f"""
SELECT repo, issue_id, CAST(length(title) AS BIGINT) AS title_length, CAST(length(body) AS BIGINT) AS body_length,
       CAST(len(regexp_extract_all(body, '{WORD_RE}')) AS BIGINT) AS body_word_count,
       CAST(contains(body, '```') AS INTEGER) AS body_has_code_block,
       CAST(regexp_matches(body, '{TRACE_TRAINING_RE}') AS INTEGER) AS body_has_stacktrace,
       CAST(regexp_matches(body, 'https?://') AS INTEGER) AS body_has_url
FROM cleaned
"""

TIME_FEATURES_SQL = SNAPSHOT_CTE + r"""
SELECT repo, issue_id, CAST(hour(created_at) AS INTEGER) AS hour_of_day,
       CAST(isodow(created_at) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow(created_at) >= 6 AS INTEGER) AS is_weekend, CAST(month(created_at) AS INTEGER) AS month
FROM cleaned
"""

HISTORY_CTE = SNAPSHOT_CTE + r"""
, tr AS (SELECT * FROM cleaned WHERE domain = 'train'),
prior AS (
  SELECT repo, issue_id, user_login, created_at,
         CASE WHEN user_login IS NULL THEN 0
              ELSE row_number() OVER (PARTITION BY user_login ORDER BY created_at, repo, issue_id) - 1 END
           AS author_prior_count
  FROM tr
),
lookback AS (
  SELECT o.repo, o.issue_id, o.user_login,
         (SELECT count(*) FROM tr h WHERE h.user_login = o.user_login AND h.created_at <= o.created_at)
           AS author_prior_count
  FROM cleaned o WHERE o.domain = 'ood'
)
"""

AUTHOR_PRIOR_COUNT_SQL = HISTORY_CTE + "SELECT repo, issue_id, user_login, author_prior_count FROM prior"

AUTHOR_HISTORY_SQL = HISTORY_CTE + r"""
SELECT user_login, created_at, repo, issue_id, author_prior_count + 1 AS author_count_through
FROM prior WHERE user_login IS NOT NULL
"""

ASOF_AUTHOR_COUNT_SQL = HISTORY_CTE + "SELECT repo, issue_id, user_login, author_prior_count FROM lookback"

FEATURE_PROFILE_SQL = HISTORY_CTE + r"""
, v AS (SELECT 'train' AS domain, author_prior_count AS c FROM prior
        UNION ALL SELECT 'ood', author_prior_count FROM lookback)
SELECT domain, count(*) AS rows, min(c) AS min_count, avg(c) AS mean_count, max(c) AS max_count,
       count(*) FILTER (c = 0) / count(*) AS zero_share
FROM v GROUP BY domain
"""

LEAKAGE_AUDIT_SQL = SNAPSHOT_CTE + f"""
, wide AS (
  SELECT repo, target, CAST(comments AS DOUBLE) AS comments, CAST(n_labels AS DOUBLE) AS n_labels,
         CAST(n_assignees AS DOUBLE) AS n_assignees, CAST(has_milestone AS DOUBLE) AS has_milestone, time_to_close_hours,
         CAST(length(title) AS DOUBLE) AS title_length, CAST(length(body) AS DOUBLE) AS body_length,
         CAST(len(regexp_extract_all(body, '{WORD_RE}')) AS DOUBLE) AS body_word_count,
         CAST(contains(body, '```') AS DOUBLE) AS body_has_code_block,
         CAST(regexp_matches(body, '{TRACE_TRAINING_RE}') AS DOUBLE) AS body_has_stacktrace,
         CAST(regexp_matches(body, 'https?://') AS DOUBLE) AS body_has_url, CAST(hour(created_at) AS DOUBLE) AS hour_of_day,
         CAST(isodow(created_at) - 1 AS DOUBLE) AS day_of_week, CAST(isodow(created_at) >= 6 AS DOUBLE) AS is_weekend,
         CAST(month(created_at) AS DOUBLE) AS month
  FROM cleaned
),
tallied AS (SELECT * FROM wide UNION ALL SELECT * REPLACE ('__all__' AS repo) FROM wide),
long AS (
  SELECT * FROM tallied UNPIVOT INCLUDE NULLS (v FOR "column" IN (
    comments, n_labels, n_assignees, has_milestone, time_to_close_hours, title_length, body_length, body_word_count,
    body_has_code_block, body_has_stacktrace, body_has_url, hour_of_day, day_of_week, is_weekend, month
  ))
),
placed AS (  -- tied values share the mean of their ranks
  SELECT *, CASE WHEN v IS NOT NULL THEN rank() OVER (PARTITION BY repo, "column", v IS NULL ORDER BY v)
                 + (count(*) OVER (PARTITION BY repo, "column", v) - 1) / 2 END AS place
  FROM long
),
a AS (
  SELECT repo, "column", count(v) AS rows, count(DISTINCT v) AS distinct_values, count(v) FILTER (target = 1) AS pos,
         count(v) FILTER (target = 0) AS neg, sum(place) FILTER (target = 1) AS places
  FROM placed GROUP BY repo, "column"
)
SELECT repo, "column", rows, distinct_values,
       CASE WHEN pos > 0 AND neg > 0 THEN (places - pos * (pos + 1) / 2) / (pos * neg) END AS auc,
       "column" NOT IN ('comments', 'n_labels', 'n_assignees', 'has_milestone', 'time_to_close_hours') AS known_at_filing
FROM a
"""

FIT_VOCABULARY_SQL = SNAPSHOT_CTE + r"""
, v AS (
  SELECT DISTINCT 'repo' AS "column", repo AS value FROM cleaned WHERE domain = 'train'
  UNION SELECT DISTINCT 'author_association', coalesce(author_association, 'UNKNOWN') FROM cleaned
  WHERE domain = 'train'
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS position
FROM v
"""

ONE_HOT_ENCODE_SQL = SNAPSHOT_CTE + r"""
, v AS (
  SELECT DISTINCT 'repo' AS col, repo AS value FROM cleaned WHERE domain = 'train'
  UNION SELECT DISTINCT 'aa', coalesce(author_association, 'UNKNOWN') FROM cleaned WHERE domain = 'train'
)
SELECT c.repo, c.issue_id, concat(CASE WHEN v.col = 'repo' THEN 'repo_' ELSE 'aa_' END, v.value) AS feature,
       CAST(CASE WHEN v.col = 'repo' THEN c.repo = v.value
                 ELSE coalesce(c.author_association, 'UNKNOWN') = v.value END AS INTEGER) AS value
FROM cleaned c CROSS JOIN v
"""

MAGNITUDE_CTE = HISTORY_CTE + f"""
, feats AS (
  SELECT c.repo, c.issue_id, c.domain, CAST(length(c.title) AS DOUBLE) AS title_length,
         CAST(length(c.body) AS DOUBLE) AS body_length,
         CAST(len(regexp_extract_all(c.body, '{WORD_RE}')) AS DOUBLE) AS body_word_count,
         CAST(hour(c.created_at) AS DOUBLE) AS hour_of_day, CAST(isodow(c.created_at) - 1 AS DOUBLE) AS day_of_week,
         CAST(month(c.created_at) AS DOUBLE) AS month,
         CAST(coalesce(p.author_prior_count, a.author_prior_count) AS DOUBLE) AS author_prior_count
  FROM cleaned c
  LEFT JOIN prior p ON c.repo = p.repo AND c.issue_id = p.issue_id
  LEFT JOIN lookback a ON c.repo = a.repo AND c.issue_id = a.issue_id
),
stats AS (
  UNPIVOT (
    SELECT count(*) AS rows,
           avg(title_length) AS title_length_m, stddev_pop(title_length) AS title_length_s,
           avg(body_length) AS body_length_m, stddev_pop(body_length) AS body_length_s,
           avg(body_word_count) AS body_word_count_m, stddev_pop(body_word_count) AS body_word_count_s,
           avg(hour_of_day) AS hour_of_day_m, stddev_pop(hour_of_day) AS hour_of_day_s,
           avg(day_of_week) AS day_of_week_m, stddev_pop(day_of_week) AS day_of_week_s,
           avg(month) AS month_m, stddev_pop(month) AS month_s,
           avg(author_prior_count) AS author_prior_count_m, stddev_pop(author_prior_count) AS author_prior_count_s
    FROM feats WHERE domain = 'train'
  ) ON COLUMNS(* EXCLUDE (rows)) INTO NAME key VALUE val
),
scaler AS (
  SELECT regexp_replace(key, '_[ms]$', '') AS feature, any_value(rows) AS rows,
         max(CASE WHEN suffix(key, '_m') THEN val END) AS mean,
         max(CASE WHEN suffix(key, '_s') THEN CASE WHEN val = 0 THEN 1.0 ELSE val END END) AS scale
  FROM stats GROUP BY 1
)
"""

FIT_SCALER_SQL = MAGNITUDE_CTE + "SELECT feature, mean, scale, rows FROM scaler"

STANDARDIZE_FEATURES_SQL = MAGNITUDE_CTE + r"""
, s AS (SELECT map_from_entries(list({'k': feature, 'v': {'m': mean, 's': scale}})) AS st FROM scaler)
SELECT repo, issue_id,
       (title_length - st['title_length'].m) / st['title_length'].s AS title_length,
       (body_length - st['body_length'].m) / st['body_length'].s AS body_length,
       (body_word_count - st['body_word_count'].m) / st['body_word_count'].s AS body_word_count,
       (hour_of_day - st['hour_of_day'].m) / st['hour_of_day'].s AS hour_of_day,
       (day_of_week - st['day_of_week'].m) / st['day_of_week'].s AS day_of_week,
       (month - st['month'].m) / st['month'].s AS month,
       (author_prior_count - st['author_prior_count'].m) / st['author_prior_count'].s AS author_prior_count
FROM feats CROSS JOIN s
"""

CLASS_WEIGHTS_SQL = SNAPSHOT_CTE + r"""
, c AS (SELECT count(*) AS n, count(*) FILTER (target = 1) AS pos, count(*) FILTER (target = 0) AS neg
        FROM cleaned WHERE domain = 'train')
SELECT 'ratio' AS mode, 0 AS target, neg AS rows, CASE WHEN neg > 0 THEN 1.0 END AS weight FROM c
UNION ALL SELECT 'ratio', 1, pos, CASE WHEN pos > 0 THEN neg / pos END FROM c
UNION ALL SELECT 'balanced', 0, neg, CASE WHEN neg > 0 THEN n / (2 * neg) END FROM c
UNION ALL SELECT 'balanced', 1, pos, CASE WHEN pos > 0 THEN n / (2 * pos) END FROM c
"""

GROUP_WEIGHTS_SQL = SNAPSHOT_CTE + r"""
, r AS (SELECT repo, count(*) AS rows FROM cleaned WHERE domain = 'train' GROUP BY repo)
SELECT repo, rows, (SELECT sum(rows) FROM r) / ((SELECT count(*) FROM r) * rows) AS weight FROM r
"""

MAJORITY_BASELINE_SQL = SNAPSHOT_CTE + r"""
, maj AS (SELECT CASE WHEN count(*) FILTER (target = 1) > count(*) FILTER (target = 0) THEN 1 ELSE 0 END AS k
        FROM cleaned WHERE domain = 'train'),
d AS (SELECT domain, count(*) AS rows, sum(target) AS positives FROM cleaned GROUP BY domain)
SELECT domain, rows, CAST(k AS INTEGER) AS majority_class, CAST(positives AS BIGINT) AS positives,
       CASE WHEN k = 1 THEN positives / rows ELSE (rows - positives) / rows END AS accuracy,
       CASE WHEN k = 1 THEN coalesce(2 * positives / nullif(2 * positives + (rows - positives), 0), 0.0)
            ELSE 0.0 END AS f1
FROM d CROSS JOIN maj
"""
