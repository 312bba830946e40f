"""Request validation jobs over ``prediction_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import requests as ops
from closecast.session import configure, work_path
from closecast.sources import landing
from closecast.sources.raw import read_posts
from closecast.sources.tables import load


def validated(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.validate_requests(load(spark, root, "prediction_requests"))


def write_validated(df: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes valid and invalid rows in one pass, partitioned by ``is_valid``.

    The ``is_valid=true`` partition is the scoring input, ``is_valid=false`` the
    quarantine with its errors; readers of the table filter on ``is_valid`` and
    read only their partition.
    """
    paths = {"table": f"{out_dir}/validated"}
    paths["valid"] = f"{paths['table']}/is_valid=true"
    paths["quarantine"] = f"{paths['table']}/is_valid=false"
    landing.write_table(df, paths["table"], partition_by=["is_valid"])
    return paths


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the scoring input and the quarantine table, then returns both as one result."""
    checked = validated(spark, root)
    paths = write_validated(checked, work_path(spark, "validate_requests"))
    return landing.read_table(spark, paths["table"], checked.schema).select(*ops.VALIDATED_COLUMNS)


def accept_posts(posts: DataFrame) -> DataFrame:
    """The requests of accepted posts; writes the rejected posts with their reasons to a quarantine table."""
    spark = configure(posts.sparkSession)
    accepted, rejected = read_posts(posts)
    landing.write_table(rejected, f"{work_path(spark, 'posts')}/quarantine")
    return accepted


def batch_envelope(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_envelope(validated(spark, root))


def serving_features_skew(spark: SparkSession, root: str) -> DataFrame:
    return ops.serving_feature_skew(validated(spark, root))


# Reference SQL (DuckDB dialect) over the same tables registered as views, used by the tests.
ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

VALIDATED_CTE = rf"""
WITH p AS (
  SELECT request_id, batch_id, pos, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS obj
  FROM prediction_requests
),
f AS (
  SELECT *,
         CASE WHEN obj THEN json_type(payload, '$.title') END AS t_title,
         CASE WHEN obj THEN json_type(payload, '$.body') END AS t_body,
         CASE WHEN obj THEN json_type(payload, '$.repo') END AS t_repo,
         CASE WHEN obj THEN json_type(payload, '$.author_association') END AS t_aa,
         CASE WHEN obj THEN json_type(payload, '$.user_login') END AS t_login,
         CASE WHEN obj THEN json_type(payload, '$.created_at') END AS t_created,
         CASE WHEN obj THEN payload ->> '$.title' END AS s_title,
         CASE WHEN obj THEN payload ->> '$.body' END AS s_body,
         CASE WHEN obj THEN payload ->> '$.repo' END AS s_repo,
         CASE WHEN obj THEN payload ->> '$.author_association' END AS s_aa,
         CASE WHEN obj THEN payload ->> '$.user_login' END AS s_login,
         CASE WHEN obj THEN payload ->> '$.created_at' END AS s_created
  FROM p
),
t AS (
  SELECT *,
         CASE WHEN regexp_matches(s_created, '(Z|[+-]\d{{2}}:\d{{2}})$')
              THEN timezone('UTC', try_cast(s_created AS TIMESTAMPTZ))
              ELSE try_cast(s_created AS TIMESTAMP) END AS created_ts
  FROM f
),
e AS (
  SELECT *,
         CASE WHEN NOT obj THEN ['payload: not a JSON object']
         ELSE list_filter([
           CASE WHEN t_title IS NULL THEN 'title: missing' END,
           CASE WHEN t_title <> 'VARCHAR' THEN 'title: not a string' END,
           CASE WHEN t_body <> 'VARCHAR' THEN 'body: not a string' END,
           CASE WHEN t_repo IS NULL THEN 'repo: missing' END,
           CASE WHEN t_repo <> 'VARCHAR' THEN 'repo: not a string' END,
           CASE WHEN t_aa IS NULL THEN 'author_association: missing' END,
           CASE WHEN t_aa <> 'VARCHAR' THEN 'author_association: not a string' END,
           CASE WHEN t_login IS NULL THEN 'user_login: missing' END,
           CASE WHEN t_login <> 'VARCHAR' THEN 'user_login: not a string' END,
           CASE WHEN t_created IS NULL THEN 'created_at: missing' END,
           CASE WHEN t_created <> 'VARCHAR' THEN 'created_at: not a string' END,
           CASE WHEN t_created = 'VARCHAR' AND (NOT regexp_matches(s_created, '{ISO_RE}') OR created_ts IS NULL)
                THEN 'created_at: not an ISO 8601 date-time' END
         ], lambda x: x IS NOT NULL) END AS errors
  FROM t
),
validated AS (
  SELECT request_id, batch_id, pos, len(errors) = 0 AS is_valid,
         CASE WHEN len(errors) = 0 THEN s_title END AS title,
         CASE WHEN len(errors) = 0 THEN coalesce(s_body, '') END AS body,
         CASE WHEN len(errors) = 0 THEN s_repo END AS repo,
         CASE WHEN len(errors) = 0 THEN s_aa END AS author_association,
         CASE WHEN len(errors) = 0 THEN s_login END AS user_login,
         CASE WHEN len(errors) = 0 THEN created_ts END AS created_at,
         CASE WHEN len(errors) = 0 THEN s_created END AS created_at_text,
         errors
  FROM e
)
"""

VALIDATE_REQUESTS_SQL = VALIDATED_CTE + r"""
SELECT request_id, is_valid, title, body, repo, author_association, user_login, created_at, errors FROM validated
"""

BATCH_ENVELOPE_SQL = VALIDATED_CTE + r"""
SELECT batch_id, count(*) AS total, count(*) FILTER (NOT is_valid) AS invalid,
       count(*) FILTER (NOT is_valid) = 0 AND count(*) >= 1 AS accepted,
       list(request_id ORDER BY pos, request_id) AS request_ids
FROM validated WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

SERVING_FEATURES_SKEW_SQL = VALIDATED_CTE + r"""
, s AS (
  SELECT request_id,
         CAST(regexp_matches(body, 'Traceback|\.py:\p{Nd}+') AS INTEGER) AS trace_train,
         CAST(regexp_matches(body, 'Traceback|Error:|Exception:|File "') AS INTEGER) AS trace_serve,
         CAST(hour(created_at) AS INTEGER) AS hour_utc,
         CAST(substr(created_at_text, 12, 2) AS INTEGER) AS hour_local,
         CAST(isodow(created_at) - 1 AS INTEGER) AS dow_utc,
         CAST(isodow(CAST(substr(created_at_text, 1, 10) AS DATE)) - 1 AS INTEGER) AS dow_local
  FROM validated WHERE is_valid
)
SELECT *, trace_train <> trace_serve OR hour_utc <> hour_local OR dow_utc <> dow_local AS differs FROM s
"""
