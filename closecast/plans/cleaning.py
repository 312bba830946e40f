"""Cleaning jobs over a folder of landed tables.

Each job takes the session and the folder that holds the tables
(``issue_items``, ``scrape_manifest``, ``repo_registry``) and returns a lazy
DataFrame; jobs whose purpose is to write (landing, the cleaned table) write
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import cleaning as ops
from closecast.session import configure, source_path, work_path
from closecast.sources import landing
from closecast.sources.raw import read_raw
from closecast.sources.tables import anchors_at, load, registry_at


def _items(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "issue_items")


def flatten_items(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.flatten_items(_items(spark, root)).select(
        "repo", "src_pos", "issue_id", "number", "title", "body", "state_reason", "created_at",
        "closed_at", "comments", "labels", "n_labels", "user_login", "user_type",
        "author_association", "n_assignees", "has_milestone", "is_pull_request",
    )


def drop_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    items = _items(spark, root)
    rest = [c for c in items.columns if c not in ("repo", "src_pos", "id")]
    return ops.drop_pull_requests(items).select("repo", "src_pos", "id", *rest)


def bot_authors(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.bot_authors(_items(spark, root))


def dedupe_first_copy(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.dedupe_first_copy(_items(spark, root))


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.horizon_labels(_items(spark, root))


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, labelled issue table of the snapshot under ``root`` (lazy)."""
    configure(spark)
    return ops.clean_issues(_items(spark, root), registry_at(spark, root), anchors_at(spark, root))


def write_cleaned(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Writes the cleaned table split by domain and the cleaning audit beside it."""
    configure(spark)
    registry, anchors = registry_at(spark, root), anchors_at(spark, root)
    items = _items(spark, root)
    table = ops.clean_issues(items, registry, anchors)
    paths = {"cleaned": f"{out_dir}/cleaned", "audit": f"{out_dir}/cleaning_funnel"}
    landing.write_table(table, paths["cleaned"], partition_by=["domain"])
    landing.write_report(ops.cleaning_funnel(items, registry, anchors, spark), paths["audit"])
    return paths


def clean_exports(spark: SparkSession, root: str, exports: str) -> DataFrame:
    """The cleaned issue table from raw export files in the folder ``exports``, with the registry and anchors of ``root``."""
    configure(spark)
    return ops.clean_issues(read_raw(spark, exports), registry_at(spark, root), anchors_at(spark, root))


def clean_issues(spark: SparkSession, root: str) -> DataFrame:
    """Writes the cleaned table (by domain) and its audit, then returns the written table."""
    paths = write_cleaned(spark, root, work_path(spark, "clean_issues"))
    return landing.read_table(spark, paths["cleaned"], ops.CLEANED_SCHEMA)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.cleaning_funnel(_items(spark, root), registry_at(spark, root), anchors_at(spark, root), spark)


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.cleaning_summary(cleaned(spark, root), anchors_at(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return ops.class_balance(cleaned(spark, root))


def resolution_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return ops.resolution_by_horizon(_items(spark, root), registry_at(spark, root), anchors_at(spark, root))


def route_domain(spark: SparkSession, root: str) -> DataFrame:
    return ops.route_domain(cleaned(spark, root))


def land_snapshot(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return landing.land_snapshot(
        _items(spark, root), registry_at(spark, root), anchors_at(spark, root),
        source_path(spark, "land_snapshot", root), spark,
    )


# Reference SQL (DuckDB dialect) over the same tables registered as views, used by the tests.
# ``SNAPSHOT_CTE`` states the selection and the row-wise cleaning rules once; each query adds its result.
SNAPSHOT_CTE = r"""
WITH m AS (
  SELECT timezone('UTC', since_date) AS since, timezone('UTC', scraped_at) AS scraped_at, horizon_hours,
         timezone('UTC', scraped_at) - horizon_hours * INTERVAL 1 HOUR AS cutoff
  FROM scrape_manifest
),
sel AS (
  SELECT i.*, r.domain
  FROM issue_items i JOIN repo_registry r ON i.repo = r.repo CROSS JOIN m
  WHERE i.state = 'closed' AND timezone('UTC', try_cast(i.updated_at AS TIMESTAMPTZ)) >= m.since
),
flat AS (
  SELECT repo, src_pos, id, CAST(id AS VARCHAR) AS issue_id, number,
         coalesce(title, '') AS title, coalesce(body, '') AS body, state_reason,
         timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created_at,
         timezone('UTC', try_cast(closed_at AS TIMESTAMPTZ)) AS closed_at,
         comments,
         coalesce(list_transform(labels, lambda x: x.name), []::VARCHAR[]) AS labels,
         CAST(coalesce(len(labels), 0) AS BIGINT) AS n_labels,
         "user".login AS user_login, "user"."type" AS user_type, author_association,
         CAST(coalesce(len(assignees), 0) AS BIGINT) AS n_assignees,
         (milestone IS NOT NULL AND milestone <> 'null') AS has_milestone,
         pull_request IS NOT NULL AS is_pull_request, domain
  FROM sel
),
tagged AS (
  SELECT f.*,
         CASE WHEN is_pull_request THEN 1
              WHEN NOT coalesce(created_at >= m.since, false) THEN 2
              WHEN NOT coalesce(created_at <= m.cutoff, false) THEN 3
              WHEN user_login IS NOT NULL AND (coalesce(user_type = 'Bot', false)
                   OR suffix(lower(user_login), '[bot]') OR contains(lower(user_login), 'dependabot')
                   OR contains(lower(user_login), 'github-actions') OR contains(lower(user_login), 'renovate')
                   OR contains(lower(user_login), 'pre-commit-ci')) THEN 4
              WHEN state_reason IS NULL THEN 5
              ELSE 0 END AS stage,
         (epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 AS time_to_close_hours,
         CAST(CASE WHEN state_reason = 'completed'
                   AND coalesce((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 <= m.horizon_hours, false)
              THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM flat f CROSS JOIN m
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo, id, stage = 0 ORDER BY src_pos) AS copy_rank FROM tagged
),
cleaned AS (
  SELECT repo, issue_id, number, title, body, created_at, closed_at, state_reason, comments, labels, n_labels,
         user_login, user_type, author_association, n_assignees, has_milestone, time_to_close_hours, target, domain
  FROM ranked WHERE stage = 0 AND copy_rank = 1
)
"""

CLEAN_ISSUES_SQL = SNAPSHOT_CTE + "SELECT * FROM cleaned"

CLEANING_FUNNEL_SQL = SNAPSHOT_CTE + r"""
, agg AS (
  SELECT repo, count(*) AS raw,
         count(*) FILTER (stage <> 1) AS after_drop_prs,
         count(*) FILTER (stage = 0 OR stage > 2) AS after_window,
         count(*) FILTER (stage = 0 OR stage > 3) AS after_observability,
         count(*) FILTER (stage = 0 OR stage > 4) AS after_drop_bots,
         count(*) FILTER (stage = 0) AS after_drop_null_state_reason,
         count(*) FILTER (stage = 0 AND copy_rank = 1) AS final,
         sum(target) FILTER (stage = 0 AND copy_rank = 1) AS positives
  FROM ranked GROUP BY repo
)
SELECT r.repo,
       CAST(coalesce(raw, 0) AS BIGINT) AS raw,
       CAST(coalesce(after_drop_prs, 0) AS BIGINT) AS after_drop_prs,
       CAST(coalesce(after_window, 0) AS BIGINT) AS after_window,
       CAST(coalesce(after_observability, 0) AS BIGINT) AS after_observability,
       CAST(coalesce(after_drop_bots, 0) AS BIGINT) AS after_drop_bots,
       CAST(coalesce(after_drop_null_state_reason, 0) AS BIGINT) AS after_drop_null_state_reason,
       CAST(coalesce(after_drop_null_state_reason, 0) - coalesce(final, 0) AS BIGINT) AS dedupe_dropped,
       CAST(coalesce(final, 0) AS BIGINT) AS after_dedupe,
       CAST(coalesce(final, 0) AS BIGINT) AS final,
       CASE WHEN coalesce(final, 0) > 0 THEN round(positives / final, 4) ELSE 0.0 END AS positive_rate
FROM repo_registry r LEFT JOIN agg a ON r.repo = a.repo
"""

CLEANING_SUMMARY_SQL = SNAPSHOT_CTE + r"""
SELECT domain, count(*) AS rows, CAST(sum(target) AS BIGINT) AS positives, sum(target) / count(*) AS positive_rate,
       CAST(any_value(m.horizon_hours) AS INTEGER) AS horizon_hours, any_value(m.cutoff) AS cutoff,
       list_sort(list_distinct(list(repo))) AS repos
FROM cleaned CROSS JOIN m GROUP BY domain
"""

CLASS_BALANCE_SQL = SNAPSHOT_CTE + r"""
SELECT coalesce(domain, '__all__') AS domain, coalesce(repo, '__all__') AS repo, count(*) AS rows,
       CAST(sum(target) AS BIGINT) AS positives, sum(target) / count(*) AS positive_rate
FROM cleaned GROUP BY ROLLUP (domain, repo)
"""

ROUTE_DOMAIN_SQL = SNAPSHOT_CTE + r"""
SELECT domain, repo, count(*) AS rows, CAST(sum(target) AS BIGINT) AS positives FROM cleaned GROUP BY domain, repo
"""

LAND_SNAPSHOT_SQL = SNAPSHOT_CTE + r"""
SELECT r.repo, CAST(count(s.id) AS BIGINT) AS items, CAST(count(DISTINCT s.id) AS BIGINT) AS distinct_ids,
       any_value(m.scraped_at) AS scraped_at, any_value(m.since) AS since_date
FROM repo_registry r LEFT JOIN sel s ON r.repo = s.repo CROSS JOIN m GROUP BY r.repo
"""

RESOLUTION_BY_HORIZON_SQL = r"""
WITH latest AS (
  SELECT *, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created,
         timezone('UTC', try_cast(closed_at AS TIMESTAMPTZ)) AS ended, "user".login AS login, "user"."type" AS kind
  FROM issue_items WHERE repo IN (SELECT repo FROM repo_registry)
  QUALIFY row_number() OVER (PARTITION BY repo, id ORDER BY src_pos DESC) = 1
),
kept AS (
  SELECT repo, state = 'closed' AS shut, coalesce(state_reason = 'completed', false) AS done,
         (epoch_us(timezone('UTC', scraped_at)) - epoch_us(created)) / 3600000000.0 AS age,
         (epoch_us(ended) - epoch_us(created)) / 3600000000.0 AS took
  FROM latest CROSS JOIN scrape_manifest
  WHERE pull_request IS NULL AND created >= timezone('UTC', since_date) AND NOT (state = 'closed' AND state_reason IS NULL)
    AND NOT (login IS NOT NULL AND (coalesce(kind = 'Bot', false)
             OR regexp_matches(lower(login), '\[bot\]$|dependabot|github-actions|renovate|pre-commit-ci')))
),
c AS (
  SELECT coalesce(repo, '__all__') AS repo, h AS horizon_hours, count(*) FILTER (age >= h) AS issues,
         count(*) FILTER (age >= h AND shut) AS closed, count(*) FILTER (age >= h AND shut AND done AND took <= h) AS resolved
  FROM kept CROSS JOIN (VALUES (24), (72), (168), (336), (720)) v(h) GROUP BY GROUPING SETS ((repo, h), (h))
)
SELECT *, resolved / nullif(issues, 0) AS rate, resolved / nullif(closed, 0) AS closed_only_rate FROM c
"""

OPEN_ISSUES_SQL = r"""
WITH latest AS (
  SELECT *, timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created, "user".login AS login, "user"."type" AS kind
  FROM issue_items QUALIFY row_number() OVER (PARTITION BY repo, id ORDER BY src_pos DESC) = 1
)
SELECT repo, CAST(id AS VARCHAR) AS issue_id, coalesce(title, '') AS title, created AS created_at,
       horizon_hours - (epoch_us(timezone('UTC', scraped_at)) - epoch_us(created)) / 3600000000.0 AS hours_left
FROM latest CROSS JOIN scrape_manifest
WHERE state = 'open' AND pull_request IS NULL AND created IS NOT NULL
  AND NOT (login IS NOT NULL AND (coalesce(kind = 'Bot', false)
           OR regexp_matches(lower(login), '\[bot\]$|dependabot|github-actions|renovate|pre-commit-ci')))
"""

FLATTEN_ITEMS_SQL = r"""
SELECT repo, src_pos, CAST(id AS VARCHAR) AS issue_id, number, coalesce(title, '') AS title,
       coalesce(body, '') AS body, state_reason,
       timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(closed_at AS TIMESTAMPTZ)) AS closed_at, comments,
       coalesce(list_transform(labels, lambda x: x.name), []::VARCHAR[]) AS labels,
       CAST(coalesce(len(labels), 0) AS BIGINT) AS n_labels,
       "user".login AS user_login, "user"."type" AS user_type, author_association,
       CAST(coalesce(len(assignees), 0) AS BIGINT) AS n_assignees,
       (milestone IS NOT NULL AND milestone <> 'null') AS has_milestone,
       pull_request IS NOT NULL AS is_pull_request
FROM issue_items
"""

DROP_PULL_REQUESTS_SQL = "SELECT repo, src_pos, id FROM issue_items WHERE pull_request IS NULL"

BOT_AUTHORS_SQL = r"""
WITH b AS (
  SELECT "user".login AS login, "user"."type" AS user_type,
         coalesce("user"."type" = 'Bot', false) AS by_type,
         (suffix(lower("user".login), '[bot]') OR contains(lower("user".login), 'dependabot')
          OR contains(lower("user".login), 'github-actions') OR contains(lower("user".login), 'renovate')
          OR contains(lower("user".login), 'pre-commit-ci')) AS by_name
  FROM issue_items WHERE pull_request IS NULL AND "user".login IS NOT NULL
)
SELECT login, user_type, count(*) AS rows, any_value(by_type) AS by_type, any_value(by_name) AS by_name
FROM b WHERE by_type OR by_name GROUP BY login, user_type
"""

DEDUPE_FIRST_COPY_SQL = r"""
SELECT repo, id, min(src_pos) AS src_pos, arg_min({'v': state_reason}, src_pos).v AS state_reason,
       arg_min({'v': updated_at}, src_pos).v AS updated_at, count(*) AS copies
FROM issue_items GROUP BY repo, id
"""

HORIZON_LABELS_SQL = r"""
WITH t AS (
  SELECT repo, src_pos, id, state_reason,
         timezone('UTC', try_cast(created_at AS TIMESTAMPTZ)) AS c,
         timezone('UTC', try_cast(closed_at AS TIMESTAMPTZ)) AS d
  FROM issue_items
)
SELECT repo, src_pos, id, (epoch_us(d) - epoch_us(c)) / 3600000000.0 AS time_to_close_hours,
       CAST(CASE WHEN state_reason = 'completed' AND coalesce((epoch_us(d) - epoch_us(c)) / 3600000000.0 <= 168, false)
            THEN 1 ELSE 0 END AS INTEGER) AS target
FROM t WHERE state_reason IS NOT NULL AND c IS NOT NULL
"""
