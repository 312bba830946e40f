"""Cleaning jobs against their reference SQL and the edge cases of the cleaning rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closecast.functions import rules
from closecast.operators import cleaning as ops
from closecast.plans import cleaning, streams
from closecast.sources.tables import anchors_at, load, read_registry
from tests.conftest import assert_same, duck

CASES = [
    ("flatten_items", cleaning.FLATTEN_ITEMS_SQL),
    ("drop_pull_requests", cleaning.DROP_PULL_REQUESTS_SQL),
    ("bot_authors", cleaning.BOT_AUTHORS_SQL),
    ("dedupe_first_copy", cleaning.DEDUPE_FIRST_COPY_SQL),
    ("horizon_labels", cleaning.HORIZON_LABELS_SQL),
    ("clean_issues", cleaning.CLEAN_ISSUES_SQL),
    ("cleaning_funnel", cleaning.CLEANING_FUNNEL_SQL),
    ("cleaning_summary", cleaning.CLEANING_SUMMARY_SQL),
    ("class_balance", cleaning.CLASS_BALANCE_SQL),
    ("route_domain", cleaning.ROUTE_DOMAIN_SQL),
    ("land_snapshot", cleaning.LAND_SNAPSHOT_SQL),
    ("resolution_by_horizon", cleaning.RESOLUTION_BY_HORIZON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(cleaning, name)(spark, sf001)
    columns = ["repo", "src_pos", "id"] if name == "drop_pull_requests" else None
    assert_same(df, duck(sf001), sql, columns)


def test_funnel_never_increases(spark, sf001):
    stages = ["raw", "after_drop_prs", "after_window", "after_observability", "after_drop_bots",
              "after_drop_null_state_reason", "final"]
    for row in cleaning.cleaning_funnel(spark, sf001).collect():
        counts = [row[s] for s in stages]
        assert counts == sorted(counts, reverse=True)
        assert row["dedupe_dropped"] == row["after_drop_null_state_reason"] - row["final"]


def test_bot_rule_edge_cases(spark):
    # made-up logins for the test
    rows = [("Helper[BOT]", "User"), ("renovate-fan", "User"), ("robot", "User"), (None, "Bot"), ("x", "Bot"),
            ("x", "bot")]
    df = spark.createDataFrame(rows, "login string, type string")
    got = [r[0] for r in df.select(rules.is_bot(F.col("login"), F.col("type"))).collect()]
    assert got == [True, True, False, False, True, False]


def test_horizon_label_edges(spark):
    rows = [
        ("completed", "2024-01-01T00:00:00Z", "2024-01-08T00:00:00Z", 1),
        ("completed", "2024-01-01T00:00:00Z", "2024-01-08T00:00:01Z", 0),
        ("completed", "2024-01-01T01:00:00Z", "2024-01-01T00:00:00Z", 1),
        ("completed", "2024-01-01T00:00:00Z", None, 0),
        ("not_planned", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", 0),
        ("completed", "2024-01-01T05:00:00+05:00", "2024-01-08 00:00:00Z", 1),
    ]
    df = spark.createDataFrame(rows, "reason string, a string, b string, want int")
    hours = rules.hours_between(rules.parse_instant(F.col("a")), rules.parse_instant(F.col("b")))
    out = df.select(rules.horizon_target(F.col("reason"), hours, 168).alias("got"), "want").collect()
    assert [r["got"] for r in out] == [r["want"] for r in out]


def test_unregistered_repo_fails_cleaning(spark, sf001):
    items, tracked = load(spark, sf001, "issue_items"), load(spark, sf001, "repo_registry")
    registry = read_registry(tracked.where("repo != 'orchid/ui-kit'"))
    with pytest.raises(Exception, match="missing from repo_registry: orchid/ui-kit"):
        ops.clean_issues(items, registry, anchors_at(spark, sf001)).select("issue_id").collect()


@pytest.fixture
def other_snapshot(spark, sf0001, tmp_path):
    """A function that copies the snapshot with other landed items: one Parquet file for each given table."""

    def copy(*tables) -> str:
        for name in ("scrape_manifest", "repo_registry"):
            load(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
        for table in tables:
            table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/issue_items.parquet")
        return str(tmp_path)

    return copy


@pytest.mark.parametrize("job", [cleaning.clean_issues, cleaning.route_domain, streams.stream_clean_issues], ids=lambda f: f.__name__)
def test_unregistered_repo_in_a_file_of_its_own_fails(spark, sf0001, other_snapshot, job):
    items = load(spark, sf0001, "issue_items")
    stray = items.limit(3).withColumns({"repo": F.lit("made/up"), "state": F.lit("open")})
    root = other_snapshot(items, stray)
    with pytest.raises(Exception, match="missing from repo_registry: made/up"):
        job(spark, root).collect()


def test_nothing_selected(spark, sf0001, other_snapshot):
    root = other_snapshot(load(spark, sf0001, "issue_items").where("state = 'open'"))
    landed = cleaning.land_snapshot(spark, root).collect()
    assert len(landed) == load(spark, sf0001, "repo_registry").count()
    assert all((r["items"], r["distinct_ids"]) == (0, 0) for r in landed)
    assert cleaning.clean_issues(spark, root).collect() == []
    assert streams.stream_clean_issues(spark, root).collect() == []
