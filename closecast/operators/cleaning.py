"""Cleaning and labelling of landed work items.

The raw export mixes issues and pull requests, holds repeated copies of an
item, and carries times as ISO text in several shapes. Cleaning turns it into
one labelled row per issue. The order of the stages matters and follows the
audit funnel: snapshot selection, drop pull requests, creation window,
observability cutoff, drop bots, drop unlabelable rows, then keep the first
copy of each issue per repo.

Every stage is a row-wise expression except the copy selection, which is one
shuffle on (repo, id); ``row_number() == 1`` lets Spark keep only the first
copy per key on the map side before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions import rules
from closecast.sources.tables import Anchors, Registry, ts_literal

# Stage codes: the first cleaning rule a row fails (0 = kept by every row rule).
KEPT = 0
STAGE_PULL_REQUEST = 1
STAGE_WINDOW = 2
STAGE_OBSERVABILITY = 3
STAGE_BOT = 4
STAGE_NULL_REASON = 5

# Hours within which resolution is reported when a horizon is to be chosen: 1, 3, 7, 14 and 30 days.
HORIZONS = (24, 72, 168, 336, 720)

CLEANED_SCHEMA = (
    "repo string, issue_id string, number long, title string, body string, created_at timestamp, closed_at timestamp, "
    "state_reason string, comments long, labels array<string>, n_labels long, user_login string, user_type string, "
    "author_association string, n_assignees long, has_milestone boolean, time_to_close_hours double, target int, domain string"
)
CLEANED_COLUMNS = [field.split()[0] for field in CLEANED_SCHEMA.split(", ")]


def select_snapshot(raw: DataFrame, registry: Registry, anchors: Anchors) -> DataFrame:
    """The snapshot's items: tracked repos, state exactly 'closed', updated at or after the window start.

    Only closed items are selected, so items that stay open never become
    negatives; the label is biased towards items that did close eventually.
    Repo and state tests are literal predicates and reach the Parquet scan.
    """
    updated = rules.parse_instant(F.col("updated_at"))
    return raw.where(
        F.col("repo").isin(registry.repos())
        & (F.col("state") == F.lit("closed"))
        & F.coalesce(updated >= ts_literal(anchors.since), F.lit(False))
    )


def flatten_items(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat typed issue fields with the defaults cleaning expects.

    Keeps every row (copies included) and carries ``id``, ``state`` and
    ``updated_at`` for later stages; each raw column named in ``carry`` is
    kept as it landed under ``raw_<name>``.
    """
    labels = F.col("labels")
    assignees = F.col("assignees")
    milestone = F.col("milestone")
    return raw.select(
        "repo",
        "src_pos",
        "id",
        F.col("id").cast("string").alias("issue_id"),
        "number",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        "state",
        "state_reason",
        "updated_at",
        rules.parse_instant(F.col("created_at")).alias("created_at"),
        rules.parse_instant(F.col("closed_at")).alias("closed_at"),
        "comments",
        F.coalesce(F.transform(labels, lambda x: x["name"]), F.array().cast("array<string>")).alias("labels"),
        F.coalesce(F.array_size(labels), F.lit(0)).cast("long").alias("n_labels"),
        F.col("user.login").alias("user_login"),
        F.col("user.type").alias("user_type"),
        "author_association",
        F.coalesce(F.array_size(assignees), F.lit(0)).cast("long").alias("n_assignees"),
        (milestone.isNotNull() & (milestone != F.lit("null"))).alias("has_milestone"),
        F.col("pull_request").isNotNull().alias("is_pull_request"),
        *[F.col(c).alias(f"raw_{c}") for c in carry],
    )


def drop_pull_requests(raw: DataFrame) -> DataFrame:
    """Issues only: any present pull_request key, even 'null' or '{}', marks a pull request."""
    return raw.where(F.col("pull_request").isNull())


def bot_rows(raw: DataFrame) -> DataFrame:
    """Issue rows written by automated authors, with which part of the rule matched."""
    login = F.col("user.login")
    utype = F.col("user.type")
    return (
        drop_pull_requests(raw)
        .where(rules.is_bot(login, utype))
        .select(
            login.alias("login"),
            utype.alias("user_type"),
            rules.user_is_bot_type(utype).alias("by_type"),
            rules.login_is_bot_name(login).alias("by_name"),
        )
    )


def bot_authors(raw: DataFrame) -> DataFrame:
    """One row per (login, user_type) of bot rows with the number of rows each wrote."""
    return bot_rows(raw).groupBy("login", "user_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("by_type").alias("by_type"),
        F.first("by_name").alias("by_name"),
    )


def dedupe_first_copy(raw: DataFrame) -> DataFrame:
    """Per (repo, id): the copy with the smallest export position and the number of copies.

    Aggregates by key with a min over (src_pos, fields) structs, so partial
    aggregation collapses repeats before the shuffle.
    """
    first = F.min(F.struct("src_pos", "state_reason", "updated_at"))
    return (
        raw.groupBy("repo", "id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "repo", "id",
            F.col("_first.src_pos").alias("src_pos"),
            F.col("_first.state_reason").alias("state_reason"),
            F.col("_first.updated_at").alias("updated_at"),
            "copies",
        )
    )


def latest_copies(copies: DataFrame) -> DataFrame:
    """Per (repo, id): the copy with the largest export position. An aggregation, so repeats collapse before the shuffle."""
    fields = [c for c in copies.columns if c not in ("repo", "id")]
    return copies.groupBy("repo", "id").agg(F.max_by(F.struct(*fields), "src_pos").alias("latest")).select("repo", "id", "latest.*")


def resolution_by_horizon(raw: DataFrame, registry: Registry, anchors: Anchors, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Share of issues, open ones included, that were completed within each horizon, per repo and over all.

    An issue counts for a horizon that had passed when the export was taken. The share among closed issues alone shows how
    much a label from closed issues overstates it.
    """
    narrow = flatten_items(raw.where(F.col("repo").isin(registry.repos()))).select(
        "repo", "id", "src_pos", "state", "state_reason", "created_at", "closed_at", "user_login", "user_type", "is_pull_request"
    )
    closed = F.col("state") == "closed"
    kept = latest_copies(narrow).where(
        ~F.col("is_pull_request") & (F.col("created_at") >= ts_literal(anchors.since))
        & ~rules.is_bot(F.col("user_login"), F.col("user_type")) & ~(closed & F.col("state_reason").isNull())
    )
    age = rules.hours_between(F.col("created_at"), ts_literal(anchors.scraped_at))
    within = rules.hours_between(F.col("created_at"), F.col("closed_at"))
    sets = []
    for hours in horizons:
        seen = age >= hours
        done = seen & closed & (F.col("state_reason") == rules.COMPLETED) & (within <= hours)
        counts = {"issues": seen, "closed": seen & closed, "resolved": done}
        sets.append(F.struct(F.lit(hours).alias("horizon_hours"), *[F.count_if(c).alias(name) for name, c in counts.items()]))
    by_repo = kept.rollup("repo").agg(F.grouping("repo").alias("all"), F.array(*sets).alias("sets"))
    rows = by_repo.select(F.when(F.col("all") == 1, "__all__").otherwise(F.col("repo")).alias("repo"), F.inline("sets"))
    return rows.select(
        "*", F.try_divide("resolved", "issues").alias("rate"), F.try_divide("resolved", "closed").alias("closed_only_rate")
    )


def with_horizon_label(flat: DataFrame, hours: int = rules.DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Adds fractional hours to close and the horizon label."""
    ttc = rules.hours_between(F.col("created_at"), F.col("closed_at"))
    return flat.withColumn("time_to_close_hours", ttc).withColumn(
        "target", rules.horizon_target(F.col("state_reason"), F.col("time_to_close_hours"), hours)
    )


def horizon_labels(raw: DataFrame, hours: int = rules.DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Label every item that has a reason and a creation time (copies kept)."""
    flat = flatten_items(raw).where(F.col("state_reason").isNotNull() & F.col("created_at").isNotNull())
    return with_horizon_label(flat, hours).select("repo", "src_pos", "id", "time_to_close_hours", "target")


def stage_of(anchors: Anchors) -> Column:
    """The first row-wise cleaning rule a flattened row fails, in cleaning order."""
    created = F.col("created_at")
    in_window = F.coalesce(created >= ts_literal(anchors.since), F.lit(False))
    observable = F.coalesce(created <= ts_literal(anchors.cutoff), F.lit(False))
    return (
        F.when(F.col("is_pull_request"), STAGE_PULL_REQUEST)
        .when(~in_window, STAGE_WINDOW)
        .when(~observable, STAGE_OBSERVABILITY)
        .when(rules.is_bot(F.col("user_login"), F.col("user_type")), STAGE_BOT)
        .when(F.col("state_reason").isNull(), STAGE_NULL_REASON)
        .otherwise(KEPT)
    )


def keep_row(anchors: Anchors) -> Column:
    """The row-wise rules of cleaning as one predicate (same outcome as ``stage_of == KEPT``)."""
    return stage_of(anchors) == F.lit(KEPT)


def require_registered(raw: DataFrame, registry: Registry) -> None:
    """Fails if a row's repo is missing from the registry; rows without a repo pass.

    This is a job of its own over the repo column: a test inside the cleaning query would not see the files that
    its pushed-down filters skip.
    """
    missing = raw.select("repo").where(~F.col("repo").isin(registry.repos())).distinct().limit(10).collect()
    if missing:
        raise ValueError(f"repo missing from repo_registry: {', '.join(sorted(row['repo'] for row in missing))}")


def kept_copies(raw: DataFrame, registry: Registry, anchors: Anchors, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flattened snapshot rows that pass every row-wise cleaning rule, copies included."""
    return flatten_items(select_snapshot(raw, registry, anchors), carry).where(keep_row(anchors))


def first_copy_rank() -> Column:
    return F.row_number().over(Window.partitionBy("repo", "id").orderBy("src_pos"))


def domain_of(registry: Registry, repo: Column) -> Column:
    """The registry domain of ``repo``; a repo missing from the registry fails the job."""
    pairs = []
    for name in registry.repos():
        pairs += [F.lit(name), F.lit(registry.domain[name])]
    lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    domain = F.element_at(lookup, repo) if pairs else F.lit(None).cast("string")
    return F.when(domain.isNull(), F.raise_error(F.concat(F.lit("repo missing from repo_registry: "), repo))).otherwise(domain)


def labelled_first_copies(kept: DataFrame, registry: Registry, horizon_hours: int) -> DataFrame:
    """The first copy of each issue among kept copies, with its label and domain; callers drop what they do not need first."""
    first = kept.withColumn("_rank", first_copy_rank()).where(F.col("_rank") == 1).drop("_rank")
    return with_horizon_label(first, horizon_hours).withColumn("domain", domain_of(registry, F.col("repo")))


def clean_issues(
    raw: DataFrame, registry: Registry, anchors: Anchors, horizon_hours: int | None = None
) -> DataFrame:
    """One labelled row per issue of the snapshot, with its domain; a repo missing from the registry fails the job."""
    hours = anchors.horizon_hours if horizon_hours is None else horizon_hours
    require_registered(raw, registry)
    return labelled_first_copies(kept_copies(raw, registry, anchors), registry, hours).select(*CLEANED_COLUMNS)


def cleaning_funnel(raw: DataFrame, registry: Registry, anchors: Anchors, spark=None) -> DataFrame:
    """Rows kept by each cleaning stage, per registry repo, with the final positive rate.

    Each row is tagged with the first stage it fails; one grouped count then
    gives every stage. The final stage (first copy per issue) is a second
    aggregation by (repo, id) over kept rows that takes the label of the
    smallest export position. Both are aggregations with map-side partial
    results, so a group of copies holding a large share of the rows still
    reaches the shuffle as one row per map task. Repos that landed nothing get
    zeros.
    """
    flat = flatten_items(select_snapshot(raw, registry, anchors))
    tagged = flat.select("repo", "id", "src_pos", "state_reason", "created_at", "closed_at",
                         stage_of(anchors).alias("stage"))
    s = F.col("stage")
    stages = tagged.groupBy("repo").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if((s == KEPT) | (s > STAGE_PULL_REQUEST)).alias("after_drop_prs"),
        F.count_if((s == KEPT) | (s > STAGE_WINDOW)).alias("after_window"),
        F.count_if((s == KEPT) | (s > STAGE_OBSERVABILITY)).alias("after_observability"),
        F.count_if((s == KEPT) | (s > STAGE_BOT)).alias("after_drop_bots"),
        F.count_if(s == KEPT).alias("after_drop_null_state_reason"),
    )
    hours = rules.hours_between(F.col("created_at"), F.col("closed_at"))
    target = rules.horizon_target(F.col("state_reason"), hours, anchors.horizon_hours).cast("long")
    firsts = (
        tagged.where(s == KEPT)
        .select("repo", "id", F.struct("src_pos", target.alias("target")).alias("_copy"))
        .groupBy("repo", "id")
        .agg(F.min("_copy").alias("_first"))
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("final"), F.sum("_first.target").alias("_positives"))
    )
    agg = stages.join(firsts, "repo", "left")
    session = spark or raw.sparkSession
    repos = session.createDataFrame([(r,) for r in registry.repos()], "repo string")
    counts = ["raw", "after_drop_prs", "after_window", "after_observability", "after_drop_bots",
              "after_drop_null_state_reason", "final"]
    joined = repos.join(agg, "repo", "left")
    out = joined.select(
        "repo", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], "_positives"
    )
    return out.select(
        "repo", "raw", "after_drop_prs", "after_window", "after_observability", "after_drop_bots",
        "after_drop_null_state_reason",
        (F.col("after_drop_null_state_reason") - F.col("final")).alias("dedupe_dropped"),
        F.col("final").alias("after_dedupe"),
        "final",
        F.when(F.col("final") > 0, rules.round_half_away(F.col("_positives") / F.col("final"), 4))
        .otherwise(F.lit(0.0)).cast("double").alias("positive_rate"),
    )


def cleaning_summary(cleaned: DataFrame, anchors: Anchors) -> DataFrame:
    """Rows and positive rate per domain, with the horizon and cutoff used."""
    return cleaned.groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("positives"),
        (F.sum("target") / F.count(F.lit(1))).cast("double").alias("positive_rate"),
        F.lit(anchors.horizon_hours).cast("int").alias("horizon_hours"),
        ts_literal(anchors.cutoff).alias("cutoff"),
        F.array_sort(F.collect_set("repo")).alias("repos"),
    )


def class_balance(cleaned: DataFrame) -> DataFrame:
    """Rows, positives and rate per (domain, repo), per domain and overall ('__all__')."""
    rolled = cleaned.rollup("domain", "repo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("target").cast("long").alias("positives"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        F.when(F.col("_gid") == 3, "__all__").otherwise(F.col("domain")).alias("domain"),
        F.when(F.col("_gid") >= 1, "__all__").otherwise(F.col("repo")).alias("repo"),
        "rows",
        "positives",
        (F.col("positives") / F.col("rows")).cast("double").alias("positive_rate"),
    )


def route_domain(cleaned: DataFrame) -> DataFrame:
    """Rows and positives per (domain, repo) of the cleaned table."""
    return cleaned.groupBy("domain", "repo").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives")
    )
