"""Point-in-time author history: how many training issues an author wrote before.

Training rows count the same author's strictly earlier training rows (ties on
the creation time broken by key). Held-out and test rows take an as-of lookup
into the training history: training rows at or before their creation time,
and never each other. Both are running counts per author computed with the
range-partitioned scan, so a prolific author does not pin one task. A null
author has no history and counts for no one.

The functions carry every input column through the scan, so callers can pass
rows with their (narrow, numeric) features and avoid a join back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.operators.scan import segmented_scan

KEY = ["repo", "issue_id"]
ORDER = ["created_at", "repo", "issue_id"]
COUNT = "author_prior_count"


def _scan_authors(rows: DataFrame, order: list[str], out: str, **scan) -> DataFrame:
    """The running count per author; rows without an author pass through the same scan and get 0."""
    counted = segmented_scan(rows, ["user_login"], order, op="sum", out=out, **scan)
    return counted.withColumn(out, F.when(F.col("user_login").isNull(), F.lit(0).cast("long")).otherwise(F.col(out)))


def with_prior_count(train: DataFrame, out: str = COUNT) -> DataFrame:
    """Adds the number of the author's training rows strictly before each row."""
    return _scan_authors(train, ORDER, out, inclusive=False)


def author_prior_count(train: DataFrame) -> DataFrame:
    """(repo, issue_id, user_login, author_prior_count) for training rows."""
    rows = train.select("repo", "issue_id", "user_login", "created_at")
    return with_prior_count(rows).select("repo", "issue_id", "user_login", COUNT)


def author_history(train: DataFrame, partition: str | None = None) -> DataFrame:
    """One row per training row with an author: running count including the row itself."""
    rows = train.select("user_login", "created_at", "repo", "issue_id").where(F.col("user_login").isNotNull())
    return segmented_scan(rows, ["user_login"], ORDER, op="sum", inclusive=True, out="author_count_through",
                          partition=partition)


def scan_partition_profile(train: DataFrame) -> DataFrame:
    """The ranges in which the author history is computed: first row, rows, authors, and rows of the most prolific author."""
    rows = author_history(train, partition="partition")
    first = F.min(F.struct("user_login", "created_at", "repo", "issue_id")).alias("first")
    authors = rows.groupBy("partition", "user_login").agg(F.count(F.lit(1)).alias("rows"), first).checkpoint()
    hot = authors.groupBy("user_login").agg(F.sum("rows").alias("n")).orderBy(F.desc("n"), "user_login").limit(1).collect()
    login = F.lit(hot[0]["user_login"] if hot else None).cast("string")
    return authors.groupBy("partition").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("authors"),
        F.sum(F.when(F.col("user_login") == login, F.col("rows")).otherwise(0)).alias("hot_rows"),
    ).select(
        "partition", F.col("first.user_login").alias("first_login"), F.col("first.created_at").alias("first_created_at"),
        F.col("first.repo").alias("first_repo"), F.col("first.issue_id").alias("first_issue_id"), "rows", "authors",
        login.alias("hot_login"), "hot_rows",
    )


def with_asof_count(history: DataFrame, probes: DataFrame, out: str = COUNT) -> DataFrame:
    """Adds to each probe row the author's training rows created at or before it.

    ``history`` needs (user_login, created_at) of training rows; ``probes``
    needs repo, issue_id, user_login, created_at and may carry more columns.
    History rows sort before probe rows at the same instant, so they count;
    probes count for no one.
    """
    extra = [c for c in probes.columns if c not in ("user_login", "created_at")]
    types = dict(probes.dtypes)
    hist = history.where(F.col("user_login").isNotNull()).select(
        "user_login", "created_at",
        *[F.lit(None).cast(types[c]).alias(c) for c in extra],
        F.lit(0).alias("_side"), F.lit(1).cast("long").alias("_counts"),
    )
    asking = probes.select(
        "user_login", "created_at", *extra, F.lit(1).alias("_side"), F.lit(0).cast("long").alias("_counts"),
    )
    scanned = _scan_authors(
        hist.unionByName(asking), ["created_at", "_side", "repo", "issue_id"], out, value="_counts", inclusive=True
    )
    return scanned.where(F.col("_side") == 1).drop("_side", "_counts")


def with_history_counts(train: DataFrame, probes: DataFrame, out: str = COUNT) -> DataFrame:
    """Training rows with their prior count and probe rows with their as-of count, from one scan.

    Rows are ordered per author by (created_at, side, repo, issue_id), where
    training rows are side 0 and count 1 and probes are side 1 and count 0. The
    exclusive running sum is then, for a training row, the author's strictly
    earlier training rows and, for a probe, the training rows created at or
    before it; probes never count. One range-partitioned scan replaces the two
    of ``with_prior_count`` and ``with_asof_count``. ``probes`` must have the
    columns of ``train``.
    """
    cols = train.columns
    both = train.select(*cols, F.lit(0).alias("_side"), F.lit(1).cast("long").alias("_counts")).unionByName(
        probes.select(*cols, F.lit(1).alias("_side"), F.lit(0).cast("long").alias("_counts"))
    )
    order = ["created_at", "_side", "repo", "issue_id"]
    return _scan_authors(both, order, out, value="_counts", inclusive=False).drop("_side", "_counts")


def asof_author_count(history: DataFrame, probes: DataFrame) -> DataFrame:
    rows = probes.select("repo", "issue_id", "user_login", "created_at")
    return with_asof_count(history, rows).select("repo", "issue_id", "user_login", COUNT)


def feature_profile(values: DataFrame, by: str = "domain", col: str = COUNT) -> DataFrame:
    """Minimum, mean, maximum and share of zeros of the history feature per group."""
    v = F.col(col)
    return values.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(v).cast("long").alias("min_count"),
        F.avg(v).cast("double").alias("mean_count"),
        F.max(v).cast("long").alias("max_count"),
        (F.count_if(v == 0) / F.count(F.lit(1))).cast("double").alias("zero_share"),
    )
