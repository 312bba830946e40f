"""Sinks: landing raw snapshots, writing tables and JSON reports.

Writes never repartition by a skewed column: a repo may hold a large share of
all rows, so ``partitionBy('repo')`` lets every task write its own files per
repo instead of funnelling one repo through one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closecast.operators.cleaning import select_snapshot
from closecast.session import saved
from closecast.sources.tables import Anchors, Registry, registry_frame, ts_literal


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Parquet sink that replaces any earlier table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table; ``schema`` lets one without rows, which has no files, be read too."""
    return spark.read.schema(schema).parquet(path)


def write_report(df: DataFrame, path: str) -> str:
    """Writes a small report DataFrame as JSON documents (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def landing_counts(selected: DataFrame, registry: Registry, anchors: Anchors, spark: SparkSession) -> DataFrame:
    """Per registry repo: landed items (copies counted) and distinct ids."""
    agg = selected.groupBy("repo").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("id").alias("distinct_ids")
    )
    repos = registry_frame(spark, registry).select("repo")
    return repos.join(agg, "repo", "left").select(
        "repo",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        ts_literal(anchors.scraped_at).alias("scraped_at"),
        ts_literal(anchors.since).alias("since_date"),
    )


def land_snapshot(
    raw: DataFrame, registry: Registry, anchors: Anchors, out_dir: str, spark: SparkSession | None = None
) -> DataFrame:
    """Selects the snapshot, lands its items unchanged per repo and records the counts.

    Writes ``out_dir/items`` (partitioned by repo, overwriting an earlier landing)
    and ``out_dir/manifest`` (scrape time, window start, per-repo counts), and
    returns the per-repo counts read back from the landed files.
    """
    spark = spark or raw.sparkSession
    selected = select_snapshot(raw, registry, anchors)
    items_path = f"{out_dir}/items"
    write_table(selected, items_path, partition_by=["repo"])
    landed = read_table(spark, items_path, selected.schema)
    counts = saved(landing_counts(landed, registry, anchors, spark), "landing-counts")
    per_repo = {r["repo"]: int(r["items"]) for r in counts.select("repo", "items").collect()}
    manifest = spark.createDataFrame(
        [(json.dumps(per_repo, sort_keys=True),)], "per_repo_counts_json string"
    ).select(
        ts_literal(anchors.scraped_at).alias("scraped_at"),
        ts_literal(anchors.since).alias("since_date"),
        F.from_json("per_repo_counts_json", "map<string,bigint>").alias("per_repo_counts"),
    )
    write_report(manifest, f"{out_dir}/manifest")
    return counts
