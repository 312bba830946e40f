"""Scans of the landed tables and of the small fixed tables that steer the jobs.

``issue_items``, ``prediction_requests``, ``model_scores`` and
``training_curves`` grow with the data and are only ever scanned lazily, so
Parquet column pruning and filter pushdown reach the files. ``scrape_manifest``
is one row and ``repo_registry`` one row per tracked repo; both are read into
bounded driver-side values (their size is checked) so that their values become
literals Catalyst can fold and push down.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on registry rows that may be brought to the driver and broadcast.
MAX_REGISTRY_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table under ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Anchors:
    """Time anchors of one snapshot: window start, scrape time and horizon."""

    since: datetime
    scraped_at: datetime
    horizon_hours: int

    @property
    def cutoff(self) -> datetime:
        """Latest creation time whose horizon has fully elapsed by the scrape."""
        return self.scraped_at - timedelta(hours=self.horizon_hours)


def _as_utc(value: datetime) -> datetime:
    if value.tzinfo is None:
        return value
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def read_anchors(manifest: DataFrame) -> Anchors:
    """Read the single manifest row; more or fewer rows is an error."""
    rows = (
        manifest.select(
            F.col("since_date").cast("timestamp").alias("since"),
            F.col("scraped_at").cast("timestamp").alias("scraped_at"),
            F.col("horizon_hours").cast("int").alias("horizon_hours"),
        )
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"the scrape manifest must hold exactly one row, found {len(rows)}")
    r = rows[0]
    return Anchors(_as_utc(r["since"]), _as_utc(r["scraped_at"]), int(r["horizon_hours"]))


def anchors_at(spark: SparkSession, root: str) -> Anchors:
    return read_anchors(load(spark, root, "scrape_manifest"))


def ts_literal(value: datetime):
    """A UTC timestamp literal (the session runs in UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


@dataclass(frozen=True)
class Registry:
    """Tracked repos: domain, per-repo F1 bar and weak-slice flag."""

    domain: dict[str, str]
    f1_bar: dict[str, float | None]
    weak: dict[str, bool]

    def repos(self, domain: str | None = None) -> list[str]:
        return sorted(r for r, d in self.domain.items() if domain is None or d == domain)


def read_registry(registry: DataFrame) -> Registry:
    rows = registry.select("repo", "domain", "f1_bar", "weak_slice").limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError(f"repo registry exceeds {MAX_REGISTRY_ROWS} rows; join it instead of broadcasting")
    return Registry(
        {r["repo"]: r["domain"] for r in rows},
        {r["repo"]: r["f1_bar"] for r in rows},
        {r["repo"]: bool(r["weak_slice"]) for r in rows},
    )


def registry_at(spark: SparkSession, root: str) -> Registry:
    return read_registry(load(spark, root, "repo_registry"))


def registry_frame(spark: SparkSession, registry: Registry) -> DataFrame:
    """The registry as a small DataFrame, built from the checked driver copy."""
    data = [(r, registry.domain[r], registry.f1_bar[r], registry.weak[r]) for r in sorted(registry.domain)]
    return spark.createDataFrame(data, "repo string, domain string, f1_bar double, weak_slice boolean")
