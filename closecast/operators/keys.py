"""Key-based row selection: attach, look up, exclude and union sets of keys.

Key sets here are small (a golden set, a sample) or large (a history); the
small side is broadcast only after its size is checked, otherwise the join
shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000


def _sized(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    n = keys.limit(limit + 1).count()
    return F.broadcast(keys) if n <= limit else keys


def attach_by_key(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """One-to-one left join that puts columns kept elsewhere back on their rows."""
    return left.join(right, key, "left")


def lookup_keys(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is listed; a listed key missing from ``df`` is an error."""
    wanted = keys.select(*key).distinct()
    missing = wanted.join(df.select(*key), key, "left_anti").limit(5).collect()
    if missing:
        raise ValueError(f"keys missing from the table: {[tuple(r) for r in missing]}")
    return df.join(_sized(wanted), key, "left_semi")


def exclude_keys(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not listed."""
    return df.join(_sized(keys.select(*key).distinct()), key, "left_anti")


def union_keys(*frames: DataFrame, key: list[str]) -> DataFrame:
    """Distinct union of the keys of several frames."""
    out = frames[0].select(*key)
    for f in frames[1:]:
        out = out.unionByName(f.select(*key))
    return out.distinct()
