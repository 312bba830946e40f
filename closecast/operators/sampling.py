"""Exact, reproducible stratified splits and seeded sampling.

Membership depends only on (seed, purpose, key) through a 64-bit hash, so it
does not change with row order or partitioning. Sizes are exact: each class
gets its largest-remainder share of the holdout.

A window partitioned by class would send all rows to two tasks, so the
holdout is found without one: rows are hashed into ordered buckets, one
aggregation counts rows per (class, bucket) (a bounded table: classes x
buckets), the driver finds the bucket where each class's quota ends, and only
the rows of that one bucket per class are ranked exactly. When that bucket is
still large, it alone is counted again by the next hash bits, so the ranked
rows stay bounded whatever the table size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecast.functions.rules import seeded_hash, seeded_unit

BUCKET_BITS = 14  # 16,384 ordered buckets per class
HOLDOUT = "_holdout"
# Most rows ranked in one task where a class's quota ends; larger edge buckets are split further.
MAX_EDGE_ROWS = 100_000
# Edge sentinels beyond every hash prefix: all rows of the class before it, or none.
ALL_BEFORE = 1 << 62
NONE_BEFORE = -(1 << 62)
# Row bound under which a side computed here is broadcast instead of shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Shares of ``total`` proportional to ``counts``: floors, then leftovers to the largest remainders.

    Equal remainders go to the smaller class value first.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    floors = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(floors.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        floors[c] += 1
    return floors


def _lookup(mapping: dict, key: Column, default) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _prefix(h: Column, bits: int) -> Column:
    """The top ``bits`` bits of a signed 64-bit hash; ordering prefixes orders the hashes."""
    return F.shiftright(h, 64 - bits) if bits < 64 else h


def _edge(buckets: list[tuple[int, int]], need: int, bits: int) -> tuple[int, int, int, int]:
    """(bits, prefix, rows still needed inside it, rows in it) of the bucket where a quota ends."""
    taken = 0
    for prefix, k in sorted(buckets):
        if taken + k >= need:
            return bits, prefix, need - taken, k
        taken += k
    return 1, ALL_BEFORE, 0, 0


def exact_holdout(
    df: DataFrame, label: str, fraction: float, seed: int, purpose: str, key: list[str],
    bucket_bits: int = BUCKET_BITS, max_edge_rows: int = MAX_EDGE_ROWS,
) -> DataFrame:
    """Adds boolean ``_holdout``: exactly ceil(fraction x n) rows, stratified by ``label``.

    While the bucket where a class's quota ends holds more than
    ``max_edge_rows`` rows, that bucket alone is counted again by the next
    ``bucket_bits`` hash bits, so the rows ranked in one task stay bounded
    whatever the table size.
    """
    h = F.col("_h")
    lab = F.col(label)
    base = df.withColumn("_h", seeded_hash(seed, purpose, *[F.col(k) for k in key]))
    counts = base.groupBy(label, _prefix(h, bucket_bits).alias("_b")).count().collect()
    per_class: dict[int, int] = {}
    by_bucket: dict[int, list[tuple[int, int]]] = {}
    for r in counts:
        per_class[r[label]] = per_class.get(r[label], 0) + r["count"]
        by_bucket.setdefault(r[label], []).append((r["_b"], r["count"]))
    n = sum(per_class.values())
    quota = largest_remainder(math.ceil(Fraction(str(fraction)) * n), per_class)
    edges = {c: _edge(b, quota[c], bucket_bits) for c, b in by_bucket.items()}
    while True:
        deep = {c: e for c, e in edges.items() if e[3] > max_edge_rows and 0 < e[2] < e[3] and e[0] < 64}
        if not deep:
            break
        inside = None
        finer = None
        for c, (bits, prefix, _, _) in deep.items():
            term = (lab == F.lit(c)) & (_prefix(h, bits) == F.lit(prefix).cast("long"))
            inside = term if inside is None else inside | term
            step = _prefix(h, min(bits + bucket_bits, 64))
            finer = F.when(lab == F.lit(c), step) if finer is None else finer.when(lab == F.lit(c), step)
        refined = base.where(inside).groupBy(label, finer.alias("_b")).count().collect()
        sub: dict[int, list[tuple[int, int]]] = {}
        for r in refined:
            sub.setdefault(r[label], []).append((r["_b"], r["count"]))
        for c, (bits, _, need, _) in deep.items():
            edges[c] = _edge(sub.get(c, []), need, min(bits + bucket_bits, 64))
    prefix = None
    for c, (bits, _, _, _) in edges.items():
        prefix = F.when(lab == F.lit(c), _prefix(h, bits)) if prefix is None else prefix.when(
            lab == F.lit(c), _prefix(h, bits))
    prefix = _prefix(h, bucket_bits) if prefix is None else prefix.otherwise(_prefix(h, bucket_bits))
    edge = _lookup({c: e[1] for c, e in edges.items()}, lab, NONE_BEFORE).cast("long")
    need = _lookup({c: e[2] for c, e in edges.items()}, lab, 0).cast("long")
    staged = base.withColumn("_p", prefix)
    inner = staged.where(F.col("_p") != edge).withColumn(HOLDOUT, F.col("_p") < edge)
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", *key))
    boundary = staged.where(F.col("_p") == edge).withColumn(HOLDOUT, rank <= need)
    return inner.unionByName(boundary).drop("_h", "_p")


def stratified_split(
    df: DataFrame, label: str = "target", key: list[str] | None = None, fraction: float = 0.2, seed: int = 42,
) -> DataFrame:
    """Adds ``split``: 'test' gets ceil(f n), 'validation' ceil(f m) of the rest, the remainder 'train'."""
    key = key or ["repo", "issue_id"]
    first = exact_holdout(df, label, fraction, seed, "test", key)
    test = first.where(F.col(HOLDOUT)).drop(HOLDOUT).withColumn("split", F.lit("test"))
    rest = first.where(~F.col(HOLDOUT)).drop(HOLDOUT)
    second = exact_holdout(rest, label, fraction, seed, "validation", key)
    val = second.withColumn("split", F.when(F.col(HOLDOUT), "validation").otherwise("train")).drop(HOLDOUT)
    return test.unionByName(val)


def prior_predictions(df: DataFrame, rate: float, seed: int = 42) -> DataFrame:
    """1 with probability ``rate``, drawn per row from (seed, key)."""
    u = seeded_unit(seed, "prior", F.col("repo"), F.col("issue_id"))
    return df.withColumn("prediction", F.when(u < F.lit(rate), 1).otherwise(0).cast("int"))


def coverage_sample(rows: DataFrame, n: int = 25, seed: int = 42) -> DataFrame:
    """A small representative sample: one row per (repo, target), then quotas by positive rate.

    Positives get max(1, floor(r x rate)) of the r slots left, negatives the
    rest, each capped by supply. The coverage window keeps one row per group
    and the quotas are ordered limits, so each map task sends at most k rows
    per group to the shuffle.
    """
    key = ["repo", "issue_id"]
    h = seeded_hash(seed, "golden", F.col("repo"), F.col("issue_id"))
    base = rows.select("repo", "issue_id", "target").withColumn("_h", h)
    first = F.row_number().over(Window.partitionBy("repo", "target").orderBy("_h", *key))
    cover = base.withColumn("_r", first).where(F.col("_r") == 1).drop("_r")
    covered = cover.count()
    rate = base.agg(F.avg("target")).collect()[0][0] or 0.0
    r = max(n - covered, 0)
    pos_quota = max(1, math.floor(r * rate)) if r > 0 else 0
    neg_quota = r - pos_quota
    covered_keys = cover.select(*key)
    if covered <= MAX_BROADCAST_ROWS:
        covered_keys = F.broadcast(covered_keys)
    rest = base.join(covered_keys, key, "left_anti")
    # Each class's quota is a global top-k by hash: every task keeps its own k smallest and only
    # those meet in the final merge, so a class holding most rows is never ranked in one task.
    chosen = None
    for cls, quota in ((1, pos_quota), (0, neg_quota)):
        if quota <= 0:
            continue
        part = rest.where(F.col("target") == F.lit(cls)).orderBy("_h", *key).limit(quota)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = rest.limit(0)
    return cover.withColumn("reason", F.lit("coverage")).unionByName(
        chosen.withColumn("reason", F.lit("quota"))
    ).select("repo", "issue_id", F.col("target").cast("int").alias("target"), "reason")
