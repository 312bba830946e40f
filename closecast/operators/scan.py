"""Segmented running aggregates that stay balanced under skew.

A window ``partitionBy(author).orderBy(time)`` sends every row of an author to
one task, and adaptive execution never splits window partitions, so an author
who wrote a third of all rows would run a third of the job on one core. This
operator computes the same running count / min / max without that hot task:

1. range-partition the rows by (segment, order) columns and sort within
   partitions, so a large segment spreads over many consecutive partitions;
2. cut lineage with a reliable checkpoint so both passes below see the same
   partitions (and a lost executor cannot reshuffle them differently);
3. pass 1 (one task per partition) summarises each partition's first and last
   segment; those summaries are one row per partition, so they are collected;
4. the driver folds the summaries into a carry-in value per partition;
5. pass 2 scans each partition in order (vectorised pandas within Arrow
   batches) and combines each row's local running value with the carry.

The result equals ``agg(value).over(partitionBy(by).orderBy(order).rowsBetween(
unboundedPreceding, 0))`` (or ``-1`` when exclusive), for any data skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.session import checkpoint_root, shuffle_partitions

_OPS = ("sum", "min", "max")
# Partition number of the range-partitioned data, stored in the rows: a task's own partition
# number differs once the scanned data sits under a union or another operator.
PID = "_scan_pid"


def _combine(op: str, a, b):
    if a is None or (isinstance(a, float) and np.isnan(a)):
        return b
    if b is None or (isinstance(b, float) and np.isnan(b)):
        return a
    if op == "sum":
        return a + b
    if op == "min":
        return min(a, b)
    return max(a, b)


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT


def _same_key(a: tuple | None, b: tuple | None) -> bool:
    if a is None or b is None:
        return False
    return all((_null(x) and _null(y)) or (not _null(x) and not _null(y) and x == y) for x, y in zip(a, b))


def _py(v):
    if _null(v):
        return None
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _segment_ids(pdf: pd.DataFrame, by: list[str]) -> np.ndarray:
    """Consecutive segment numbers for sorted rows (nulls compare equal)."""
    change = np.zeros(len(pdf), dtype=bool)
    if len(pdf):
        change[0] = True
    for c in by:
        s = pdf[c]
        prev = s.shift()
        both_null = s.isna() & prev.isna()
        diff = (s != prev) & ~both_null
        change |= diff.to_numpy(dtype=bool, na_value=True)
    return np.cumsum(change) - 1


def _local_running(pdf: pd.DataFrame, seg: np.ndarray, value: str, op: str) -> pd.Series:
    grouped = pd.Series(pdf[value].to_numpy(), index=pdf.index).groupby(seg)
    if op == "sum":
        return grouped.cumsum()
    if op == "min":
        return grouped.cummin()
    return grouped.cummax()


def _key(pdf: pd.DataFrame, by: list[str], i: int) -> tuple:
    return tuple(_py(pdf[c].iloc[i]) for c in by)


def _summaries(by: list[str], value: str, op: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = None
        first_key = last_key = None
        first_agg = last_agg = None
        single = True
        rows = 0
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            pid = int(pdf[PID].iloc[0])
            seg = _segment_ids(pdf, by)
            running = _local_running(pdf, seg, value, op)
            b_first, b_last = _key(pdf, by, 0), _key(pdf, by, len(pdf) - 1)
            first_seg_end = int(np.searchsorted(seg, 0, side="right")) - 1
            b_first_agg = _py(running.iloc[first_seg_end])
            b_last_agg = _py(running.iloc[-1])
            b_single = seg[-1] == 0
            if rows == 0:
                first_key, first_agg = b_first, b_first_agg
                last_key, last_agg = b_last, b_last_agg
                single = bool(b_single)
            else:
                continues = _same_key(last_key, b_first)
                if single and continues:
                    first_agg = _combine(op, first_agg, b_first_agg)
                if continues and b_single:
                    last_agg = _combine(op, last_agg, b_last_agg)
                else:
                    last_key, last_agg = b_last, b_last_agg
                single = single and continues and bool(b_single)
            rows += len(pdf)
        if rows == 0:
            return
        yield pd.DataFrame(
            {
                "pid": [pid],
                "rows": [rows],
                "first_key": [json.dumps(first_key, default=str)],
                "last_key": [json.dumps(last_key, default=str)],
                "first_agg": [None if first_agg is None else float(first_agg)],
                "last_agg": [None if last_agg is None else float(last_agg)],
                "single": [single],
            }
        )

    return run


def _carries(summary_rows, op: str) -> dict[int, float | None]:
    """Carry-in per partition: the aggregate of its first segment over earlier partitions."""
    carries: dict[int, float | None] = {}
    prev_key = None
    prev_total = None
    for r in sorted(summary_rows, key=lambda r: r["pid"]):
        continues = prev_key is not None and r["first_key"] == prev_key
        carries[r["pid"]] = prev_total if continues else None
        if r["single"]:
            prev_total = _combine(op, prev_total, r["first_agg"]) if continues else r["first_agg"]
            prev_key = r["first_key"]
        else:
            prev_key, prev_total = r["last_key"], r["last_agg"]
    return carries


def _apply(by: list[str], value: str, op: str, out: str, inclusive: bool, carries: dict, out_type: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state_key = None
        state_agg = None
        first_seen = False
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            if not first_seen:
                carry = carries.get(int(pdf[PID].iloc[0]))
            seg = _segment_ids(pdf, by)
            running = _local_running(pdf, seg, value, op).astype("float64")
            b_first = _key(pdf, by, 0)
            if not first_seen:
                prefix = carry
                first_seen = True
            else:
                prefix = state_agg if _same_key(state_key, b_first) else None
            if prefix is not None:
                head = seg == 0
                vals = running[head].to_numpy()
                if op == "sum":
                    vals = vals + prefix
                elif op == "min":
                    vals = np.minimum(vals, prefix)
                else:
                    vals = np.maximum(vals, prefix)
                running[head] = vals
            state_key = _key(pdf, by, len(pdf) - 1)
            state_agg = float(running.iloc[-1])
            if inclusive:
                result = running
            elif op == "sum":
                result = running - pdf[value].astype("float64")
            else:
                result = running.groupby(seg).shift(1)
                if prefix is not None:
                    first_row = np.flatnonzero(seg == 0)[:1]
                    result.iloc[first_row] = prefix
            if out_type == "long":
                pdf[out] = result.round().astype("Int64")
            else:
                pdf[out] = result
            yield pdf

    return run


def segmented_scan(
    df: DataFrame,
    by: list[str],
    order: list[str],
    value: str | None = None,
    op: str = "sum",
    out: str = "running",
    inclusive: bool = True,
    num_partitions: int | None = None,
    partition: str | None = None,
) -> DataFrame:
    """Adds column ``out``: ``op`` of ``value`` over earlier rows of the same ``by`` segment.

    ``order`` must break ties if the result should not depend on row order.
    With ``value=None`` the value is 1 per row, so ``op='sum'`` is a running
    count. Exclusive scans give 0 (sum) or null (min, max) on a segment's first row.
    Keep ``df`` narrow: every column passes through the scan. ``partition`` names a column for the number of the range that a
    row was scanned in.
    """
    if op not in _OPS:
        raise ValueError(f"op must be one of {_OPS}")
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    val_col = "_scan_value"
    if value is None:
        data = df.withColumn(val_col, F.lit(1).cast("long"))
        out_type = "long"
    else:
        data = df.withColumn(val_col, F.col(value))
        out_type = "long" if isinstance(df.schema[value].dataType, (T.LongType, T.IntegerType)) and op == "sum" else "double"
    if out_type == "long":
        data = data.withColumn(val_col, F.col(val_col).cast("long"))
    else:
        data = data.withColumn(val_col, F.col(val_col).cast("double"))
    keys = list(by) + list(order)
    sorted_parts = (
        data.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(PID, F.spark_partition_id())
    )
    # keep the sorted partitions while the checkpoint is written, so writing does not sort them again
    sorted_parts.persist()
    ranged = sorted_parts.checkpoint(eager=True)
    sorted_parts.unpersist()

    summary_schema = (
        "pid int, rows long, first_key string, last_key string, first_agg double, last_agg double, single boolean"
    )
    summary = ranged.mapInPandas(_summaries(list(by), val_col, op), summary_schema).collect()
    carries = _carries([r.asDict() for r in summary], op)
    fields = list(ranged.schema.fields) + [
        T.StructField(out, T.LongType() if out_type == "long" else T.DoubleType(), True)
    ]
    result = ranged.mapInPandas(
        _apply(list(by), val_col, op, out, inclusive, carries, out_type), T.StructType(fields)
    )
    return (result.withColumnRenamed(PID, partition) if partition else result.drop(PID)).drop(val_col)
