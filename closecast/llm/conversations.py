"""Repair of the structure of conversations: turns must alternate between user and assistant after an optional system turn.

The turns of a conversation are aligned to the alternating target of every length that can be cheapest, by edit distance.
All targets end alike, so one matrix over "turns left" and "target turns left" holds the alignments to all of them. Only
the diagonals that a known repair's cost leaves open are filled. Of equally cheap alignments, the backtraced lists of
edits decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
UNFINISHED = re.compile(r"[^.!?]\Z")
FOLLOWS = {"su", "ua", "au"}
REROLE, DELETE, INSERT = 2, 3, 2
NEVER = 1 << 40
# Conversations are handed back in batches of about this many characters.
BATCH_CHARS = 1 << 24
REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role string, text string>>"
)


def _known_cost(roles: str) -> int:
    """What one simple repair costs: every turn stays in its place, with a turn added in front or behind where needed."""

    def in_place(rest: str) -> int:
        return REROLE * sum(role != "ua"[i % 2] for i, role in enumerate(rest)) + INSERT * (len(rest) % 2)

    costs = [in_place(roles), INSERT + in_place("u" + roles)]
    if roles[:1] == "s" and len(roles) > 1:
        costs.append(in_place(roles[1:]))
    return min(costs)


def align(roles: str, extra: list[int]) -> tuple[int, str]:
    """The cheapest edits that turn ``roles`` into ``(s?(ua)+)?``, and their cost.

    K keeps a turn, R gives it another role, D deletes it and I inserts one; ``extra`` is what each turn costs unless it is
    deleted. Of equally cheap lists of edits the first in ASCII order is taken.
    """
    n = len(roles)
    reach = _known_cost(roles) // INSERT + 1  # deletions and insertions that can still be cheapest
    diagonals = np.arange(2 * reach + 1)
    costs = np.full((n + 1, 2 * reach + 2), NEVER)  # by turns done and diagonal: target turns left = n - done + diagonal - reach
    costs[n, reach:-1] = INSERT * np.arange(reach + 1)
    for i in range(n - 1, -1, -1):
        left = n - i + diagonals - reach
        aligned = costs[i + 1, :-1] + extra[i] + np.where(left % 2 == "ua".find(roles[i]), 0, REROLE)
        best = np.minimum(np.where(left > 0, aligned, NEVER), costs[i + 1, 1:] + DELETE)
        best = np.minimum.accumulate(np.where(left < 0, NEVER, best) - INSERT * diagonals) + INSERT * diagonals
        costs[i, :-1] = np.where(left < 0, NEVER, best)

    def edits(i: int, at: int) -> str:
        found = []
        while i < n or at > reach:
            cost = costs[i, at]
            if i < n and costs[i + 1, at + 1] + DELETE == cost:
                found.append("D")
                i, at = i + 1, at + 1
            elif at and costs[i, at - 1] + INSERT == cost:
                found.append("I")
                at -= 1
            else:
                found.append("K" if (n - i + at - reach) % 2 == "ua".find(roles[i]) else "R")
                i += 1
        return "".join(found)

    def ends(i: int, shortest: int) -> Iterator[tuple[int, int]]:
        """Cost and diagonal of every target of an even length that may follow the first ``i`` turns."""
        return ((int(costs[i, at]), at) for at in range(2 * reach + 1) if (left := n - i + at - reach) >= shortest and left % 2 == 0)

    starts = [(cost, "", 0, at) for cost, at in ends(0, 0)]
    for i in range(min(n, reach + 1)):
        if roles[i] == "s":  # the system turn that stays; those before it go
            starts += [(DELETE * i + extra[i] + cost, "D" * i + "K", i + 1, at) for cost, at in ends(i + 1, 2)]
    least = min(starts)[0]
    return least, min(before + edits(i, at) for cost, before, i, at in starts if cost == least)


def _repaired(turns: list[tuple], audit: str) -> list[dict]:
    """The turns after the edits; what is inserted has an empty text."""
    turns, left, out = iter(turns), len(audit) - audit.count("D"), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            out.append({"role": role if edit == "K" else ("user", "assistant")[left % 2], "text": text})
            left -= 1
    return out


def repair(turns: list[tuple]) -> tuple:
    """Faults, cost, edits and repaired turns of one conversation, given as (turn, role, text) in order."""
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    turns = [(role or "", text or "") for _, role, text in turns]
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not words else "duplicate" if turn in seen else "truncated" if UNFINISHED.search(words) else "")
        seen.add(turn)
    initials = [role[:1] or " " for role, _ in turns]
    illegal = sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:]))
    must_go = [fault in ("blank", "duplicate") for fault in faults]
    stay = [i for i, gone in enumerate(must_go) if not gone]
    cost, edits = align("".join(initials[i] for i in stay), [int(faults[i] == "truncated") for i in stay])
    # deletions that must be come as early as they can: before what is inserted at the same place
    audit, at = [], 0
    for edit in [*edits, ""]:
        while at < len(turns) and must_go[at]:
            audit.append("D")
            at += 1
        audit.append(edit)
        at += edit not in ("I", "")
    audit = "".join(audit)
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost + DELETE * sum(must_go), audit, _repaired(turns, audit)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults and the cheapest repair of its structure.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by ``turn``, nulls first, and
    equal ones by role and text. A null role or text counts as empty, a null ``conv_id`` is a conversation of its own, and an
    empty table gives an empty result. Each turn counts with its first fault: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no closing mark); ``illegal`` counts neighbours whose roles must not follow each other, ``gaps`` missing turn
    numbers. Blank and duplicate turns are deleted, and truncated ones that stay add 1 to ``cost``. ``audit`` lists the edits (see
    ``align``) and ``repaired`` the turns after them.
    """
    names = [field.split()[0] for field in REPAIRS.split(", ")[:8]] + ["repaired"]
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    types = [*[pa.int64()] * 7, pa.string(), repaired]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, chars = [], 0
        for conv_id, group in groupby(rows, itemgetter(0)):
            turns = [row[1:] for row in group]
            done.append((conv_id, *repair(turns)))
            chars += sum(len(text or "") for _, _, text in turns)
            if chars >= BATCH_CHARS:
                yield batch_of(done)
                done, chars = [], 0
        if done:
            yield batch_of(done)

    return (
        turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(conversations, REPAIRS)
    )
