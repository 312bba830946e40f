"""Conversation repair against a search over all targets, on small made-up conversations."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from closecast.llm.conversations import align, repair, repair_conversations


def brute(roles: str, extra: list[int]) -> tuple[int, str]:
    """The least (cost, edits) over every target up to twice the turns."""
    best = None
    for length in range(2 * len(roles) + 5):
        target = ("s" if length % 2 else "") + "ua" * (length // 2)
        if not re.fullmatch("(s?(ua)+)?", target):
            continue

        @lru_cache(None)
        def least(i: int, j: int):
            if i == len(roles) and j == len(target):
                return 0, ""
            options = []
            if i < len(roles):
                options.append((3, "D", i + 1, j))
            if j < len(target) and target[j] != "s":
                options.append((2, "I", i, j + 1))
            if i < len(roles) and j < len(target):
                if roles[i] == target[j]:
                    options.append((extra[i], "K", i + 1, j + 1))
                elif target[j] != "s":
                    options.append((2 + extra[i], "R", i + 1, j + 1))
            found = [(cost + rest[0], edit + rest[1]) for cost, edit, a, b in options if (rest := least(a, b))]
            return min(found, default=None)

        best = min(filter(None, (best, least(0, 0))))
    return best


def test_alignment_is_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(1500):
        roles = "".join(rng.choices("uast ", [5, 5, 2, 1, 1], k=rng.randrange(9)))
        extra = [int(rng.random() < 0.3) for _ in roles]
        assert align(roles, extra) == brute(roles, extra), (roles, extra)


def test_long_conversation():
    roles = "s" + "ua" * 3000
    assert align(roles[:2000] + roles[2001:], [0] * 6000)[0] == 2


def test_faults_and_repaired_turns():
    # made-up chat turns
    turns = [(0, "system", "Be brief."), (1, "user", "Hi"), (1, "user", "Hi"), (3, "user", " \n"), (4, "user", "And?"), (None, "user", None)]
    turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0))
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired = repair(turns)
    assert (gaps, blank, duplicate, truncated, illegal) == (1, 2, 1, 1, 4)
    assert (cost, audit) == (3 * 3 + 1 + 2, "DKKDDR")
    assert [(t["role"], t["text"]) for t in repaired] == [("system", "Be brief."), ("user", "Hi"), ("assistant", "And?")]


def test_table_with_odd_rows(spark):
    # made-up chat turns
    rows = [(2, 1, "assistant", "Yes."), (2, 0, "user", "Well?"), (None, None, None, None), (3, 7, "user", "x. " * 200_000)]
    df = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert (got[2].cost, got[2].audit, got[2].gaps) == (0, "KK", 0)
    assert (got[None].blank, got[None].audit, got[None].repaired) == (1, "D", [])
    assert (got[3].cost, got[3].audit) == (2, "KI")
    assert repair_conversations(df.limit(0)).count() == 0
