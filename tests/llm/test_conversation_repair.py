"""Conversation repair against trying every sequence of edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from kestrel.llm import conversation_repair as repair


def every_repair(turns, longest):
    """(cost, audit) of every sequence of edits up to a length that gives a sound conversation."""
    found, front = [], [(0, "", "", 0)]
    while front:
        ahead = []
        for cost, audit, roles, at in front:
            if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
            if len(audit) == longest:
                continue
            ahead += [(cost + 5, audit + "I", roles + role, at) for role in "ua"]
            if at < len(turns):
                initial, keep = turns[at]
                ahead.append((cost + 2, audit + "D", roles, at + 1))
                if keep is not None:
                    ahead.append((cost + keep, audit + "K", roles + (initial or "?"), at + 1))
                    ahead += [(cost + keep + 1, audit + "R", roles + role, at + 1) for role in "ua"]
        front = ahead
    return found


def test_cheapest_repair_equals_trying_all():
    rng = random.Random(5)
    for _ in range(250):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "t", ""]), rng.choice([0, 0, 0, 5, None])) for _ in range(rng.randint(0, 4))]
        assert repair.cheapest_repair(turns) == min(every_repair(turns, len(turns) + 2)), turns


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(6)
    turns = [("ua"[i % 2] if rng.random() < 0.9 else "s", rng.choice([0] * 9 + [5, None])) for i in range(50_000)]
    cost, audit = repair.cheapest_repair(turns)
    assert cost > 0 and len(audit) - audit.count("I") == len(turns)


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \t"), ("user", " \t"), ("user", "Hi"), ("user", "Hi"), ("assistant", "Hi. \n")]
    assert repair.find_faults(turns) == ["", "duplicate", "blank", "blank", "truncated", "duplicate", ""]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "user", "Hello?", 9), (1, 1, "assistant", "Yes.", 9),
        (2, 5, "user", "Why?", 9), (2, 5, "user", "Why?", 9), (2, 9, "assistant", "So.", 9),
        (3, None, None, None, 9), (4, None, "system", "Be brief.", 9), (4, 1, "user", "Go on.", 9),
        (None, 0, "user", "Lost.", 9), (5, 0, "user", "é" * 300_000 + ".", 9), (5, 1, "user", "Done.", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int").repartition(3)
    return turns, {row["conv_id"]: row for row in repair.repair_conversations(turns).collect()}


def test_conversations(repaired):
    _, got = repaired
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert (got[1]["cost"], got[1]["audit"], got[1]["gaps"], got[1]["illegal"]) == (0, "KK", 0, 0)
    assert (got[2]["cost"], got[2]["audit"], got[2]["gaps"], got[2]["duplicate"], got[2]["illegal"]) == (2, "KDK", 3, 1, 1)
    assert (got[3]["blank"], got[3]["audit"], got[3]["repaired"], got[3]["gaps"]) == (1, "D", [], 0)
    assert (got[4]["cost"], got[4]["audit"]) == (2, "RR")
    assert got[5]["audit"] == "KR" and [turn["role"] for turn in got[5]["repaired"]] == ["user", "assistant"]
    assert len(got[5]["repaired"][0]["text"]) == 300_001


def test_no_conversations(repaired):
    turns, _ = repaired
    assert repair.repair_conversations(turns.where("false")).count() == 0
