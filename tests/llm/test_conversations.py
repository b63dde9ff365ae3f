"""Conversation repair against a plain search over all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import conversations as cv

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_search(codes: str) -> tuple[int, str]:
    """Dijkstra over (cost, letters): the first way to arrive is the cheapest, then the least."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, last = heapq.heappop(ways)
        if i == len(codes) and last in ("", "a"):
            return cost, letters
        if (i, last) in seen:
            continue
        seen.add((i, last))
        made = FOLLOWS[last][-1]
        heapq.heappush(ways, (cost + 5, letters + "I", i, made))
        if i < len(codes):
            heapq.heappush(ways, (cost + 2, letters + "D", i + 1, last))
            if codes[i] not in "bd":
                stay = 5 if codes[i].isupper() else 0
                heapq.heappush(ways, (cost + 1 + stay, letters + "R", i + 1, made))
                if codes[i].lower() in FOLLOWS[last]:
                    heapq.heappush(ways, (cost + stay, letters + "K", i + 1, codes[i].lower()))


def test_every_short_conversation():
    for n in range(5):
        for codes in map("".join, itertools.product("suaobUA", repeat=n)):
            assert cv.cheapest_edits(codes) == plain_search(codes), codes


def test_long_conversations_in_blocks():
    rng = random.Random(5)
    for length in (63, 64, 65, 200, 1000):
        codes = "".join(rng.choice("suaobdSUAua") for _ in range(length))
        assert cv.cheapest_edits(codes) == plain_search(codes)


TURNS = [  # made up: conversation, turn, role, text
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."), (1, 2, "assistant", "Because."),
    (2, 5, "user", "Hello there"), (2, 1, "assistant", "Yes.\u2028"), (2, None, "user", "First!"),
    (3, 0, None, None), (3, 0, "tool", "ok."), (4, None, "user", " \n"), (None, 3, "user", "Whose?"), (None, 4, "assistant", "Mine."),
    (5, -2 ** 63, "user", "a."), (5, 2 ** 63 - 1, "assistant", "b."), (6, 1, "", "x."), *((7, i, "user", "w " * 9_000 + f"{i}.") for i in range(3)),
]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumns(
        {"audit": F.lit("mine"), "cost": F.lit("mine"), "conv": F.lit(1), "digest": F.lit(None).cast("int")})


def test_odd_turns(turns):
    found = {r.conv_id: r for r in cv.repair_summary(turns).collect()}
    assert [(k, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in sorted(
        found.items(), key=lambda x: x[0] or 0)] == [
        (None, 0, 0, 0, 0, 0, 0, "KK"), (1, 0, 0, 1, 0, 1, 2, "KKKD"), (2, 3, 0, 0, 2, 0, 6, "DDD"),
        (3, 0, 1, 0, 0, 1, 4, "DD"), (4, 0, 1, 0, 0, 0, 2, "D"), (5, 2 ** 63 - 1, 0, 0, 0, 0, 0, "KK"),
        (6, 0, 0, 0, 0, 0, 2, "D"), (7, 0, 0, 0, 0, 2, 3, "DKR")]
    assert found[4].repaired_sha256 == hashlib.sha256().hexdigest()
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:Because.").hexdigest()


def test_repaired_turns_follow_the_rule(turns):
    repaired = cv.repaired_turns(turns, cv.find_repairs(turns)).orderBy("conv_id", "turn").collect()
    for _, rows in itertools.groupby(repaired, key=lambda r: r.conv_id):
        rows = list(rows)
        roles = [r.role for r in rows if r.role != "system"]
        assert [r.turn for r in rows] == list(range(len(rows)))
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_no_turns(turns):
    assert cv.repair_summary(turns.limit(0)).count() == 0
