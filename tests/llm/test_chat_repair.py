"""Conversation repair against a search through all edit sequences.

The chat turns here are made up for the test.
"""

from __future__ import annotations

import heapq
import random
import re

import pytest

from touchline.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, t int"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(symbols: list[tuple[str, str]]) -> tuple[int, str]:
    """Uniform-cost search over edits; at equal costs the first audit in ASCII order."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(symbols) and LEGAL.fullmatch(roles):
            return cost, audit
        if (i, roles) in seen or len(roles) > 2 * len(symbols) + 2:
            continue
        seen.add((i, roles))
        steps = [(3, "I", i, "u"), (3, "I", i, "a")]
        if i < len(symbols):
            initial, fault = symbols[i]
            steps.append((4, "D", i + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                steps += [(extra, "K", i + 1, initial or "?"), (3 + extra, "R", i + 1, "u"), (3 + extra, "R", i + 1, "a")]
        for more, letter, after, role in steps:
            heapq.heappush(heap, (cost + more, audit + letter, after, roles + role))
    raise AssertionError("every conversation can be emptied")


@pytest.mark.parametrize("seed", range(4))
def test_cheapest_edits_equal_a_full_search(seed):
    rng = random.Random(seed)
    for _ in range(60):
        symbols = [
            (rng.choice("suuaa "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(6))
        ]
        assert chat_repair.cheapest_edits(symbols) == cheapest(symbols), symbols


def test_long_runs_follow_from_powers():
    for n in (1, 2, 3, 64, 1001):
        # Every second turn becomes the assistant's; an odd last one needs an answer.
        assert chat_repair.cheapest_edits([("u", "")] * n)[0] == 3 * ((n + 1) // 2)
    assert chat_repair.cheapest_edits([("u", ""), ("a", "")] * 500) == (0, "K" * 1000)


def test_repaired_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 3, "assistant", "Good day"),
        (1, 4, "user", "  "),
        (2, None, "assistant", "First."),
        (2, 7, None, None),
        (None, 1, "user", "No number?"),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = {r.conv_id: r for r in chat_repair.repair(table).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 1)
    assert (one.cost, one.audit) == (11, "KKDKD")
    assert [(m.role, m.text) for m in one.messages] == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Good day")]
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].messages[0].role) == (0, 1, "IKD", "user")
    assert (found[None].cost, found[None].audit) == (3, "KI")
    assert chat_repair.repair(table.limit(0)).count() == 0


def test_long_texts_and_turns(spark):
    rows = [(5, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "word " * 200 + ".", "", 0) for i in range(2000)]
    row = chat_repair.repair(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.cost, row.audit, len(row.messages)) == (0, "K" * 2000, 2000)
