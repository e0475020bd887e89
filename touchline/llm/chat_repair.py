"""Repair of conversations whose turns don't alternate.

A chat model is trained on an optional system message followed by pairs of user
and assistant turns.  Crawled or logged conversations break that order: turns
are missing, doubled, emptied, cut off, or carry the wrong role.  The cheapest
edits that restore it are found per conversation by dynamic programming.

Only a turn's role and fault matter for its edits, so equal neighbours form a
run.  What one such turn may do to the state of the conversation is a small
min-plus matrix; a run of n turns is its n-th power, put together from cached
squares.  With the costs at the ends of each run known, the edits inside it are
unrolled for the audit.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
NEVER = 1 << 40

# States: nothing said yet, and the role of the last turn kept.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may be inserted or assigned next, and the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn that keeps its role, by its initial.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
FAULTS = (BLANK, DUPLICATE, TRUNCATED)

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
CLOSED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
RESULT = T.StructType(
    [
        *(T.StructField(c, T.LongType()) for c in (*FAULTS, "illegal", "cost")),
        T.StructField("audit", T.StringType()),
        T.StructField("messages", T.ArrayType(MESSAGE)),
    ]
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: empty, an earlier turn again, or cut off."""
    found, seen = [], set()
    for turn in turns:
        if not VISIBLE.search(turn[1]):
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if CLOSED.search(turn[1]) else TRUNCATED)
        seen.add(turn)
    return found


def edits(symbol: tuple[str, str], state: int):
    """Edits that take in one turn: letter, cost and the state after it."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF if fault == TRUNCATED else 0
    if state in KEPT.get(initial, {}):
        yield "K", KEEP + extra, KEPT[initial][state]
    yield "R", REROLE + extra, NEXT[state]


def times(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices."""
    return tuple(tuple(min(x + row[j] for x, row in zip(line, b)) for j in range(4)) for line in a)


@cache
def power(symbol: tuple[str, str], exponent: int) -> tuple:
    """Cheapest costs from state to state over 2 ** exponent equal turns, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    costs = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # up to two insertions reach every state
            for _, cost, after in edits(symbol, state):
                costs[start][after] = min(costs[start][after], spent + cost)
            state, spent = NEXT[state], spent + INSERT
    return tuple(map(tuple, costs))


#: Cost of ending the conversation in each state: a user's turn needs an answer, a system message both.
ENDINGS = (0, 2 * INSERT, INSERT, 0)


def before(symbol: tuple[str, str], n: int, after: tuple) -> tuple:
    """Costs to the end from before a run of ``n`` equal turns, given those after it."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = tuple(min(cost + rest for cost, rest in zip(line, after)) for line in power(symbol, exponent))
    return after


def cheapest_edits(symbols: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and, of the edit sequences that have it, the first in ASCII order."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    costs = [ENDINGS]
    for symbol, n in reversed(runs):
        costs.append(before(symbol, n, costs[-1]))
    costs.reverse()
    state, audit = START, []
    for (symbol, n), here, end in zip(runs, costs, costs[1:]):
        inside = [end]
        for _ in range(n - 1):
            inside.append(before(symbol, 1, inside[-1]))
        for rest, after in zip([here, *reversed(inside[1:])], reversed(inside)):
            # An insertion leaves the turn for later, so it may repeat.
            while True:
                options = [(letter, state_after) for letter, cost, state_after in edits(symbol, state) if cost + after[state_after] == rest[state]]
                if INSERT + rest[NEXT[state]] == rest[state]:
                    options.append(("I", NEXT[state]))
                letter, state = min(options)
                audit.append(letter)
                if letter != "I":
                    break
    while ENDINGS[state]:
        state = NEXT[state]
        audit.append("I")
    return costs[0][START], "".join(audit)


def rebuilt(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits named by their initials."""
    state, rest, messages = START, iter(turns), []
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter == "K":
            state = KEPT[role[:1]][state]
        else:
            state = NEXT[state]
            role = ROLES[state]
        messages.append({"role": role, "text": text})
    return messages


def repair_turns(turns: list[tuple[str, str]]) -> tuple:
    """The fields of RESULT for one conversation in order."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(list(zip(initials, found)))
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return *(found.count(f) for f in FAULTS), illegal, cost, audit, rebuilt(turns, audit)


@F.arrow_udf(RESULT)
def _repaired(conversations: pa.Array) -> pa.Array:
    rows = [repair_turns([(t["role"], t["text"]) for t in turns]) for turns in conversations.to_pylist()]
    counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    texts = [pa.array([r[5] for r in rows], pa.string()), pa.array([r[6] for r in rows], pa.list_(message))]
    return pa.StructArray.from_arrays([*counts, *texts], names=[*FAULTS, "illegal", "cost", "audit", "messages"])


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, faults, the edits and the repaired ``messages``.

    ``gaps`` counts missing turn numbers.  ``illegal`` counts neighbours whose
    roles don't follow each other.  ``audit`` has the edits' initials: Keep,
    Rerole, Delete, Insert.  Turns are read in order of their number, those
    without one first, and equal numbers by role and text.  NULL roles and
    texts count as one space: such a role is always changed, such a text is
    blank.  Turns without a conversation form one.  A conversation is held by
    one task as a whole, as its repaired form is one row.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), space).alias("role"),
            F.coalesce(F.col(text), space).alias("text"),
        ).alias("t"),
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    return gathered.select("conv_id", gaps.cast("long").alias("gaps"), _repaired("turns").alias("r")).select("conv_id", "gaps", "r.*")
