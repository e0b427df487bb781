"""Cheapest repair of conversations whose turns are missing, doubled, cut or misattributed.

A sound conversation has an optional system turn and then user and assistant in
turn.  Rows may be kept, given to another role or deleted, and empty turns
inserted, each at a cost.  The cheapest way is found backwards, as the cost to
the end from every state before every row.  These costs are stored only about
once every sqrt(n) rows; walking forward, each block's are computed again.  So
a conversation of n rows needs memory for 2 sqrt(n) of them.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.batches import whole_groups

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what edits cost, and a cut text that stays
ROLES = {"u": "user", "a": "assistant"}

# States by the last turn: none yet, system, user, assistant.  A conversation may end in
# the first and the last.  The turn that may follow each, apart from system at the start:
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_FREE, _CUT, _BAD = range(3)  # rows that may stay, that may stay at a price, that must go
_LEGAL = {"su", "ua", "au"}

Costs = tuple[float, float, float, float]


def _with_inserts(costs: list[float]) -> Costs:
    """Costs from each state if turns may be inserted before going on."""
    for _ in range(2):  # from the start or from system, two turns reach every other state
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


_END: Costs = _with_inserts([0, math.inf, math.inf, 0])


@functools.cache
def _edits(initial: str, fault: int, state: int) -> tuple[tuple[str, int, int], ...]:
    """What can be done with a row in a state, in ASCII order: letter, cost, state after it."""
    found = [("D", DELETE, state)]
    if fault != _BAD:
        price = TRUNCATED if fault == _CUT else 0
        after = _NEXT[state]
        if initial == "s" and state == _START:
            found.append(("K", price, _SYSTEM))
        elif initial == "?sua"[after]:
            found.append(("K", price, after))
        found.append(("R", REROLE + price, after))
    return tuple(found)


def _before(row: tuple[str, int], costs: Costs) -> Costs:
    """Costs to the end before a row, from those after it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in _edits(*row, state))
                          for state in range(4)])


def cheapest_edits(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of rows given as (role's initial, fault).

    K keeps, R gives to another role, D deletes and I inserts.  Of equally cheap
    edits, those whose letters come first in ASCII count.
    """
    n, step = len(rows), math.isqrt(len(rows)) + 1
    stored, costs = {n: _END}, _END
    for i in range(n - 1, -1, -1):
        costs = _before(rows[i], costs)
        if i % step == 0:
            stored[i] = costs
    state, letters = _START, []

    def walk(here: Costs, choices: tuple, after: Costs) -> bool:
        """Make one edit that leaves the rest no dearer than planned; whether it used up the row."""
        nonlocal state
        options = [*choices, ("I", INSERT, _NEXT[state])]
        for letter, cost, then in sorted(options):
            if cost + (here if letter == "I" else after)[then] == here[state]:
                letters.append(letter)
                state = then
                return letter != "I"
        raise AssertionError("some edit is always as cheap as planned")

    for start in range(0, n, step):
        block = rows[start:start + step]
        costs = [stored[start + len(block)]]
        for row in reversed(block):
            costs.append(_before(row, costs[-1]))
        costs.reverse()
        for row, (here, after) in zip(block, itertools.pairwise(costs), strict=True):
            while not walk(here, _edits(*row, state), after):
                pass
    while _END[state]:
        walk(_END, (), _END)
    return int(stored[0][_START]), "".join(letters)


def repaired(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that are left after the edits."""
    rows, last = iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield role, text


def inspect(turns: list[tuple[int | None, str, str]]) -> dict:
    """The fields of ``repair_conversations`` for the rows of one conversation, in order."""
    seen: set[bytes] = set()
    rows, counts = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        letters = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not letters else "duplicate" if key in seen else
                 "truncated" if letters[-1] not in ".!?" else None)
        seen.add(key)
        if fault:
            counts[fault] += 1
        rows.append((role[:1], _FREE if not fault else _CUT if fault == "truncated" else _BAD))
    cost, edits = cheapest_edits(rows)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return counts | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in _LEGAL for (a, _), (b, _) in zip(rows, rows[1:])),
        "cost": cost, "audit": edits,
        "repaired": [{"role": r, "text": t} for r, t in repaired([t[1:] for t in turns], edits)]}


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_FIELDS = (f"conv_id long, {', '.join(name + ' long' for name in _COUNTS)}, audit string, "
           "repaired array<struct<role:string,text:string>>")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation.

    ``turns`` has conv_id, turn, role and text.  Rows count in order of turn,
    null first, then role and text; null roles and texts are one space, so such
    texts are blank.  A row's first fault counts: blank, duplicate of an earlier
    row, or truncated (its last visible character ends no sentence).  ``gaps`` are
    missing turn numbers and ``illegal`` neighbouring roles that cannot follow each
    other.  Rows without a conv_id are one conversation.

    Ids in ``conversations`` (conv_id) that have no turns get zeros and no edits.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
                        F.xxhash64("conv_id").alias("key"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            found: dict[int | None, list] = {}
            for conv_id, *turn in zip(*(table[name].to_pylist() for name in
                                        ("conv_id", "turn", "role", "text")), strict=True):
                found.setdefault(conv_id, []).append(tuple(turn))
            yield pa.RecordBatch.from_pylist([{"conv_id": i} | inspect(t) for i, t in found.items()],
                                             _schema())

    done = (rows.repartition("key").sortWithinPartitions("key", "conv_id", "turn", "role", "text")
            .mapInArrow(repair, _FIELDS))
    if conversations is None:
        return done
    every = conversations.select(F.col("conv_id").cast("long").alias("_every")).distinct()
    return (every.join(done, F.col("_every").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("_every").alias("conv_id"),
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired", F.array()).alias("repaired")))


def _schema() -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS],
                      ("audit", pa.string()), ("repaired", pa.list_(turn))])
