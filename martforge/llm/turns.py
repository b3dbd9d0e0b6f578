"""Conversation structure repair: the cheapest edits that make the roles alternate.

A conversation is in order if it is empty, or an optional system turn is followed by one or
more pairs of a user and an assistant turn. A depth-first search tries the edits turn by turn.
It leaves prefixes that another prefix can match at lower cost, and those that can't beat the
best complete repair even if the remaining turns cost as little as possible.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
BLOCK = 32

# The state of a prefix is the initial of its last role. This is the role that a new turn gets there.
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
KEEPS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# What a prefix in the inner state needs at most to go on like one in the outer state.
CATCH_UP = {
    "": {"": 0, "s": 2 * INSERT, "u": INSERT + DELETE, "a": DELETE},
    "s": {"": 0, "s": 0, "u": INSERT, "a": 0},
    "u": {"": INSERT, "s": INSERT, "u": 0, "a": INSERT},
    "a": {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0},
}

Prefixes = dict[str, tuple[int, str]]


class Turn(NamedTuple):
    role: str
    text: str
    fault: str

    def least_cost(self) -> int:
        """What this turn costs in every repair."""
        if self.fault in ("blank", "duplicate"):
            return DELETE
        wrong_role = REROLE * (self.role[:1] not in ("s", "u", "a"))
        return min(DELETE, wrong_role + TRUNCATED * (self.fault == "truncated"))

    def edits(self, state: str) -> Iterator[tuple[str, int, str]]:
        """Edits of this turn behind a prefix: letter, cost and new state, the likeliest last."""
        yield "D", DELETE, state
        if self.fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (self.fault == "truncated")
            yield "R", REROLE + extra, NEXT_ROLE[state][0]
            if self.role and self.role[0] in KEEPS[state]:
                yield "K", extra, self.role[0]


def find_faults(rows: list[tuple[str, str]]) -> list[Turn]:
    """Name the first fault of each turn: blank, duplicate, truncated, or none."""
    seen, turns = set(), []
    for role, text in rows:
        content = text.strip(BLANKS)
        if not content:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if content[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append(Turn(role, text, fault))
    return turns


def is_worse(table: Prefixes, state: str, cost: int) -> bool:
    """Whether another prefix can go on in the same ways and still cost less."""
    return any(other + CATCH_UP[state][name] < cost for name, (other, _) in table.items())


def search(turns: list[Turn], prefixes: Prefixes, last: bool) -> Prefixes:
    """Continue prefixes over some turns and return the cheapest one in each state.

    For the last turns of a conversation, return only the cheapest complete repair. Of equally
    cheap ones, that with the smallest audit (the letters of its edits) is returned.
    """
    rest = [0]
    for turn in reversed(turns):
        rest.append(rest[-1] + turn.least_cost())
    rest.reverse()
    best: list[Prefixes] = [{} for _ in rest]
    incumbent = (inf, "")
    end = ""
    stack = [(0, state, cost, audit) for state, (cost, audit) in prefixes.items()]
    while stack:
        place, state, cost, audit = stack.pop()
        table = best[place]
        if cost + rest[place] > incumbent[0] or table.get(state, (inf, "")) <= (cost, audit) or is_worse(table, state, cost):
            continue
        table[state] = (cost, audit)
        if place == len(turns) and last and state in COMPLETE and (cost, audit) < incumbent:
            incumbent, end = (cost, audit), state
        stack.append((place, NEXT_ROLE[state][0], cost + INSERT, audit + "I"))
        if place < len(turns):
            stack.extend((place + 1, new, cost + extra, audit + edit) for edit, extra, new in turns[place].edits(state))
    if last:
        return {end: incumbent}
    return {state: prefix for state, prefix in best[-1].items() if not is_worse(best[-1], state, prefix[0])}


def apply_edits(turns: Iterator[Turn], audit: str, state: str, repaired: list[dict[str, str]]) -> str:
    """Add the repaired turns to a list and return the state behind them."""
    for edit in audit:
        turn = next(turns) if edit != "I" else Turn("", "", "")
        if edit != "D":
            role = turn.role if edit == "K" else NEXT_ROLE[state]
            repaired.append({"role": role, "text": turn.text})
            state = role[0]
    return state


def cheapest_repair(turns: list[Turn]) -> tuple[int, str, list[dict[str, str]]]:
    """Cost, audit and repaired turns of a conversation.

    A long conversation is searched in blocks. Edits that all remaining prefixes have in common
    are settled, so that the audits in comparison stay short.
    """
    prefixes: Prefixes = {"": (0, "")}
    settled, repaired, state = [], [], ""
    unsettled = iter(turns)
    for start in range(0, max(1, len(turns)), BLOCK):
        prefixes = search(turns[start : start + BLOCK], prefixes, start + BLOCK >= len(turns))
        common = os.path.commonprefix([audit for _, audit in prefixes.values()])
        state = apply_edits(unsettled, common, state, repaired)
        settled.append(common)
        prefixes = {name: (cost, audit[len(common) :]) for name, (cost, audit) in prefixes.items()}
    (cost, _), = prefixes.values()
    return cost, "".join(settled), repaired


def missing_turns(numbers: list[int | None]) -> int:
    """Turn numbers that are missing between the smallest and the largest one."""
    known = {number for number in numbers if number is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired array<struct<role: string, text: string>>"
)
_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, group in groupby(_rows(batches), itemgetter(0)):
        rows = list(group)
        turns = find_faults([(role, text) for _, _, role, text in rows])
        faults = [turn.fault for turn in turns]
        initials = [turn.role[:1] for turn in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, repaired = cheapest_repair(turns)
        counts = [missing_turns([row[1] for row in rows]), *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost]
        columns = [pa.array([count], pa.int64()) for count in (conv_id, *counts)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([audit]), pa.array([repaired], _REPAIRED)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"],
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Report the faults of each conversation and repair its order of roles at the lowest cost.

    Takes `conv_id, turn, role, text`; other columns are ignored. Keeping a turn is free. Giving
    it the role user or assistant costs 3, deleting it 4, inserting an empty one 3, and leaving
    a truncated text 3. Blank and duplicate turns must go. Returns for each `conv_id`:
    - `gaps`: turn numbers missing between the first and the last;
    - `blank`, `duplicate`, `truncated`: turns by their first fault. Blank has only white space,
      a duplicate's role and text occurred before, and truncated has no full stop, exclamation
      or question mark at its end;
    - `illegal`: neighbouring turns whose roles may not follow each other;
    - `cost` and `audit`: the edits as letters (Keep, Rerole, Delete, Insert); of equally cheap
      repairs, the one whose audit sorts first;
    - `repaired`: the turns after the repair.

    Turns are ordered by `turn` (NULL first), then role and text. A NULL role or text counts as
    one space. Rows without a `conv_id` are left out; an empty table gives no rows. A worker
    holds one conversation at a time.
    """
    space = F.lit(" ")
    ordered = (
        turns.where(F.col("conv_id").isNotNull())
        .select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
            F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(_repair, _SCHEMA)
