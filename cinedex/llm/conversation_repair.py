"""Repair the turn structure of conversations at the least cost, by depth-first branch and bound.

A conversation is in order if it is empty, or if an optional system turn is followed by one or more exchanges of a user
turn and an assistant turn. Each turn is kept (cost 0), given the role user or assistant (R, 2) or deleted (D, 3), and empty
user and assistant turns can be inserted anywhere (I, 2). A turn that stays although its text is cut off costs 1 more.
Blank turns and repetitions of earlier turns must go. The edits are returned as a string of their initials, the audit; of
equally cheap ones, the first in ASCII order is taken.

The search runs on a segment of the conversation at a time, for each state in which a segment can begin and end; the best
way through all segments follows from that exactly. So a conversation of any length passes through one task as a sorted
stream, with one segment of its texts in memory besides its audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns searched at once.
SEGMENT_TURNS = 12

# What is wrong with a turn, by the first fault that applies.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# How far the repaired turns have come: nothing yet, a system turn, a user turn, a whole exchange.
START, OPENED, ASKED, ANSWERED = range(4)
# The state after a turn of a role (its initial), where that role is allowed.
_NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
_COMPLETE = (START, ANSWERED)
_ROLES = {"u": "user", "a": "assistant"}

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and the digest of the repaired turns.

    `turns` has conv_id, turn, role and text. Turns are taken by number, nulls first, then by role and text. A null role or text
    counts as one space. `gaps` counts turn numbers missing between the first and the last; `illegal` counts neighbours that are not
    system-user, user-assistant or assistant-user. `conversations` (conv_id) names further conversations to report, which may
    have no turns: all their counts are 0 and the audit is empty. Rows without conv_id form one conversation.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        missing = conversations.select("conv_id").distinct()
        rows = rows.unionByName(missing, allowMissingColumns=True)  # a row without role and text stands for no turn
    in_order = [F.asc_nulls_first(c) for c in ("turn", "role", "text")]
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    # One exchange by conversation serves the search for repetitions, too.
    rows = (rows.repartition("conv_id").withColumn("fault", _fault(F.col("text"), repeated))
            .sortWithinPartitions(F.asc_nulls_first("conv_id"), *in_order))
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "fault").mapInArrow(_repair_sorted, RESULT)


def _fault(text: Column, repeated: Column) -> Column:
    # \z, as $ would also match before a last line break.
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, DUPLICATE)
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))


# ------------------------------------------------------------------ search

def _choices(state: int, initial: str, fault: int) -> list[tuple[int, str, int, int]]:
    """(cost, edit, turns taken, next state) of the edits that are possible before or on a turn, cheapest first."""
    out = [(3, "D", 1, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = int(fault == TRUNCATED)
        if initial in _NEXT[state]:
            out.append((extra, "K", 1, _NEXT[state][initial]))
        out += [(2 + extra, "R", 1, _NEXT[state][role]) for role in _ROLES if role in _NEXT[state]]
    return sorted(out + _insertions(state))


def _insertions(state: int) -> list[tuple[int, str, int, int]]:
    return [(2, "I", 0, _NEXT[state][role]) for role in _ROLES if role in _NEXT[state]]


def _least_costs(turns: tuple[tuple[str, int], ...]) -> list[list[int]]:
    """For each state, a cost that the turns from each one on need at least.

    Each turn has a least cost of its own. Two turns of one role that meet once the faulty ones are gone need a change or an
    insertion besides; pairs that share no turn add up. So does a first turn whose role the state does not allow.
    """
    size = len(turns)
    own, pairs, following, systems = [0] * (size + 1), [0] * (size + 2), [size] * (size + 1), [False] * (size + 1)
    for at in range(size - 1, -1, -1):
        initial, fault = turns[at]
        own[at], pairs[at], following[at], systems[at] = own[at + 1], pairs[at + 1], following[at + 1], systems[at + 1]
        if fault in (BLANK, DUPLICATE):
            own[at] += 3
            continue
        own[at] += int(fault == TRUNCATED) + 2 * (initial not in _ROLES)
        systems[at] |= initial == "s"
        after = following[at]
        if after < size and initial in _ROLES and turns[after][0] == initial:
            pairs[at] = max(pairs[at], pairs[after + 1] + 2)
        following[at] = at
    out = []
    for state in range(4):
        barred = "u" if state == ASKED else "a"
        first = [2 + pairs[n + 1] if n < size and turns[n][0] == barred else 0 for n in following]
        # Only the first turn of all can stay a system turn.
        out.append([own[at] + max(pairs[at], first[at]) - 2 * (state == START and systems[at]) for at in range(size + 1)])
    return out


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[tuple[str, int], ...], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """(cost, audit) of the best edits that lead from the state `start` to one of `ends` through turns of (initial, fault).

    Depth first with an explicit stack. A prefix of edits is given up if its cost and the least cost of all further turns
    exceed the best whole solution so far, or if its node (turns taken, state) was reached by a better prefix. Of two prefixes
    of equal cost at one node neither begins with the other, so the smaller stays smaller whatever follows.
    """
    least = _least_costs(turns)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, state = stack.pop()
        if best is not None and (cost + least[state][at], audit) >= best:
            continue
        known = reached.get((at, state))
        if known is not None and known <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(turns):
            if state in ends:
                best = cost, audit
            choices = _insertions(state)
        else:
            choices = _choices(state, *turns[at])
        for more, edit, taken, after in reversed(choices):
            stack.append((cost + more, audit + edit, at + taken, after))
    return best


# ------------------------------------------------------------------ streaming

class _Conversation:
    """The best repairs of the turns so far, one for each state they can end in, and the counts of faults."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.ways = {START: (0, "", hashlib.sha256(), True)}  # cost, audit, digest of the repaired turns, none yet
        self.segment: list[tuple[str, str, int]] = []
        self.faults = [0] * 4
        self.illegal = self.numbers = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.numbers += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        initial = role[:1]
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        self.faults[fault] += 1
        if len(self.segment) == SEGMENT_TURNS:
            self._advance([(end,) for end in range(4)])
        self.segment.append((role, text, fault))

    def _advance(self, ends: list[tuple[int, ...]]) -> None:
        """Lead the repairs through the segment, to the best one for each group of final states."""
        codes, ways = tuple((role[:1], fault) for role, _, fault in self.segment), {}
        for group in ends:
            found = []
            for start, (cost, audit, _, _) in self.ways.items():
                edits = cheapest_edits(codes, start, group)
                if edits is not None:
                    found.append((cost + edits[0], audit + edits[1], start, edits[1]))
            if found:
                cost, audit, start, edits = min(found)
                ways[group[0]] = cost, audit, *self._written(start, edits)
        self.ways, self.segment = ways, []

    def _written(self, state: int, edits: str) -> tuple:
        digest, empty = self.ways[state][2].copy(), self.ways[state][3]
        turns = iter(self.segment)
        for edit in edits:
            role, text = next(turns)[:2] if edit != "I" else ("", "")
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else next(r for r in _ROLES if r in _NEXT[state])
            state = _NEXT[state][initial]
            line = f"{role if edit == 'K' else _ROLES[initial]}:{text}"
            digest.update((line if empty else "\n" + line).encode())
            empty = False
        return digest, empty

    def result(self) -> tuple:
        self._advance([_COMPLETE])
        cost, audit, digest, _ = self.ways[START]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, cost, audit,
                digest.hexdigest())


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RESULT.split(", ")]
    types = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    current, done = None, []
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            if role is not None:
                current.add(turn, role, text, fault)
        if done:
            yield table(done)
            done = []
    if current is not None:
        yield table([current.result()])
