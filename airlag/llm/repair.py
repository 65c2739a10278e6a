"""Conversation structure repair: the cheapest edits that make speakers take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another speaker, or deleted, and empty turns inserted, each
at a cost; blank and repeated turns must go. Among the cheapest repairs the one whose string of edit
letters is least wins, so the result is unique.

The edits are found by branch and bound, depth first: partial repairs wait on a stack, the least cost
of the turns still to come bounds what they can reach, and one that costs more than the best whole
repair, or than another way to the same turn and speaker, is dropped. Long conversations are solved in blocks:
what follows a block depends only on who spoke last, so one partial repair for each possible last
speaker is carried on, and turns on which all of these agree are final and leave memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
BLOCK_TURNS = 32

# Who spoke last in a repaired conversation: nobody yet, or system, user or assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEEDED = (USER, USER, ASSISTANT, USER)  # who must speak next if a turn is inserted or given another speaker
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_COMPLETE = (NOBODY, ASSISTANT)
#: One last speaker becomes any other by a deleted and an inserted turn at most: costlier partial repairs cannot win.
_WORST_CHANGE = DELETE_COST + INSERT_COST

SCHEMA = "conv_id long, turn long, role_before string, fault string, edit string, role string, text string"


def cheapest_edits(turns: list[tuple[str, str | None]], last: int = NOBODY,
                   goals: tuple[int, ...] = _COMPLETE) -> tuple[int, str] | None:
    """(cost, edit letters) of the best repair of `turns` after speaker `last` that ends with one of `goals`.

    A turn is the first letter of its role and its fault. None if no repair ends so.
    """
    least = [0 if fault is None else TRUNCATED_COST if fault == TRUNCATED else DELETE_COST for _, fault in turns]
    to_come = list(accumulate(reversed(least), initial=0))[::-1]
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, last, 0, "")]
    while stack:
        place, speaker, cost, edits = stack.pop()
        if best and (cost + to_come[place], edits) > (best[0], best[1][: len(edits)]):
            continue
        if (known := reached.get((place, speaker))) and known <= (cost, edits):
            continue
        reached[place, speaker] = (cost, edits)
        if place == len(turns) and speaker in goals:
            best = min(best or (cost, edits), (cost, edits))
            continue
        needed = _NEEDED[speaker]
        ways = [(place, needed, cost + INSERT_COST, edits + INSERT)]
        if place < len(turns):
            initial, fault = turns[place]
            ways.append((place + 1, speaker, cost + DELETE_COST, edits + DELETE))
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED_COST * (fault == TRUNCATED)
                ways.append((place + 1, needed, cost + REROLE_COST, edits + REROLE))
                if (speaker, initial) in _KEPT:
                    ways.append((place + 1, _KEPT[speaker, initial], cost, edits + KEEP))
        stack += ways  # the likeliest way is tried first
    return best


class _Conversation:
    """The repair of one conversation whose turns arrive in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.speaker = conv_id, NOBODY
        self.waiting: list[tuple] = []  # turns whose edit is not final; the first `solved` are in all partial repairs
        self.solved = 0
        self.partial = {NOBODY: (0, "")}

    def solve(self, end: bool) -> Iterator[tuple]:
        """Carry the partial repairs over the turns that have arrived; yield the edited turns that are final."""
        block = [((role or "")[:1], fault) for _, role, fault, _ in self.waiting[self.solved:]]
        found: dict[int, tuple[int, str]] = {}
        for last, (cost, edits) in self.partial.items():
            for goals in [_COMPLETE] if end else [(NOBODY,), (SYSTEM,), (USER,), (ASSISTANT,)]:
                if way := cheapest_edits(block, last, goals):
                    way = (cost + way[0], edits + way[1])
                    found[goals[-1]] = min(found.get(goals[-1], way), way)
        limit = min(cost for last, (cost, _) in found.items() if last in (USER, ASSISTANT)) + _WORST_CHANGE
        found = {last: way for last, way in found.items() if way[0] <= limit}
        self.solved = len(self.waiting)
        low, high = min(e for _, e in found.values()), max(e for _, e in found.values())
        final = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        self.partial = {last: (cost, edits[final:]) for last, (cost, edits) in found.items()}
        done = 0
        for edit in low[:final]:
            turn, role_before, fault, text = (None, None, None, "") if edit == INSERT else self.waiting[done]
            done += edit != INSERT
            role = role_before
            if edit == KEEP:
                self.speaker = _KEPT[self.speaker, role[:1]]
            elif edit == DELETE:
                role = text = None
            else:
                self.speaker = _NEEDED[self.speaker]
                role = _NAMES[self.speaker]
            yield self.conv_id, turn, role_before, fault, edit, role, text
        self.waiting, self.solved = self.waiting[done:], self.solved - done


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns of whole conversations; the batches are sorted by conversation and place."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *((c, pa.string()) for c in
                                                                        ("role_before", "fault", "edit", "role", "text"))])
    now = None
    for batch in batches:
        out: list[tuple] = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                out += now.solve(end=True) if now else ()
                now = _Conversation(conv_id)
            elif len(now.waiting) - now.solved >= BLOCK_TURNS:
                out += now.solve(end=False)
            now.waiting.append(turn)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*now.solve(end=True)), schema)], schema=schema)


def first_fault(text: str = "text", repeated: str = "repeated") -> Column:
    """The first fault of a turn: blank, a duplicate, or truncated (it does not end a sentence); null if it has none."""
    return (F.when(~F.col(text).rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col(repeated), DUPLICATE)
            .when(~F.col(text).rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted turns, each conversation in order and in one partition.

    `turns` has conv_id (never null), turn, role and text; other columns are ignored. Turns are taken
    by `turn`, nulls first, equal ones by role and text; null roles and texts count as empty. Returned are
    conv_id, turn, role_before and fault as found, edit (K kept, R other speaker, D deleted, I
    inserted), and role and text after the repair, null for deleted turns. A conversation is one
    sequence, so one task repairs it, but it never holds more than the turns not yet final.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # Both orders keep a conversation where it is, so texts are shuffled once.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    ordered = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    return ordered.select("conv_id", "turn", "role", first_fault().alias("fault"), "text").mapInArrow(_edit, SCHEMA)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Report:
    """Counts and digests of one conversation, whose edited turns are added in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.edits, self.text = conv_id, [], hashlib.sha256()
        self.counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
        self.last_turn = self.speaker = None
        self.line_end = ""

    def add(self, turn: int | None, role_before: str | None, fault: str | None, edit: str, role: str, text: str) -> None:
        counts = self.counts
        if edit != INSERT:
            counts["illegal"] += self.speaker is not None and self.speaker + role_before[:1] not in ("su", "ua", "au")
            self.speaker = role_before[:1]
        if turn is not None and turn != self.last_turn:
            # Numbers left out between this turn and the one before it.
            counts["gaps"] += 0 if self.last_turn is None else turn - self.last_turn - 1
            self.last_turn = turn
        if fault:
            counts[fault] += 1
        counts["cost"] += _COSTS[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        if edit != DELETE:
            self.text.update(f"{self.line_end}{role}:{text}".encode())
            self.line_end = "\n"
        self.edits.append(edit)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.text.hexdigest()}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Report(conv_id)
            now.add(*turn)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()])


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of `turns`: its faults, the cost and letters of its edits, and its repaired text's digest.

    gaps counts the turn numbers missing between the first and the last; illegal the neighbouring
    turns as found whose speakers do not follow each other. The digest is the SHA-256 of the lines
    `role:text`. Conversations (conv_id) of `conversations` that have no turn get zeros, no edits and
    the digest of an empty text.
    """
    # The repaired turns are still in order, so they are read as they come, without another shuffle.
    reports = repair_conversations(turns).mapInArrow(_reports, REPORT)
    if conversations is None:
        return reports
    nothing = {name: 0 for name in reports.columns[1:7]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(reports, "conv_id", "left").fillna(nothing)
