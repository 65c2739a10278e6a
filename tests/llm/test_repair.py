"""Conversation repair against dynamic programming over all edits, and on odd rows. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from airlag.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def all_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The least (cost, edit letters) over every repair, kept for each last speaker turn by turn."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def offer(table, speaker, cost, edits):
        table[speaker] = min(table.get(speaker, (cost, edits)), (cost, edits))

    def with_inserted(table):
        for _ in range(2):
            for speaker, (cost, edits) in list(table.items()):
                offer(table, following[speaker][-1], cost + 3, edits + "I")
        return table

    for initial, fault in turns:
        new: dict[str, tuple[int, str]] = {}
        for speaker, (cost, edits) in with_inserted(best).items():
            offer(new, speaker, cost + 4, edits + "D")
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                offer(new, following[speaker][-1], cost + more + 3, edits + "R")
                if initial in following[speaker]:
                    offer(new, initial, cost + more, edits + "K")
        best = new
    return min(way for speaker, way in with_inserted(best).items() if speaker in ("", "a"))


def test_cheapest_edits_match_all_edits():
    pick = random.Random(5)
    for n in range(400):
        turns = [(pick.choice("sua" if n % 3 else "suax"), pick.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(n % 33)]
        assert repair.cheapest_edits(turns) == all_edits(turns)


@pytest.fixture(scope="module")
def conversations(spark):
    """Conversations of 1 to 300 turns with every fault, in mixed order, and a column the repair does not know."""
    pick, rows = random.Random(8), []
    for conv in range(60):
        texts = [f"Say {i}." for i in range(300)]
        for turn in range(pick.choice([1, 2, 5, 8, 40, 300])):
            role = ROLES["ua"[turn % 2] if pick.random() < 0.85 else pick.choice("suax")]
            text = pick.choice([texts[turn]] * 12 + [texts[max(0, turn - 2)], "", " \n", "cut off", "Yes! \t", None])
            rows.append((conv, turn + turn // 20, role, text, "x"))
    pick.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(7)


def test_reports_match_a_plain_reading(spark, conversations):
    found = {r["conv_id"]: r.asDict() for r in repair.repair_reports(conversations).collect()}
    turns = {}
    for r in sorted(conversations.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"] or ""))
    assert set(found) == set(turns)
    for conv, rows in turns.items():
        faults, seen = [], set()
        for _, role, text in rows:
            end = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, edits = all_edits([(role[0], fault) for (_, role, _), fault in zip(rows, faults)])
        lines, left, speaker = [], list(rows), ""
        for edit in edits:
            _, role, text = (0, "", "") if edit == "I" else left.pop(0)
            if edit != "D":
                speaker = role[0] if edit == "K" else "a" if speaker == "u" else "u"
                lines.append(f"{ROLES[speaker]}:{text}")
        numbers = [turn for turn, _, _ in rows]
        initials = [role[0] for _, role, _ in rows]
        assert found[conv] == {
            "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)),
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_repaired_turns_of_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 0, "assistant", "Second."), (1, 0, "assistant", "Second."), (2, 5, None, None),
            (3, 0, "assistant", "Alone."), (4, 0, "system", "Rules."), (4, 1, "assistant", "cut")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for r in repair.repair_conversations(turns).collect():
        found.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert found == {1: [("K", "user", "First."), ("K", "assistant", "Second."), ("D", None, None)], 2: [("D", None, None)],
                     3: [("I", "user", ""), ("K", "assistant", "Alone.")],
                     4: [("K", "system", "Rules."), ("I", "user", ""), ("K", "assistant", "cut")]}
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    empty = {r["conv_id"]: r for r in repair.repair_reports(turns, ids).collect()}
    assert set(empty) == {1, 9} and empty[9]["audit"] == "" and empty[9]["cost"] == empty[9]["gaps"] == 0
    assert repair.repair_reports(turns.limit(0)).count() == 0
