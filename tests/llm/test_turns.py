"""Repaired conversations against a search over all edits. All chat turns here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from panelcast.llm import turns

NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Counts, cost, edits and digest of the rows (turn, role, text) of one conversation."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(row, last, inserted):
        ways = [(0, "", ())] if row == len(rows) and last in ("", "a") else []

        def way(cost, letter, turn, after):
            if after:
                ways.append((cost + after[0], letter + after[1], turn + after[2]))
        if inserted < 3:
            to = "a" if last == "u" else "u"
            way(5, "I", ((NAMES[to], ""),), best(row, to, inserted + 1))
        if row < len(rows):
            _, role, text = rows[row]
            way(2, "D", (), best(row + 1, last, 0))
            if faults[row] in (None, "truncated"):
                more = 5 if faults[row] else 0
                if role and role[0] in FOLLOWS[last]:
                    way(more, "K", ((role, text),), best(row + 1, role[0], 0))
                for to in set(FOLLOWS[last]) & set(NAMES):
                    way(more + 1, "R", ((NAMES[to], text),), best(row + 1, to, 0))
        return min(ways, default=None)

    numbers = {n for n, _, _ in rows if n is not None}
    cost, letters, repaired = best(0, "", 0)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["a.", "b!", "c", "d", "", None, " \n", "e? ", "é. ", "g.", "h.", "i.", "j."]
    turn = lambda size: (rng.choice([None, *range(size + 3)]), rng.choice(roles), rng.choice(texts))
    out = {i or None: [turn(size) for _ in range(size)] for i in range(400) for size in [rng.choice([1, 2, 5, 12, 30])]}
    out[1000] = [(i, "assistant", f"{i}.") for i in range(1500)]
    out[1001] = [(0, "user", "long text " * 300_000 + "."), (1, "assistant", "yes.")]
    return out


def test_cheapest_edits(spark, conversations):
    rows = [(i, *turn, 1, "x") for i, turns_of in conversations.items() for turn in turns_of]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, step int, fault string").repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in turns.summarise_repairs(turns.repair_conversations(table)).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        rows = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in rows]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        if len(rows) < 100:
            assert found[conv_id] == cheapest(rows)
    assert found[1000][5] == 750 and len(found[1000][6]) == 1500


def test_open_edits_leave_memory():
    """Survivors of a sound conversation soon share an edit, however long it gets."""
    repair, done = turns.Repair(), 0
    for i in range(20_000):
        done += sum(1 for _ in repair.add(turns.Turn(i, ("user", "assistant")[i % 2], f"{i}.", None, False, 0)))
        assert repair.held <= turns.HELD_ROWS
    assert done + sum(1 for _ in repair.finish()) == 20_000


def test_edit_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 4, "user", "")], "conv_id long, turn long, role string, text string")
    rows = turns.repair_conversations(table).collect()
    assert [(r.step, r.edit, r.cost, r.turn, r.role, r.text, r.fault, r.illegal, r.gap) for r in rows] == [
        (0, "K", 0, 0, "user", "Hi.", None, False, 0), (1, "R", 1, 1, "assistant", "Hello.", None, True, 0), (2, "D", 2, 4, "user", "", "blank", True, 2)]
    assert turns.summarise_repairs(turns.repair_conversations(table.filter("false"))).count() == 0
