"""Repair of conversations whose turns are empty, repeated, cut off or in the wrong order of roles.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. The cheapest edits that lead there are found turn by turn
(Viterbi): for each role that could have come last, the best way so far survives.
Survivors form a tree of edits with pointers back and a count of the ways that go on
from each. As soon as all survivors share an edit it is final, is given out and
leaves memory, so a conversation of any length streams through one task. Only
turns whose edits are still open are held; of equally cheap ways the one whose
edits come first in the alphabet wins, however far back the two part.

Edits are K (keep), R (change the role to user or assistant), D (delete) and I
(insert an empty turn). Turns stand in the order of their number, missing numbers
first, then by role and text. A missing role or text counts as one space, which is
no known role and a blank text. Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.tables import broadcast_if_small, written

SPACES = " \t\n\x0b\f\r"
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Roles that may follow each last role; the first letter stands for the role, "" for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = {"": "", "s": "II", "u": "I", "a": ""}
NEW_ROLES = {"u": "user", "a": "assistant"}
#: From any last role, every way that is open to another one can be followed for at most this much more.
LEAD = 2 * INSERT
HELD_ROWS = 256
BATCH_ROWS, BATCH_CHARS = 2_000, 2_000_000


class Edit(NamedTuple):
    before: int
    letters: str


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    illegal: bool
    gap: int


class Node:
    """An edit of one turn (with insertions before it), the edits before it, and how many ways go on from it."""

    __slots__ = ("before", "edit", "turn", "ways")

    def __init__(self, before: Node | None, edit: Edit | None, turn: Turn | None):
        self.before, self.edit, self.turn, self.ways = before, edit, turn, 0


def _inserted(last: str, number: int) -> str:
    for _ in range(number):
        last = "a" if last == "u" else "u"
    return last


@lru_cache(None)
def advance(survivors: tuple[tuple[str, int], ...], role: str, fault: str | None) -> tuple[tuple, tuple[Edit, ...]]:
    """One turn further: the new survivors and the edit that leads to each.

    Survivors are pairs of last role and cost above the least, in the order of their edits.
    All of them end with an edit of the same turn, so none is the beginning of another and
    this order also decides between ways that go on from them.
    """
    best: dict[str, tuple] = {}
    for before, (start, cost) in enumerate(survivors):
        for number in range(3):
            last = _inserted(start, number)
            ways = [(DELETE, "D", last)]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED if fault == "truncated" else 0
                ways += [(more, "K", role)] if role and role in FOLLOWS[last] else []
                ways += [(more + RENAME, "R", to) for to in FOLLOWS[last] if to in NEW_ROLES]
            for paid, letter, to in ways:
                way = (cost + number * INSERT + paid, before, "I" * number + letter)
                best[to] = min(best.get(to, way), way)
    least = min(best.values())[0]
    kept = sorted((way[1:], to, way[0] - least) for to, way in best.items() if way[0] <= least + LEAD)
    return tuple((to, cost) for _, to, cost in kept), tuple(Edit(*way) for way, _, _ in kept)


class Repair:
    """The open edits of one conversation."""

    def __init__(self):
        self.survivors, self.root = (("", 0),), Node(None, None, None)
        self.tips, self.last, self.held, self.limit = [self.root], "", 0, HELD_ROWS

    def add(self, turn: Turn) -> Iterator[tuple]:
        """Take the next turn; gives out the edits that have become final."""
        role = turn.role[:1] if turn.role[:1] in FOLLOWS else ""
        self.survivors, edits = advance(self.survivors, role, turn.fault)
        tips = [Node(self.tips[edit.before], edit, turn) for edit in edits]
        for node in tips:
            node.before.ways += 1
        for node in self.tips:
            while not node.ways and node is not self.root:
                node = node.before
                node.ways -= 1
        self.tips, self.held = tips, self.held + 1
        if self.held >= self.limit:
            yield from self.settle(tips[0])
            self.limit = max(HELD_ROWS, 2 * self.held)

    def finish(self) -> Iterator[tuple]:
        """The edits that were still open, after the last turn."""
        ends = [(cost + INSERT * len(ENDS[last]), number) for number, (last, cost) in enumerate(self.survivors)]
        number = min(ends)[1]
        yield from self.settle(self.tips[number], to_the_end=True)
        yield from self.apply(ENDS[self.last], None)

    def settle(self, tip: Node, to_the_end: bool = False) -> Iterator[tuple]:
        """The edits on the way to ``tip`` that all survivors share, or all of them."""
        way = []
        while tip is not self.root:
            way.append(tip)
            tip = tip.before
        while way and (self.root.ways == 1 or to_the_end):
            self.root = way.pop()
            self.root.before = None
            self.held -= 1
            yield from self.apply(self.root.edit.letters, self.root.turn)

    def apply(self, letters: str, turn: Turn | None) -> Iterator[tuple]:
        for letter in letters:
            if letter == "K":
                self.last = turn.role[:1]
            elif letter != "D":
                self.last = _inserted(self.last, 1)
            if letter == "I":
                yield letter, INSERT, None, NEW_ROLES[self.last], "", None, False, 0
            else:
                cost = {"D": DELETE, "K": 0, "R": RENAME}[letter]
                cost += TRUNCATED if letter != "D" and turn.fault == "truncated" else 0
                yield letter, cost, turn.turn, NEW_ROLES[self.last] if letter == "R" else turn.role, *turn[2:]


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """conv_id and turn of each row, in the order of the rows."""
    conversation, before = object(), None
    for batch in batches:
        for conv_id, number, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                conversation, before, known = conv_id, None, None
            if before and fault != "blank" and (before.role, before.text) == (role, text):
                fault = "duplicate"
            gap = max(number - known - 1, 0) if number is not None and known is not None else 0
            illegal = before is not None and before.role[:1] + role[:1] not in ("su", "ua", "au")
            before, known = Turn(number, role, text, fault, illegal, gap), number
            yield conv_id, before


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conversation, repair, step = None, None, 0
    for conv_id, turn in _turns(batches):
        if repair is None or conv_id != conversation:
            for edit in repair.finish() if repair else ():
                yield conversation, step, *edit
                step += 1
            conversation, repair, step = conv_id, Repair(), 0
        for edit in repair.add(turn):
            yield conversation, step, *edit
            step += 1
    for edit in repair.finish() if repair else ():
        yield conversation, step, *edit
        step += 1


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text])
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is not None:
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                            ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
                            ("illegal", pa.bool_()), ("gap", pa.int64())])
        yield from _in_batches(_edits(chain([first], batches)), schema, 6)


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``: blank, duplicate (role and text of a lower turn), truncated or none.

    Repeats within one turn number are left to the reader of the ordered rows. Only
    turns that do repeat a lower one are looked up, so no conversation is gathered here.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    number = F.coalesce("turn", F.lit(-(1 << 63)))
    digest = F.unhex(F.sha2(F.concat("role", F.lit("\n"), "text"), 256))
    repeats = (rows.select(F.col("conv_id").alias("repeat_id"), digest.alias("digest"), number.alias("number")).groupBy("repeat_id", "digest")
               .agg(F.min("number").alias("first"), F.max("number").alias("last")).filter("first < last"))
    repeats = broadcast_if_small(written(repeats, "repeated-turns"))
    kept = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(kept == "", "blank").when(F.col("first") < number, "duplicate")
             .when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.join(repeats, F.col("conv_id").eqNullSafe(F.col("repeat_id")) & (digest == F.col("digest")), "left")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, in order within each partition.

    Returns conv_id, step (from 0), edit, cost, turn, role and text after the edit (of
    deleted turns as they were), fault, illegal (the role may not follow the one before
    it) and gap (numbers missing before this turn). The repaired conversation is what
    stands in the rows other than D.
    """
    schema = StructType([turns.schema["conv_id"]])
    for name, kind in [("step", "long"), ("edit", "string"), ("cost", "long"), ("turn", "long"), ("role", "string"), ("text", "string"),
                       ("fault", "string"), ("illegal", "boolean"), ("gap", "long")]:
        schema.add(name, kind)
    return (find_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, schema))


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, counts, letters, digest = None, None, [], None

    def row() -> pa.RecordBatch:
        columns = [pa.array([conversation], kind), *(pa.array([n], pa.int64()) for n in counts), ["".join(letters)], [digest.hexdigest()]]
        return pa.record_batch(columns, names=SUMMARY)

    for batch in batches:
        kind = batch.column(0).type
        for conv_id, step, edit, cost, _, role, text, fault, illegal, gap in zip(*(column.to_pylist() for column in batch.columns)):
            if step == 0:
                if counts:
                    yield row()
                conversation, counts, letters, digest, joint = conv_id, [0] * 6, [], hashlib.sha256(), ""
            for i, n in enumerate((gap, fault == "blank", fault == "duplicate", fault == "truncated", illegal, cost)):
                counts[i] += n
            letters.append(edit)
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
    if counts:
        yield row()


SUMMARY = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of :func:`repair_conversations`, which must not be reordered.

    Numbers of missing turns, of turns with each fault and of neighbours with illegal
    roles, the cost and letters of the edits, and the SHA-256 of the repaired turns as
    lines of role, colon and text.
    """
    schema = StructType([edits.schema["conv_id"]])
    for name in SUMMARY[1:]:
        schema.add(name, "string" if name in ("audit", "repaired_sha256") else "long")
    return edits.mapInArrow(_summary, schema)
