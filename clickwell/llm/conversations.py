"""Repair of conversations whose turns were damaged on the way.

A repaired conversation is empty or has an optional system turn, followed by user and
assistant turns in alternation.  Each turn can be kept, given another role or deleted, and
empty turns can be inserted.  The cheapest edits are the shortest way through an acyclic graph
whose nodes are the turns read so far and the latest role written.  An edit's weight is one
whole number: its cost is in the high digits, its letter in the low digit of its place in the
audit, and digits not yet used are zero.  So the smallest sum is the lowest cost and, among
equal costs, the first audit in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
#: Audit letters in alphabetical order: delete, insert, keep, new role.  Their digits are 1 to 4.
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
#: Roles by their initials, and the initials that may follow each; the empty one is the start.
ROLES = {"u": "user", "a": "assistant"}
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")

#: Turns whose edits are summed in one number.  It has room for an insertion before and after each.
TURNS = 32
PLACES = 2 * TURNS + 1
BITS = 3
RANK_SHIFT = BITS * PLACES
COST_SHIFT = RANK_SHIFT + BITS
TO_LETTERS = str.maketrans("1234", LETTERS)


class Turn(NamedTuple):
    role: str
    text: str
    #: Blank and repeated turns have to go.
    must_go: bool
    truncated: bool


class Written(NamedTuple):
    """What the cheapest edits up to a node have written."""

    cost: int
    audit: tuple
    digest: object
    turns: tuple
    empty: bool


def _weight(cost: int, letter: str, place: int) -> int:
    return cost << COST_SHIFT | LETTERS.index(letter) + 1 << BITS * (PLACES - 1 - place)


def _with_insertions(nodes: dict[str, tuple[int, int]]) -> list[tuple[str, int, int]]:
    """The nodes and those one insertion further; two in a row never pay."""
    found = [(state, *node) for state, node in nodes.items()]
    for state, (weight, place) in nodes.items():
        found += [(role, weight + _weight(INSERT_COST, "I", place), place + 1) for role in FOLLOWERS[state] if role in ROLES]
    return found


def _cheapest(turns: list[Turn], nodes: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """The least weight, and the audit's length, for each role that can be the latest after ``turns``."""
    for turn in turns:
        after: dict[str, tuple[int, int]] = {}
        extra = TRUNCATED_COST * turn.truncated
        for state, weight, place in _with_insertions(nodes):
            edits = [(state, _weight(DELETE_COST, "D", place))]
            if not turn.must_go:
                for role in FOLLOWERS[state]:
                    if turn.role[:1] == role:
                        edits.append((role, _weight(extra, "K", place)))
                    if role in ROLES:
                        edits.append((role, _weight(ROLE_COST + extra, "R", place)))
            for role, more in edits:
                if role not in after or weight + more < after[role][0]:
                    after[role] = weight + more, place + 1
        nodes = after
    return nodes


class Conversation:
    """Reads a conversation turn by turn, in memory that doesn't grow with its texts."""

    def __init__(self, with_turns: bool):
        self.with_turns = with_turns
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.number = self.last_role = None
        self.numbers = 0
        self.turns: list[Turn] = []
        self.states = [""]
        self.written = {"": Written(0, (), hashlib.sha256(), (), True)}

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        """The next turn by number; ``repeated`` if its role and text came before."""
        if number is not None and number != self.number:
            self.first = number if self.first is None else self.first
            self.number = number
            self.numbers += 1
        if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last_role = role
        end = text.rstrip(WHITE_SPACE)
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if not end.endswith(SENTENCE_ENDS) else None
        if fault:
            self.faults[fault] += 1
        if len(self.turns) == TURNS:
            self._settle()
        self.turns.append(Turn(role, text, fault in ("blank", "duplicate"), fault == "truncated"))

    def _nodes(self) -> dict[str, tuple[int, int]]:
        """Nodes to go on from: their costs so far, and the order of their audits as the first digit."""
        return {state: (self.written[state].cost << COST_SHIFT | rank << RANK_SHIFT, 0) for rank, state in enumerate(self.states)}

    def _settle(self) -> None:
        """Write what leads to each node.  At this point no audit is the start of another one, so their order is final."""
        found = _cheapest(self.turns, self._nodes())
        self.written = {state: self._write(weight) for state, (weight, _) in found.items()}
        self.states = sorted(found, key=lambda state: found[state][0] & (1 << COST_SHIFT) - 1)
        self.turns = []

    def _write(self, weight: int) -> Written:
        state = self.states[weight >> RANK_SHIFT & (1 << BITS) - 1]
        audit = f"{weight & (1 << RANK_SHIFT) - 1:0{PLACES}o}".rstrip("0").translate(TO_LETTERS)
        before, turns, out = self.written[state], iter(self.turns), []
        for letter in audit:
            turn = next(turns) if letter != "I" else None
            if letter == "D":
                continue
            if letter == "K":
                state, role = turn.role[:1], turn.role
            else:
                state = next(r for r in FOLLOWERS[state] if r in ROLES)
                role = ROLES[state]
            out.append((role, turn.text if turn else ""))
        digest = before.digest.copy()
        if out:
            digest.update(("" if before.empty else "\n").encode() + "\n".join(f"{role}:{text}" for role, text in out).encode())
        return Written(weight >> COST_SHIFT, (before.audit, audit), digest, (before.turns, out) if self.with_turns else (), before.empty and not out)

    def result(self) -> dict:
        ends = [(weight, state) for state, weight, _ in _with_insertions(_cheapest(self.turns, self._nodes())) if state in COMPLETE]
        best = self._write(min(ends)[0])
        row = {"gaps": 0 if self.first is None else self.number - self.first + 1 - self.numbers, **self.faults, "cost": best.cost}
        row |= {"audit": "".join(_unlinked(best.audit)), "repaired_sha256": best.digest.hexdigest()}
        if self.with_turns:
            row["repaired"] = [{"role": role, "text": text} for part in _unlinked(best.turns) for role, text in part]
        return row


def _unlinked(chain: tuple) -> list:
    parts = []
    while chain:
        chain, part = chain
        parts.append(part)
    return parts[::-1]


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    with_turns: bool = True,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and what that gives.

    Turns are taken by number, NULL first, those of one number by role and text.  ``gaps`` counts
    missing numbers.  A turn is ``blank``, else ``duplicate`` if its role and text came before, else
    ``truncated`` if it doesn't end a sentence; ``illegal`` counts neighbours whose roles
    don't fit.  ``cost`` and ``audit`` are those of the cheapest edits, one letter each, and
    ``repaired_sha256`` is the hash of the repaired turns as lines of ``role:text``.  With
    ``with_turns``, ``repaired`` has these turns.  A NULL role or text counts as empty.
    Rows with a NULL id are one conversation.  Other columns are left out.

    A hash runs over a conversation from start to end, so one task reads all of it.  It does so
    as a sorted stream; without ``with_turns``, only the audit takes memory in proportion.
    """
    fields = [("gaps", pa.int64()), *((f, pa.int64()) for f in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    schema = "key {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    if with_turns:
        fields.append(("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))))
        schema += ", repaired array<struct<role:string,text:string>>"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, keys, rows, key, open_ = None, [], [], None, None

        def out() -> pa.RecordBatch:
            columns = [pa.array(keys, kind), *(pa.array([r[name] for r in rows], t) for name, t in fields)]
            return pa.record_batch(columns, names=["key", *(name for name, _ in fields)])

        for batch in batches:
            kind = batch.schema.field(0).type
            for next_key, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if open_ is None or next_key != key:
                    if open_:
                        keys.append(key)
                        rows.append(open_.result())
                    key, open_ = next_key, Conversation(with_turns)
                open_.add(*turn)
            if rows:
                yield out()
                keys, rows = [], []
        if open_:
            keys, rows = [key], [open_.result()]
            yield out()

    source = turns.select(
        F.col(id_column).alias("key"),
        F.col(turn_column).cast("long").alias("number"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("number")) > 1
    ordered = source.repartition("key").withColumn("repeated", seen).sortWithinPartitions("key", "number", "role", "text", "repeated")
    return ordered.mapInArrow(repair, schema.format(source.schema["key"].dataType.simpleString())).withColumnRenamed("key", id_column)
