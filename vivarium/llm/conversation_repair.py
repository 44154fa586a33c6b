"""Repair the order of roles in conversations with the cheapest edits.

A conversation may begin with a system turn; then user and assistant take turns, and the assistant has
the last word.  Turns can be kept, deleted or given another role, and empty turns inserted.

What has been written so far is in one of four states: nothing, or a last turn by the system, the user
or the assistant.  Hirschberg's method halves the conversation: costs of reaching each state from the
start meet, in the middle, costs of finishing from there.  That fixes the state in the middle, and
both halves are solved alike.  Only four numbers are held for each direction, never a table with a row
for every turn.  With the costs goes the order of the cheapest edits so far, so that of equally
cheap repairs the one first in the alphabet is found.

The edits need a code of one byte for each turn, not its text.  The texts are read afterwards, turn by
turn, together with the finished edits, so a task never holds the texts of a conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3  # costs

_NEVER = 1 << 60
_FOLLOWING = (2, 2, 3, 2)  # the state after a further turn of user or assistant, for states 0 to 3
_ROLES = ("", "system", "user", "assistant")

# A turn's code is the state its role leads to (0: another role), plus one of these for its first fault.
_BLANK, _DUPLICATE, _CUT = 4, 8, 12
_END = 16  # after the last turn


@cache
def _steps(code: int) -> list[tuple[int, int, int, str]]:
    """All ways to deal with one turn: state before, state after, cost, and edits as letters.

    Inserted turns come before it; after the last turn, ``_END`` stands for what is inserted there."""
    steps = []
    for before in range(4):
        state = before
        for inserted in range(3):  # a third one would only go around again
            edits, cost = "I" * inserted, INSERT * inserted
            if code == _END:
                if state in (0, 3):
                    steps.append((before, 0, cost, edits))
            else:
                steps.append((before, state, cost + DELETE, edits + "D"))
            if code < _BLANK or _CUT <= code < _END:
                fault, role = (TRUNCATED if code >= _CUT else 0), code % 4
                steps.append((before, _FOLLOWING[state], cost + REROLE + fault, edits + "R"))
                if role == _FOLLOWING[state] or (role == 1 and state == 0):
                    steps.append((before, role, cost + KEEP + fault, edits + "K"))
            state = _FOLLOWING[state]
    return steps


@cache
def _forward(vector: tuple, code: int) -> tuple[int, tuple]:
    """Append a turn: how much the least cost grows, and for each state the cost above it and the
    place of its edits among those of all states."""
    best = [(_NEVER, 0, "")] * 4
    for before, after, cost, edits in _steps(code):
        if vector[before][0] < _NEVER:
            best[after] = min(best[after], (vector[before][0] + cost, vector[before][1], edits))
    least = min(best)[0]
    order = sorted(way[1:] for way in best if way[0] < _NEVER)
    return least, tuple((way[0] - least, order.index(way[1:])) if way[0] < _NEVER else (_NEVER, 0) for way in best)


@cache
def _backward(vector: tuple, code: int) -> tuple[int, ...]:
    """Costs of finishing before a turn from those after it, above the least of them."""
    best = [_NEVER] * 4
    for before, after, cost, _ in _steps(code):
        best[before] = min(best[before], vector[after] + cost)
    least = min(best)
    return tuple(cost - least if cost < _NEVER else _NEVER for cost in best)


def _solve(codes: bytes, start: int, end: int) -> str:
    """The first in the alphabet of the cheapest edits that lead from one state to another."""
    if len(codes) == 1:
        return min((cost, edits) for before, after, cost, edits in _steps(codes[0]) if (before, after) == (start, end))[1]
    middle = len(codes) // 2
    there = tuple((0 if state == start else _NEVER, 0) for state in range(4))
    for code in codes[:middle]:
        there = _forward(there, code)[1]
    back = tuple(0 if state == end else _NEVER for state in range(4))
    for code in reversed(codes[middle:]):
        back = _backward(back, code)
    crossing = min(range(4), key=lambda state: (there[state][0] + back[state], there[state][1]))
    return _solve(codes[:middle], start, crossing) + _solve(codes[middle:], crossing, end)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters (K keep, D delete, R give another role, I insert) of the cheapest repair."""
    cost, vector = 0, ((0, 0), *[(_NEVER, 0)] * 3)
    for code in codes + bytes([_END]):
        more, vector = _forward(vector, code)
        cost += more
    return cost, _solve(codes + bytes([_END]), 0, 0)


class _Turns:
    """What is kept of a conversation while its turns pass in order."""

    def __init__(self, conversation: object):
        self.conversation, self.codes = conversation, bytearray()
        self.first = self.last = None  # turn numbers
        self.numbers = 0

    def add(self, turn: int | None, code: int) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1

    def finish(self) -> tuple:
        faults = [sum(map(self.codes.count, range(fault, fault + 4))) for fault in (_BLANK, _DUPLICATE, _CUT)]
        roles = bytes(code % 4 for code in self.codes)
        legal = sum(pair in ((1, 2), (2, 3), (3, 2)) for pair in zip(roles, roles[1:]))
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conversation, gaps, *faults, len(roles) - 1 - legal, *cheapest_edits(bytes(self.codes))


_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures and edits of every conversation, from its coded turns in order."""
    names, current = ["conversation", *_FIGURES, "audit"], None
    for batch in batches:
        types, rows = [batch.schema.types[0], *[pa.int64()] * len(_FIGURES), pa.string()], []
        for conversation, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conversation != current.conversation:
                rows += [current.finish()] if current else []
                current = _Turns(conversation)
            current.add(turn, code)
        yield _batch(rows, names, types)
    if current:
        yield _batch([current.finish()], names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], names)


class _Repaired:
    """Applies the letters of the edits to the turns of one conversation as these arrive."""

    def __init__(self, figures: tuple, audit: str):
        self.figures, self.audit = figures, audit
        self.at, self.state, self.first = 0, 0, True
        self.digest = hashlib.sha256()

    def _write(self, role: str, text: str) -> None:
        self.digest.update(("" if self.first else "\n").encode() + f"{role}:{text}".encode())
        self.first = False

    def insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self.at, self.state = self.at + 1, _FOLLOWING[self.state]
            self._write(_ROLES[self.state], "")

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = _state_of(role)
            self._write(role, text)
        elif edit == "R":
            self.state = _FOLLOWING[self.state]
            self._write(_ROLES[self.state], text)

    def finish(self) -> tuple:
        self.insert()
        return *self.figures, self.audit, self.digest.hexdigest()


def _state_of(role: str) -> int:
    return {"s": 1, "u": 2, "a": 3}.get(role[:1], 0)


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the digest of each repaired conversation.  Its figures and edits come first, then its turns."""
    names, current = ["conversation", *_FIGURES, "audit", "repaired_sha256"], None
    for batch in batches:
        types, done = [*batch.schema.types[: len(names) - 1], pa.string()], []
        for *figures, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                done += [current.finish()] if current else []
                current = _Repaired(figures, audit)
            else:
                current.turn(role, text)
        yield _batch(done, names, types)
    if current:
        yield _batch([current.finish()], names, types)


def repair_conversations(
    turns: DataFrame, ids: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for every distinct id in ``ids`` (a column named ``id_col``): what is wrong with its
    turns and how to repair them.

    ``gaps`` counts missing turn numbers.  Of each turn the first fault counts: ``blank`` (white space
    only), ``duplicate`` (role and text seen earlier) or ``truncated`` (no full stop, exclamation or
    question mark at the end).  ``illegal`` counts neighbouring turns whose roles must not follow each
    other.  ``cost`` and ``audit`` are the cheapest edits (K keep, D delete, R give another role, I
    insert); blank and duplicate turns are always deleted.  ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines.

    Null roles and texts count as one space.  Null turn numbers come first; turns with one number are
    in a fixed order of role and text.  An id without turns has zeros, an empty audit and the digest of
    nothing.  Repeated rows are duplicates.  Other columns are not read."""
    rows = turns.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text")))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]

    # One shuffle by conversation, without the texts, serves the search for duplicates and the edits.
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    short = rows.select("conversation", "turn", "role", "digest", last.alias("last")).repartition("conversation")
    copy = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy(order[0])) > 1
    fault = F.when(F.col("last") == "", _BLANK).when(copy, _DUPLICATE).when(~F.col("last").isin(".", "!", "?"), _CUT).otherwise(0)
    initial = F.left("role", F.lit(1))
    state = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    coded = short.withColumn("code", fault + state).sortWithinPartitions("conversation", *order)
    id_type = turns.schema[id_col].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in _FIGURES)
    edits = coded.select("conversation", "turn", "code").mapInArrow(_judge, f"conversation {id_type}, {figures}, audit string")

    lines = edits.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    first = F.col("audit").isNull()  # false for the edits, which sorts before true
    written = lines.sortWithinPartitions("conversation", first, *order).select("conversation", *_FIGURES, "audit", "role", "text")
    repaired = written.mapInArrow(_write_out, f"conversation {id_type}, {figures}, audit string, repaired_sha256 string")

    wanted = ids.select(F.col(id_col).alias("id")).distinct()
    return wanted.join(repaired, F.col("id").eqNullSafe(F.col("conversation")), "left").select(
        F.col("id").alias(id_col), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in _FIGURES],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
