"""Repair conversations whose turns are missing, doubled, empty or out of turn.

A sound conversation is a system turn or none, then user and assistant turns
that alternate and end with the assistant. Every conversation is brought to that
form by the cheapest edits: keep a turn, give it the other role, delete it, or
insert an empty one.

Conversations go to partitions whole and sorted by turn, twice: first their
roles and faults alone, then their texts. The first pass finds the cheapest edits
by dynamic programming, whose state carries over from one Arrow batch to the
next, and leaves two bytes a turn to trace them back; these go to disk for very
long conversations. The second pass applies the edits as the texts stream by,
so no conversation is ever held whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAULTS = ("blank", "duplicate", "truncated")
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2  # costs; keeping a sound turn is free
BLOCK_TURNS = 1 << 16
MEMORY_BYTES = 16 << 20  # of one conversation's trail, before it goes to disk
ROWS_OUT = 2000

# What a conversation has come to: nothing yet, or a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LETTERS = [insert + edit for insert in ("", "I", "II") for edit in "DKR"]
# A way that costs this much more than the cheapest can't catch up with it.
HOPELESS = 10

Ways = tuple[tuple[int, int] | None, ...]  # for each of the above: cost and rank in the order of edits so far


class Step(NamedTuple):
    number: int
    ways: Ways
    moves: tuple[tuple[int, int] | None, ...]  # where each way comes from, and its letters


_steps: list[Step] = []


def _expected(at: int) -> int:
    return ASSISTANT if at == USER else USER


@lru_cache(maxsize=None)  # few different ones exist
def step(ways: Ways, role: str, fault: int) -> Step:
    """The cheapest ways to go on with a turn. Of equally cheap ones, that
    whose edits come first in the alphabet."""
    found: list[list[tuple[int, int, str, int]]] = [[] for _ in ways]
    extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
    for origin, way in enumerate(ways):
        if way is None:
            continue
        (cost, rank), at = way, origin
        for inserted in ("", "I", "II"):
            found[at].append((cost + DELETE, rank, inserted + "D", origin))
            if fault not in (BLANK, DUPLICATE):
                found[_expected(at)].append((cost + REROLE + extra, rank, inserted + "R", origin))
                if (at, role) in FOLLOWS:
                    found[FOLLOWS[at, role]].append((cost + extra, rank, inserted + "K", origin))
            at, cost = _expected(at), cost + INSERT
    best = [min(options, default=None) for options in found]
    low = min(b[0] for b in best if b)
    best = [b if b and b[0] - low < HOPELESS else None for b in best]
    order = sorted(b[1:3] for b in best if b)
    ways = tuple(b and (b[0] - low, order.index(b[1:3])) for b in best)
    _steps.append(Step(len(_steps), ways, tuple(b and (b[3], LETTERS.index(b[2])) for b in best)))
    return _steps[-1]


class Edits:
    """The cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.ways: Ways = ((0, 0), None, None, None)
        self.turns = 0
        self.block = array("H")
        self.file = SpooledTemporaryFile(MEMORY_BYTES)

    def add(self, role: str, fault: int) -> None:
        taken = step(self.ways, role, fault)
        self.ways = taken.ways
        self.turns += 1
        self.block.append(taken.number)
        if len(self.block) == BLOCK_TURNS:
            self.file.write(self.block.tobytes())
            self.block = array("H")

    def __iter__(self) -> Iterator[str]:
        """The letters of each turn's edits, then those of the end."""
        ends = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
        ways = [(way[0] + INSERT * len(ends[at]), way[1], at) for at, way in enumerate(self.ways) if way]
        last = at = min(ways)[2]
        self.file.write(self.block.tobytes())
        size = 2 * BLOCK_TURNS
        for begin in range((self.turns - 1) // BLOCK_TURNS * size, -1, -size):
            self.file.seek(begin)
            block = array("H", self.file.read(size))
            for i in range(len(block) - 1, -1, -1):
                at, block[i] = _steps[block[i]].moves[at]
            self.file.seek(begin)
            self.file.write(block.tobytes())
        self.file.seek(0)
        while block := array("H", self.file.read(size)):
            yield from map(LETTERS.__getitem__, block)
        self.file.close()
        yield ends[last]


# Ids and turn numbers are text here: pandas would round large ones beside nulls.
COLUMNS = "id string, step bigint, edit string, turn string, old_role string, role string, text string, fault string, cost int"


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of conversations, each of which comes in two passes."""
    rows: list[tuple] = []
    edits, left, place, number = None, None, START, 0

    def insert(count: int) -> None:
        nonlocal place, number
        for _ in range(count):
            place = _expected(place)
            rows.append((id, number, "I", None, None, ROLES[place], "", None, INSERT))
            number += 1

    for batch in batches:
        for id, again, first, turn, role, text, fault in zip(*(batch[c].tolist() for c in batch.columns)):
            if not again:
                if first:
                    edits = Edits()
                edits.add(role[:1], fault)
                continue
            if first:
                left, place, number = iter(edits), START, 0
            letters = next(left)
            insert(len(letters) - 1)
            edit, new_role = letters[-1], role
            cost = DELETE if edit == "D" else KEEP_TRUNCATED * (fault == TRUNCATED)
            if edit == "D":
                new_role = None
            elif edit == "R":
                place, cost = _expected(place), cost + REROLE
                new_role = ROLES[place]
            else:
                place = FOLLOWS[place, role[:1]]
            rows.append((id, number, edit, turn, role, new_role, text, FAULTS[fault - 1] if fault else None, cost))
            number += 1
            edits.turns -= 1
            if not edits.turns:
                insert(len(next(left)))
            if len(rows) >= ROWS_OUT:
                yield _frame(rows)
                rows.clear()
    yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")], dtype=object)


def _edits(conversations: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = conversations.select(
        F.col(conversation).alias("id"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).repartition("id")
    # Both windows and the last sort find the rows where repartition() put them.
    copies = Window.partitionBy("id", "role", "text").orderBy("turn")
    order = Window.partitionBy("id").orderBy("turn", "role", "text", "copy")
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(order))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(NO_FAULT)
    )
    rows = rows.select("*", fault.alias("fault"), F.explode(F.array(F.lit(False), F.lit(True))).alias("again"))
    rows = rows.sortWithinPartitions("id", "again", "place").select(
        F.col("id").cast("string"), "again", (F.col("place") == 1).alias("first"), F.col("turn").cast("string"), "role", F.when(F.col("again"), F.col("text")).alias("text"), "fault"
    )
    return rows.mapInPandas(_edited, COLUMNS)


def _named(rows: DataFrame, conversations: DataFrame, conversation: str) -> DataFrame:
    """``rows`` with their ids as they were."""
    ids = F.col("id").cast(conversations.schema[conversation].dataType)
    return rows.select(ids.alias(conversation), *rows.columns[1:])


def repair(
    conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair each conversation, in order (``step``, from 0).

    ``edit`` is K (kept), R (given the other role), D (deleted) or I (inserted).
    ``turn`` and ``old_role`` are as before, ``role`` and ``text`` as repaired;
    a deleted turn has no role but still its text. ``fault`` is the first of
    FAULTS that a turn has: nothing but white space, the same role and text as a
    turn before it, or no sentence mark at its end. ``cost`` is what the edit
    adds. A role counts by its first letter.

    Turns go by number, those without one first, then by role and text. Null
    texts and roles are empty. Rows without a conversation id form one
    conversation. Columns other than the four named are left out. The edits of a
    conversation come one after another, in order, within a partition.
    """
    edits = _edits(conversations, conversation, turn, role, text)
    return _named(edits, conversations, conversation).withColumn("turn", F.col("turn").cast("bigint"))


REPORT = (
    "id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, id) -> None:
        self.id, self.turn, self.role = id, None, None
        self.gaps = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.text = None

    def add(self, edit: str, turn: str | None, old_role: str | None, role: str | None, text: str, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if turn is not None:
                self.gaps += max(0, int(turn) - self.turn - 1) if self.turn is not None else 0
                self.turn = int(turn)
        if edit != "D":
            between = b"\n" if self.text else b""
            self.text = self.text or hashlib.sha256()
            self.text.update(between + f"{role}:{text}".encode())

    def row(self) -> tuple:
        digest = (self.text or hashlib.sha256()).hexdigest()
        return self.id, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    report = None
    for batch in batches:
        done = []
        for id, number, *edit in zip(*(batch[c].tolist() for c in batch.columns)):
            if number == 0:
                done += [report.row()] if report else []
                report = _Report(id)
            report.add(*edit)
        yield pd.DataFrame(done, columns=names, dtype=object)
    if report:
        yield pd.DataFrame([report.row()], columns=names, dtype=object)


def report(
    conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: how damaged it is and what repairs it.

    ``gaps`` counts turn numbers that are missing between others, ``illegal``
    neighbours whose roles may not follow each other, and the names of FAULTS
    the turns whose first fault it is. ``cost`` and ``audit`` are those of the
    edits of :func:`repair`, which also says what odd rows count as.
    ``repaired_sha256`` is the digest of the repaired turns, a line
    ``role:text`` each.
    """
    edits = _edits(conversations, conversation, turn, role, text)
    return _named(edits.mapInPandas(_reported, REPORT), conversations, conversation)
