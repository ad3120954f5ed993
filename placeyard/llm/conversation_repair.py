"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Viterbi's algorithm reads the turns in order and keeps, for each role that
the repaired part may end with, the cheapest edits that lead there: the survivors. They form
a tree of backpointers whose nodes count their followers. Once all survivors share an
ancestor, the edits up to it can't change any more; they are emitted and forgotten. So
memory holds only edits still open, however long a conversation is. (They stay open while
turn after turn has a role that is neither user, assistant nor system.)

Equal costs are settled by the complete edit letters of both paths, the least in ASCII order
winning. A turn's letters are never the start of another choice of letters for that turn, so
the order of the survivors' letters follows from the order of their parents' and the letters
added: it is kept as a rank, and no path is read again.

One task reads a conversation, as a stream sorted by Spark, since its edits and the hash of
its repaired text can only be made in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
# Whatever the repaired part ends with, one insertion and one deletion let it go on as any other would.
DETOUR_COST = INSERT_COST + DELETE_COST

# What the repaired part ends with, by role initial, and what may follow; "" is its beginning.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_FULL_ROLE = {"u": "user", "a": "assistant"}
_TURN_ROWS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
_REPORT_ROWS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
_OUTPUT_ROWS = 4096


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, step, edit, turn, role, text) of every edit, deleted turns included, in order of ``step``.

    ``conversations`` has conv_id, turn, role and text; turns of a conversation are taken by
    turn number, null first, equal numbers by role and text. Turns without text (``blank``) and
    repetitions of an earlier role and text (``duplicate``) are deleted. Any other turn is
    kept, gets another role or is deleted, and empty turns are inserted where a role is missing.
    A turn that doesn't end with a full stop, exclamation or question mark (``truncated``)
    costs more unless deleted. Null role or text count as empty. Rows without conv_id make up one
    conversation. Other columns are ignored.
    """
    return _in_order(conversations).mapInArrow(_turn_rows, from_arrow_schema(_TURN_ROWS))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation with at least one row, as one row.

    ``gaps`` counts turn numbers missing between the least and the greatest; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` neighbouring turns whose
    roles can't follow each other. ``cost`` and ``audit`` are the repair's cost and edit initials (Keep,
    Rerole, Delete, Insert); ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    return _in_order(conversations).mapInArrow(_report_rows, from_arrow_schema(_REPORT_ROWS))


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, sorted within partitions that hold whole conversations."""
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    filled = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(filled == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.right(filled, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text", "copy"]
    return turns.withColumn("copy", seen).withColumn("fault", fault).sortWithinPartitions(*order).drop("copy")


class _Node:
    """One turn's edits on the way of a survivor."""

    __slots__ = ("before", "edits", "followers")

    def __init__(self, before: _Node | None, edits: list[tuple]):
        self.before, self.edits, self.followers = before, edits, []


class Repair:
    """The edits of one conversation; ``add`` and ``finish`` return those that are settled.

    An edit is (letter, turn, role, text).
    """

    def __init__(self) -> None:
        self.settled = _Node(None, [])
        self.survivors = {"": (0, 0, self.settled)}  # last role -> cost, rank of its letters, node

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        best = {}
        for last, (cost, rank, node) in self.survivors.items():
            for price, letters, end in _choices(last, role[:1], fault):
                choice = (cost + price, rank, letters, last)
                if end not in best or choice < best[end]:
                    best[end] = choice
        limit = min(best.values())[0] + DETOUR_COST  # a dearer survivor can't win any more
        best = {end: choice for end, choice in best.items() if choice[0] <= limit}
        ranks = {choice[1:3]: rank for rank, choice in enumerate(sorted(best.values(), key=lambda c: c[1:3]))}
        before, self.survivors = self.survivors, {}
        for end, (cost, rank, letters, last) in best.items():
            node = _Node(before[last][2], _edits(last, letters, turn, role, text))
            node.before.followers.append(node)
            self.survivors[end] = (cost, ranks[rank, letters], node)
        for _, _, node in before.values():
            self._drop(node)
        return self._settle()

    def _drop(self, node: _Node) -> None:
        """Forget a path that no survivor follows."""
        while not node.followers and node is not self.settled:
            node.before.followers.remove(node)
            node = node.before

    def _settle(self) -> list[tuple]:
        """The edits up to the last node that all survivors share."""
        edits = []
        while len(self.settled.followers) == 1:
            self.settled = self.settled.followers[0]
            self.settled.before = None
            edits += self.settled.edits
        return edits

    def finish(self) -> tuple[int, list[tuple]]:
        """(cost, remaining edits) of the best path that ends with a whole pair or with nothing."""
        ends = []
        for last, (cost, rank, node) in self.survivors.items():
            if last in ("", "a"):
                ends.append((cost, rank, "", last))
            elif last == "u":
                ends.append((cost + INSERT_COST, rank, "I", last))
        cost, _, letters, last = min(ends)
        edits, node = _edits(last, letters, None, "", ""), self.survivors[last][2]
        while node is not self.settled:
            edits, node = node.edits + edits, node.before
        return cost, edits


def _choices(last: str, initial: str, fault: str | None) -> Iterator[tuple[int, str, str]]:
    """(cost, letters, role it ends with) of what can be done with a turn after ``last``.

    More than one insertion before a turn is never cheapest, and one before a deletion is
    better made after it.
    """
    yield DELETE_COST, "D", last
    if fault in (BLANK, DUPLICATE):
        return
    flaw = TRUNCATED_COST if fault else 0
    inserted = [("I", INSERT_COST, role) for role in _NEXT[last] if role in _FULL_ROLE]
    for letters, price, end in [("", 0, last), *inserted]:
        for role in _NEXT[end]:
            if role == initial:
                yield price + flaw, letters + "K", role
            elif role in _FULL_ROLE:
                yield price + flaw + REROLE_COST, letters + "R", role


def _edits(last: str, letters: str, turn: int | None, role: str, text: str) -> list[tuple]:
    edits = []
    for letter in letters:
        if letter in "KD":
            edits.append((letter, turn, role, text))
            continue
        last = _NEXT[last][-1]  # a new role is always the user's or the assistant's
        edits.append(("R", turn, _FULL_ROLE[last], text) if letter == "R" else ("I", None, _FULL_ROLE[last], ""))
    return edits


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The rows as one batch; the list is emptied."""
    columns = list(zip(*rows)) or [[]] * len(schema)
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, repair, current, step = [], None, None, 0

    def add(edits: list[tuple]) -> None:
        nonlocal step
        for letter, turn, role, text in edits:
            step += 1
            rows.append((current, step, EDITS[letter], turn, role, text))

    for conv_id, *turn in _turns(batches):
        if repair is None or conv_id != current:
            if repair:
                add(repair.finish()[1])
            repair, current, step = Repair(), conv_id, 0
        add(repair.add(*turn))
        if len(rows) >= _OUTPUT_ROWS:
            yield _batch(rows, _TURN_ROWS)
    if repair:
        add(repair.finish()[1])
    yield _batch(rows, _TURN_ROWS)


class _Report:
    """Counts of one conversation, its edit letters and the hash of its repaired text."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.hash, self.letters = conv_id, Repair(), hashlib.sha256(), bytearray()
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.previous, self.numbers, self.first, self.last, self.empty = 0, None, 0, None, None, True

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.previous is not None:
            self.illegal += self.previous + role[:1] not in ("su", "ua", "au")
        self.previous = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self._note(self.repair.add(turn, role, text, fault))

    def _note(self, edits: list[tuple]) -> None:
        for letter, _, role, text in edits:
            self.letters += letter.encode()
            if letter != "D":
                self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False

    def row(self) -> tuple:
        cost, edits = self.repair.finish()
        self._note(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, self.letters.decode(), self.hash.hexdigest())


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, report = [], None

    for conv_id, *turn in _turns(batches):
        if report is None or conv_id != report.conv_id:
            if report:
                rows.append(report.row())
                if len(rows) >= _OUTPUT_ROWS:
                    yield _batch(rows, _REPORT_ROWS)
            report = _Report(conv_id)
        report.add(*turn)
    if report:
        rows.append(report.row())
    yield _batch(rows, _REPORT_ROWS)
