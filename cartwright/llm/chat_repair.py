"""Repair of conversations whose turns are missing, repeated, blank or out of order.

A sound conversation is empty, or reads: at most one system turn, then pairs of
a user and an assistant turn. Damaged ones are parsed by a weighted grammar in
Chomsky normal form. Its nonterminals say where in that pattern a span of turns
starts and ends; a span of one turn derives from the turn's possible edits, with
any insertions before it, and longer spans from two adjoining shorter ones. Each
cell of a span holds the cheapest edits and, of equally cheap ones, the first in
alphabetical order.

Spans grow bottom-up by length. Joining cells is associative, so every place at
which a span may be split gives the same cell, and one of them is enough: turns
are joined in pairs, pairs in fours, and so on. A conversation of any length is
read as a stream, of which only the spans' edits are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.common import cut

_BLANKS = " \t\n\x0b\f\r"

#: Faults of a turn, the first that holds.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Places in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where each role initial leads from each place.
_STEPS = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
}
#: The role that belongs next in each place, other than a system turn.
_NEXT = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_ENDS = (_START, _ASSISTANT)

KEEP, REROLE, DELETE, INSERT = "KRDI"
_COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn that breaks off adds unless it is deleted.
_TRUNCATED_COST = 1

#: For each place where a span may start, the cheapest (cost, edits) to each place where it may end.
Cell = list[dict[int, tuple[int, str]]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjoining spans."""
    out: Cell = []
    for ends in left:
        best: dict[int, tuple[int, str]] = {}
        for middle, (cost, edits) in ends.items():
            for end, (more, later) in right[middle].items():
                known = best.get(end)
                if known is None or cost + more < known[0]:
                    best[end] = cost + more, edits + later
                elif cost + more == known[0] and edits + later < known[1]:
                    best[end] = cost + more, edits + later
        out.append(best)
    return out


def _insertions() -> Cell:
    """The empty span: up to two turns inserted between the places they link. More only add cost."""
    one: Cell = [{_STEPS[_NEXT[at][0]][at]: (_COST[INSERT], INSERT)} for at in range(4)]
    two = joined(one, one)
    return [{**two[at], **one[at], at: (0, "")} for at in range(4)]


_GAP = _insertions()


def _turn_cell(initial: str, fault: int) -> Cell:
    """A span of one turn: its edits after any insertions."""
    edits: Cell = [{at: (_COST[DELETE], DELETE)} for at in range(4)]
    if fault not in (BLANK, DUPLICATE):
        extra = _TRUNCATED_COST if fault == TRUNCATED else 0
        for at in range(4):
            edits[at][_STEPS[_NEXT[at][0]][at]] = _COST[REROLE] + extra, REROLE
            if at in _STEPS.get(initial, {}):
                edits[at][_STEPS[initial][at]] = _COST[KEEP] + extra, KEEP
    return joined(_GAP, edits)


_TURNS = {(i, fault): _turn_cell(i, fault) for i in ("s", "u", "a", "") for fault in range(4)}


class Parse:
    """Cells of the spans read so far, of which no two have the same length."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Cell]] = []

    def add(self, initial: str, fault: int) -> None:
        length, cell = 1, _TURNS[initial if initial in _STEPS else "", fault]
        while self.spans and self.spans[-1][0] == length:
            cell = joined(self.spans.pop()[1], cell)
            length *= 2
        self.spans.append((length, cell))

    def cheapest(self) -> tuple[int, str]:
        """Cost and edits that make the whole conversation sound."""
        cell = _GAP
        while self.spans:
            cell = joined(self.spans.pop()[1], cell)
        return min(cell[_START][end] for end in _ENDS if end in cell[_START])


def marked_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, the turn's ``place`` from 1 and its ``fault``.

    Turns stand by ``turn``, nulls first, then by role and text. A null role or
    text is read as an empty one, and rows without ``conv_id`` are one
    conversation. A turn is blank without anything but white space, a duplicate
    if an earlier one has its role and text, and truncated if it does not end in
    a full stop, an exclamation or a question mark.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id")
    order = ["turn", "role", "text"]
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    body = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = (
        F.when(body == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return turns.withColumn("copy", copy).withColumn("place", place).withColumn("fault", fault).drop("copy")


class _Report:
    """Counts and parse of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.parse = conv_id, Parse()
        self.faults = [0, 0, 0, 0]
        self.illegal = self.different = 0
        self.first = self.turn = self.initial = None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.different += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.faults[fault] += 1
        self.parse.add(initial, fault)

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.different if self.different else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, *self.parse.cheapest()


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def repair_reports(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``conv_ids``, also of those without turns.

    ``turns`` come from :func:`marked_turns`. ``gaps`` counts the turn numbers
    that are missing between the first and the last, ``illegal`` the neighbours
    whose roles do not follow each other. ``audit`` has one letter per edit:
    K keep, R give the role that belongs there, D delete, I insert an empty turn.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report: _Report | None = None
        for batch in batches:
            done = []
            for conv_id, place, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if place:
                    report.add(*turn)
                else:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
            yield _batch(done, _REPORT)
        if report:
            yield _batch([report.row()], _REPORT)

    heads = conv_ids.select("conv_id").distinct().withColumn("place", F.lit(0))
    light = turns.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    rows = heads.unionByName(light, allowMissingColumns=True).repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "place").mapInArrow(parse, _REPORT)


_REPAIRED = "conv_id long, edit string, role string, text string"


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of each repaired conversation in order: ``conv_id``, ``edit``, ``role``, ``text``.

    ``reports`` must hold every conversation of ``turns``. Each conversation lies
    in one partition, in the order of its turns. Deleted turns are left out.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at = None, iter(""), _START

        def until_turn(out: list[tuple]) -> str:
            """Write the insertions that come next; returns the edit after them."""
            nonlocal at
            for edit in edits:
                if edit != INSERT:
                    return edit
                role = _NEXT[at]
                at = _STEPS[role[0]][at]
                out.append((conv_id, edit, role, ""))
            return ""

        for batch in batches:
            out: list[tuple] = []
            for owner, place, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                edit = until_turn(out)
                if not place:
                    conv_id, edits, at = owner, iter(audit), _START
                elif edit != DELETE:
                    role = role if edit == KEEP else _NEXT[at]
                    at = _STEPS[role[0]][at]
                    out.append((conv_id, edit, role, text))
            yield _batch(out, _REPAIRED)
        out = []
        until_turn(out)
        yield _batch(out, _REPAIRED)

    heads = reports.select("conv_id", F.lit(0).alias("place"), "audit")
    rows = heads.unionByName(turns.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(follow, _REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's turns as lines of role and text."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conv_id != current:
                done += [(current, digest.hexdigest())] if digest else []
                current, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield _batch(done, "conv_id long, repaired_sha256 string")
    if digest:
        yield _batch([(current, digest.hexdigest())], "conv_id long, repaired_sha256 string")


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report of each conversation of ``conv_ids`` and the digest of its repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; see
    :func:`marked_turns` for odd values. Without turns all counts are 0.
    """
    turns = cut(marked_turns(conversations))
    reports = cut(repair_reports(turns, conv_ids))
    repaired = repaired_turns(turns, reports).select("conv_id", "role", "text")
    digests = repaired.mapInArrow(_digests, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "owner")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    joined_rows = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("owner")), "left").drop("owner")
    return joined_rows.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
