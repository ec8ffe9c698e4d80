"""Repair of conversation structure by weighted interval parsing.

A conversation in order is an optional system turn and then user and assistant turns in
alternation. Its faulty turns are mended by the cheapest edits: keep a turn, give it the
role that its place needs, delete it, or insert a missing turn.

The grammar is in Chomsky normal form. Its symbols say which state of a well-formed
conversation a span of turns starts in and which one it leaves behind: a span from p to q
is a span from p to r followed by one from r to q. A cell holds, for each such symbol, the
cheapest edits of its span. Every way to halve a span gives the same cell, so cells are
combined pairwise, from single turns to ever longer spans, and a very long conversation is
parsed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.operators.order import placed
from mailyard.session import stored

# States of a well-formed conversation: nothing yet, then the initial of the last role.
START, SYSTEM, USER, ASSISTANT = range(4)
# (state before, role initial, state after)
MOVES = [(START, "s", SYSTEM), (START, "u", USER), (SYSTEM, "u", USER), (USER, "a", ASSISTANT), (ASSISTANT, "u", USER)]
COMPLETE = [START, ASSISTANT]
ROLES = {"s": "system", "u": "user", "a": "assistant"}
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Turns parsed by one task at a time, and spans combined by one task at a time.
SPAN_TURNS = 4096
SPANS_AT_ONCE = 64

# Cheapest edits (cost, one letter for each edit) from a state before a span to one after it.
Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; of equal costs the least letters win.

    Equally dear edits of one span are never each other's beginning, as the longer ones
    would hold further insertions. So the least letters of a part stay least in the whole.
    """
    best: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(len(ROLES) + 1):
            rest = right.get((middle, end))
            if rest is None:
                continue
            found = (cost + rest[0], edits + rest[1])
            if (start, end) not in best or found < best[start, end]:
                best[start, end] = found
    return best


def _insertions() -> Cell:
    """Turns inserted between two given ones: none, or as many as lead from state to state."""
    one = {(s, s): (0, "") for s in range(len(ROLES) + 1)}
    one |= {(before, after): (INSERT_COST, "I") for before, role, after in MOVES if role != "s"}
    return join_cells(one, one)


INSERTIONS = _insertions()


@lru_cache(maxsize=4096)
def turn_cell(initial: str, fault: int) -> Cell:
    """The cell of one turn and of what is inserted before it."""
    cell = {(s, s): (DELETE_COST, "D") for s in range(len(ROLES) + 1)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for before, role, after in MOVES:
            if role == initial:
                cell[before, after] = (extra, "K")
            elif role != "s":
                cell[before, after] = (REROLE_COST + extra, "R")
    return join_cells(INSERTIONS, cell)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its neighbouring parts, shortest spans first."""
    while len(cells) > 1:
        pairs = [join_cells(*cells[i:i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    closed = join_cells(cell, INSERTIONS)
    return min(closed[START, end] for end in COMPLETE if (START, end) in closed)


_PLACES = [(p, q) for p in range(4) for q in range(4)]
_SPANS = "conv_id long, span long, first string, last string, illegal long, costs array<long>, edits array<string>"


def _illegal(left: str, right: str) -> bool:
    return left + right not in ("su", "ua", "au")


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    cells = columns.pop()
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns, kinds)),
         pa.array([[c.get(p, (None,))[0] for p in _PLACES] for c in cells], pa.list_(pa.int64())),
         pa.array([[c.get(p, (None, None))[1] for p in _PLACES] for c in cells], pa.list_(pa.string()))],
        ["conv_id", "span", "first", "last", "illegal", "costs", "edits"])


def _in_order(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in source:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[tuple], size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _span_batch(held)
            held = []
    yield _span_batch(held)


def _parse_turns(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each span of neighbouring turns (conv_id, span, place, initial, fault)."""

    def spans() -> Iterator[tuple]:
        for (conversation, span), turns in groupby(_in_order(source), key=lambda row: row[:2]):
            turns = list(turns)
            initials = [turn[3] for turn in turns]
            yield (conversation, span, initials[0], initials[-1], sum(map(_illegal, initials, initials[1:])),
                   parse([turn_cell(initial, fault) for _, _, _, initial, fault in turns]))

    return _batched(spans())


def _parse_spans(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of ``SPANS_AT_ONCE`` neighbouring spans."""

    def spans() -> Iterator[tuple]:
        for (conversation, span), parts in groupby(_in_order(source), key=lambda r: (r[0], r[1] // SPANS_AT_ONCE)):
            parts = list(parts)
            cells = [{p: (c, e) for p, c, e in zip(_PLACES, row[5], row[6]) if c is not None} for row in parts]
            illegal = sum(row[4] for row in parts) + sum(_illegal(a[3], b[2]) for a, b in zip(parts, parts[1:]))
            yield conversation, span, parts[0][2], parts[-1][3], illegal, parse(cells)

    return _batched(spans())


def _finish(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in source:
        found = [cheapest({p: (c, e) for p, c, e in zip(_PLACES, costs, edits) if c is not None})
                 for costs, edits in zip(batch.column("costs").to_pylist(), batch.column("edits").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("illegal"), pa.array([c for c, _ in found], pa.int64()),
             pa.array([e for _, e in found], pa.string())], ["conv_id", "illegal", "cost", "audit"])


def _apply(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, place, position, role) of every turn that a conversation keeps or gains.

    ``place`` is null for an inserted turn, ``role`` for one that keeps its own.
    """
    for batch in source:
        for conversation, audit in zip(batch.column("conv_id").to_pylist(), batch.column("audit").to_pylist()):
            place = position = 0
            # Only a conversation that opens with a system turn has an odd number of turns.
            lead = (len(audit) - audit.count("D")) % 2
            places, positions, roles = [], [], []
            for edit in audit:
                if edit != "D":
                    places.append(None if edit == "I" else place)
                    positions.append(position)
                    roles.append(None if edit == "K" else ROLES["ua"[(position - lead) % 2]])
                    position += 1
                place += edit != "I"
            yield pa.RecordBatch.from_arrays(
                [pa.array([conversation] * position, pa.int64()), pa.array(places, pa.int64()),
                 pa.array(positions, pa.int64()), pa.array(roles, pa.string())],
                ["conv_id", "place", "position", "new_role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and mend their structure: (report, repaired turns).

    ``turns`` holds ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by ``turn``, nulls first, then by role and text. A null role or
    text counts as empty; turns without a ``conv_id`` belong to no conversation and are left
    out. A turn's first fault counts: blank (only white space), duplicate (the conversation
    has an earlier turn of that role and text) or truncated (no sentence end at its end).

    The report has one row per conversation: ``gaps`` (numbers missing between its first
    and last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles
    out of order), ``cost`` of the cheapest repair and ``audit``, its edits in order: K(eep),
    R(ole changed), D(elete), I(nsert). Ties go to the letters that sort first. Blank and
    duplicate turns are always deleted. Repaired turns are (conv_id, position, role, text);
    inserted ones have an empty text.
    """
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = placed(known, "conv_id", F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64),
                  F.xxhash64("text"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    judged = rows.select("conv_id", "place", "turn", F.substring("role", 1, 1).alias("initial"), end.alias("end"),
                         F.sha2(F.concat_ws("\0", F.length("role").cast("string"), "role", "text"), 256).alias("content"))
    first = judged.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(True).alias("first"))
    fault = (F.when(F.col("end") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(0))
    judged = stored(judged.join(first, ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", "initial", fault.alias("fault")), "faults")
    span = F.floor(F.col("place") / SPAN_TURNS).alias("span")
    spans = stored(judged.select("conv_id", span, "place", "initial", "fault").repartition("conv_id", "span")
                   .sortWithinPartitions("conv_id", "span", "place").mapInArrow(_parse_turns, _SPANS), "spans")
    while (spans.agg(F.max("span")).first()[0] or 0) > 0:
        spans = stored(spans.repartition("conv_id", F.floor(F.col("span") / SPANS_AT_ONCE))
                       .sortWithinPartitions("conv_id", "span").mapInArrow(_parse_spans, _SPANS), "spans")
    parsed = stored(spans.mapInArrow(_finish, "conv_id long, illegal long, cost long, audit string"), "repairs")
    count = lambda kind, name: F.count_if(F.col("fault") == kind).alias(name)
    width = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(width, F.lit(0)).cast("long").alias("gaps"),
        count(BLANK, "blank"), count(DUPLICATE, "duplicate"), count(TRUNCATED, "truncated"))
    edits = parsed.select("conv_id", "audit").mapInArrow(
        _apply, "conv_id long, place long, position long, new_role string")
    repaired = edits.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return faults.join(parsed, "conv_id"), repaired
