"""Repair the turn structure of conversations by weighted interval parsing.

A sound conversation is an optional system turn and then one or more pairs of user and assistant,
or nothing at all.  In Chomsky normal form its grammar has a symbol for each pair of states (p, q),
"what leads from p to q", and the binary rules (p, q) -> (p, r) (r, q).  A cell of the chart holds,
for each symbol, the cheapest edits of a span of turns, as (cost, audit); equal costs go to the
audit that sorts first.  Inserted turns are closed over in the cells of single turns.  Every split
of a span gives the same cell, so one split a span is enough, and spans double in length from level
to level.

The audit has a letter for each edit: K keep, R change the role, D delete, I insert.

All turns are put in order once, across partitions.  Every partition parses its own stretch of a
conversation, and only these stretches meet, so one huge conversation is spread like any other rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES, ENDS = 4, (0, 3)
STEPS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
FAULTS = ("", "blank", "duplicate", "truncated")

#: Per pair of states, (cost, audit) of the cheapest edits, or None if no edits lead there.
Cell = tuple[tuple[tuple[int, str] | None, ...], ...]


def code(initial: str, fault: str) -> str:
    """One letter for what matters of a turn: the role's initial (another than s, u or a counts as x) and its fault."""
    return chr(65 + 4 * "suax".index(initial) + FAULTS.index(fault))


def _cell(ways: list[tuple[int, int, int, str]]) -> Cell:
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start, end, cost, audit in ways:
        best[start, end] = min(best.get((start, end), (cost, audit)), (cost, audit))
    return tuple(tuple(best.get((p, q)) for q in range(STATES)) for p in range(STATES))


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return _cell([(p, q, x[0] + y[0], x[1] + y[1]) for p in range(STATES) for r, x in enumerate(left[p]) if x for q, y in enumerate(right[r]) if y])


@functools.cache
def _inserted() -> Cell:
    """Edits of no turn: nothing, or inserted user and assistant turns."""
    nothing = [(p, p, 0, "") for p in range(STATES)]
    cell = _cell(nothing + [(p, q, INSERT, "I") for x in "ua" for p, q in STEPS[x]])
    return join(cell, join(cell, cell))


@functools.cache
def _turn(letter: str) -> Cell:
    """Edits of one turn, with any turns inserted around it."""
    initial, fault = "suax"[(ord(letter) - 65) // 4], FAULTS[(ord(letter) - 65) % 4]
    ways = [(p, p, DELETE, "D") for p in range(STATES)]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        ways += [(p, q, extra, "K") for p, q in STEPS.get(initial, [])]
        ways += [(p, q, extra + REROLE, "R") for x in "ua" for p, q in STEPS[x]]
    return join(_inserted(), join(_cell(ways), _inserted()))


def parse(codes: str) -> Cell:
    """The cell of a span of turns; what short spans gave is remembered."""
    spans = [_short(codes[start:start + 8]) for start in range(0, len(codes), 8)]
    return _upwards(spans)


@functools.lru_cache(1 << 14)
def _short(codes: str) -> Cell:
    return _upwards([_turn(x) for x in codes])


def _upwards(spans: list[Cell]) -> Cell:
    while len(spans) > 1:
        spans = [join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else _inserted()


def order_turns(turns: DataFrame) -> DataFrame:
    """All turns in order of conversation and turn number (nulls first), with their place: conv_id, turn, role, text, row_id.

    Turns of the same number keep the order in which the table holds them.  A null role or text
    counts as empty; a null conv_id is a conversation of its own; other columns are left out.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    keys = ["conv_id", "turn", "read"]
    ordered = rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("read")
    return materialize(ordered).withColumn("row_id", F.monotonically_increasing_id())  # the checkpoint's partitions stay as they are


class _Stretch:
    """Consecutive turns of one conversation: first row, next row, codes, and lowest, highest and number of turn numbers."""

    def __init__(self, conversation: int | None, row: int):
        self.conversation, self.first, self.next, self.codes = conversation, row, row, []
        self.low = self.high = None
        self.turns = 0

    def add(self, codes: str, numbers: list[int]) -> None:
        self.codes.append(codes)
        self.next += len(codes)
        if numbers:
            self.turns += len(numbers) - (self.high == numbers[0])
            self.low, self.high = numbers[0] if self.low is None else self.low, numbers[-1]


def _parsed(stretches: list[_Stretch]) -> pa.RecordBatch:
    codes = ["".join(x.codes) for x in stretches]
    cells = [[way or (-1, "") for row in parse(x) for way in row] for x in codes]
    columns = {"conv_id": pa.array([x.conversation for x in stretches], pa.int64()), "row_id": pa.array([x.first for x in stretches], pa.int64()), "codes": pa.array(codes, pa.string()),
               "costs": pa.array([[cost for cost, _ in cell] for cell in cells], pa.list_(pa.int64())), "audits": pa.array([[audit for _, audit in cell] for cell in cells], pa.list_(pa.string())),
               **{name: pa.array([getattr(x, name) for x in stretches], pa.int64()) for name in ("low", "high", "turns")}}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each run of consecutive turns of one conversation."""
    last: _Stretch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        conversation, turn = (batch.column(i).fill_null(0).to_numpy() for i in (0, 1))
        unknown, unnumbered = (batch.column(i).is_null().to_numpy(zero_copy_only=False) for i in (0, 1))
        row, codes = batch.column(2).to_numpy(), "".join(batch.column(3).to_pylist())
        borders = (np.diff(conversation) != 0) | (np.diff(unknown.astype(int)) != 0) | (np.diff(row) != 1)
        starts = [0, *(np.flatnonzero(borders) + 1).tolist()]
        done = []
        for a, b in zip(starts, [*starts[1:], len(row)], strict=True):
            key = None if unknown[a] else int(conversation[a])
            if last is None or last.conversation != key or last.next != row[a]:
                done += [last] if last else []
                last = _Stretch(key, int(row[a]))
            last.add(codes[a:b], np.unique(turn[a:b][~unnumbered[a:b]]).tolist())
        yield _parsed(done)
    if last:
        yield _parsed([last])


def _edits(first_rows: list[tuple[int, int]], codes: str, audit: str) -> list[dict]:
    """What becomes of each turn: its place in the repaired conversation, its row (none for an inserted one), and the new role if it gets one."""
    rows = (row for first, size in first_rows for row in range(first, first + size))
    edits, before, at = [], "", 0
    for edit in audit:
        row = None if edit == "I" else next(rows)
        initial = "" if row is None else "suax"[(ord(codes[at]) - 65) // 4]
        at += row is not None
        if edit != "D":
            before = initial if edit == "K" else "a" if before == "u" else "u"
            edits.append({"position": len(edits), "row_id": row, "edit": edit, "new_role": None if edit == "K" else ROLES[before]})
    return edits


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each conversation and read off its cheapest repair."""
    edit = pa.struct([("position", pa.int64()), ("row_id", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])
    kinds = {"conv_id": pa.int64(), "gaps": pa.int64(), **{x: pa.int64() for x in (*FAULTS[1:], "illegal", "cost")}, "audit": pa.string(), "edits": pa.list_(edit)}
    for batch in batches:
        found = []
        for conversation, stretches in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            codes = "".join(x["codes"] for x in stretches)
            cells = []
            for x in stretches:
                flat = [None if cost < 0 else (cost, audit) for cost, audit in zip(x["costs"], x["audits"], strict=True)]
                cells.append(tuple(tuple(flat[p:p + STATES]) for p in range(0, len(flat), STATES)))
            whole = _upwards(cells)
            cost, audit = min(whole[0][q] for q in ENDS if whole[0][q])
            faults = [(ord(x) - 65) % 4 for x in codes]
            initials = "".join("suax"[(ord(x) - 65) // 4] for x in codes)
            numbered = [x for x in stretches if x["turns"]]
            different = sum(x["turns"] for x in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
            found.append({"conv_id": conversation, "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - different if numbered else 0,
                          **{name: faults.count(i) for i, name in enumerate(FAULTS) if name}, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                          "cost": cost, "audit": audit, "edits": _edits([(x["row_id"], len(x["codes"])) for x in stretches], codes, audit)})
        yield pa.RecordBatch.from_arrays([pa.array([x[name] for x in found], kind) for name, kind in kinds.items()], list(kinds))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, from the result of ``order_turns``: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, edits.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow
    one another.  A turn counts under its first fault: blank; a duplicate of an earlier turn's role
    and text; or truncated, when its last visible character is none of ``.!?``.  The first two must
    be deleted.  ``edits`` lists the turns of the repaired conversation.  A conversation's audit and
    edits stand in one row, a letter and about 50 bytes for each of its turns.
    """
    digest, end = F.sha2("text", 256), F.rtrim("text", F.lit(WHITE))
    first = ordered.groupBy("conv_id", "role", digest.alias("digest")).agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("first"))
    fault = F.when(end == "", 1).when(F.col("first").isNull(), 2).when(~F.substring(end, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    place = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    codes = ordered.join(first, "row_id", "left").select("conv_id", "turn", "row_id", F.char(65 + 4 * place + fault).alias("code"))
    spans = codes.repartitionByRange("row_id").sortWithinPartitions("row_id").mapInArrow(
        _stretches, "conv_id long, row_id long, codes string, costs array<long>, audits array<string>, low long, high long, turns long")
    together = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("row_id", "codes", "costs", "audits", "low", "high", "turns"))).alias("stretches"))
    return together.mapInArrow(_whole, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                       "edits array<struct<position: long, row_id: long, edit: string, new_role: string>>")


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, position, role, text, edit.  Inserted turns have an empty text."""
    edits = repairs.select("conv_id", F.explode("edits").alias("new")).select("conv_id", "new.*")
    kept = ordered.select("row_id", "role", "text")
    return edits.join(kept, "row_id", "left").select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
