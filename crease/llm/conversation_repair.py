"""Repairing the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Turns can be kept, deleted or given another role, and empty ones inserted. Each conversation streams
twice through the task that holds it: from its last turn to its first, which leaves at every turn the best
next edit for each state of the grammar in one byte, and forward again along those edits. Spark's own sort
turns the order round and spills what is too large, so memory doesn't grow with a conversation's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACE = " \t\n\x0b\x0c\r"

#: Edits in ASCII order, which settles ties, and what each costs.
DELETE, INSERT, KEEP, REROLE = range(4)
EDITS = "DIKR"
COSTS = (4, 3, 0, 3)
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED_COST = 3

#: States: nothing yet, a system turn, a user turn that awaits its answer, a complete pair.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: The state after the user or assistant turn that each state awaits, and that turn's role.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
AWAITED = ("user", "user", "assistant", "user")
#: Least cost of finishing from each state when no turn is left.
AT_END = (0, 6, 3, 0)

#: A turn's kind is a number: its role's initial, plus 4 if it breaks off, plus 8 if it must go.
INITIALS = "sua"
OTHER = 3
LEGAL = {(0, 1), (1, 2), (2, 1)}


def _after_keeping(state: int, initial: int) -> int | None:
    """The state after a turn that stays as it is, or none where it can't stand."""
    if state == START and initial == 0:
        return SYSTEM
    return NEXT[state] if initial < OTHER and AWAITED[state][0] == INITIALS[initial] else None


@lru_cache(maxsize=100_000)
def step_back(costs: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    """Least costs from each state before a turn, given those after it, and the first edits that reach them.

    Costs are told as differences to the smallest, so that few combinations occur; edits take two bits a state.
    """
    broken = TRUNCATED_COST if kind & 4 else 0
    options = []
    for state in range(4):
        option = {DELETE: COSTS[DELETE] + costs[state]}
        if not kind & 8:
            option[REROLE] = COSTS[REROLE] + broken + costs[NEXT[state]]
            kept = _after_keeping(state, kind & 3)
            if kept is not None:
                option[KEEP] = broken + costs[kept]
        options.append(option)
    best = [min(option.values()) for option in options]
    for _ in range(3):
        best = [min(best[state], COSTS[INSERT] + best[NEXT[state]]) for state in range(4)]
    edits = 0
    for state, option in enumerate(options):
        option[INSERT] = COSTS[INSERT] + best[NEXT[state]]
        edits |= min(edit for edit, cost in option.items() if cost == best[state]) << 2 * state
    return tuple(cost - min(best) for cost in best), edits


@lru_cache(maxsize=100_000)
def step_forward(state: int, kind: int, edits: int) -> tuple[tuple[str, ...], int, int]:
    """The roles to insert before a turn, the edit of the turn itself and the state after it."""
    inserted = []
    while (edit := edits >> 2 * state & 3) == INSERT:
        inserted.append(AWAITED[state])
        state = NEXT[state]
    if edit == KEEP:
        return tuple(inserted), edit, _after_keeping(state, kind & 3)
    return tuple(inserted), edit, NEXT[state] if edit == REROLE else state


def _roles_missing(state: int) -> list[str]:
    """Roles to insert after the last turn."""
    return {SYSTEM: ["user", "assistant"], ASKED: ["assistant"]}.get(state, [])


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best edits to turns that come last turn first."""
    current, costs = object(), AT_END
    for batch in batches:
        chosen = []
        for conv_id, kind in zip(batch["conv_id"].to_pylist(), batch["kind"].to_pylist(), strict=True):
            if conv_id != current:
                current, costs = conv_id, AT_END
            costs, edits = step_back(costs, kind)
            chosen.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.int32())], names=[*batch.schema.names, "edits"])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of turns that come in order; inserted turns have no row of their own to copy."""
    none = object()
    current, state, step = none, START, 0
    for batch in batches:
        source, ids, steps, letters, roles = [], [], [], [], []

        def add(row, edit, role):
            nonlocal step
            source.append(row)
            ids.append(current)
            steps.append(step)
            letters.append(EDITS[edit])
            roles.append(role)
            step += 1

        columns = [batch[c].to_pylist() for c in ("conv_id", "kind", "edits", "role")]
        for row, (conv_id, kind, edits, role) in enumerate(zip(*columns, strict=True)):
            if conv_id != current:
                if current is not none:
                    for missing in _roles_missing(state):
                        add(None, INSERT, missing)
                current, state, step = conv_id, START, 0
            inserted, edit, after = step_forward(state, kind, edits)
            for missing in inserted:
                add(None, INSERT, missing)
                state = NEXT[state]
            add(row, edit, {KEEP: role, REROLE: AWAITED[state]}.get(edit))
            state = after
        yield _edit_rows(batch, source, ids, steps, letters, roles)
    if current is not none and (missing := _roles_missing(state)):
        n = len(missing)
        yield _edit_rows(batch, [None] * n, [current] * n, list(range(step, step + n)), [EDITS[INSERT]] * n, missing)


def _edit_rows(batch: pa.RecordBatch, source: list, ids: list, steps: list, letters: list, roles: list) -> pa.RecordBatch:
    rows = pa.array(source, pa.int64())
    copied = {c: batch[c].take(rows) for c in ("turn", "role", "text", "fault")}
    return pa.RecordBatch.from_pydict(
        {"conv_id": pa.array(ids, batch["conv_id"].type), "step": pa.array(steps, pa.int64()), "edit": pa.array(letters, pa.string()), **copied, "new_role": pa.array(roles, pa.string())}
    )


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn with its first fault, its kind and ``copy``, which counts equal turns of a conversation."""
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    texts = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    end = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~(end.endswith(".") | end.endswith("!") | end.endswith("?")), "truncated")
    )
    place = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    initial = F.when((F.col("role") == "") | (place == 0), OTHER).otherwise(place - 1)
    must_go = F.col("fault").isin("blank", "duplicate")
    kind = initial + F.when(must_go, 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    return texts.withColumn("copy", F.row_number().over(equal)).withColumn("fault", fault).withColumn("kind", kind.cast("int"))


def _order(backward: bool) -> list[Column]:
    if backward:
        return [F.desc_nulls_last("turn"), *map(F.desc, ("role", "text", "copy"))]
    return [F.asc_nulls_first("turn"), *map(F.asc, ("role", "text", "copy"))]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a legal structure, one row each, in order.

    Columns: conv_id, step (from 0), edit (K keeps a turn, R gives it another role, D deletes it, I inserts
    an empty one), turn, role, text and fault of the turn edited (null for I), and new_role (null for D).
    Roles count by their first letter. Faults are blank, duplicate (role and text occur earlier in the
    conversation) or truncated (no full stop, exclamation or question mark at the end). Blank and duplicate
    turns must go. Of equally cheap repairs the one whose edits read first in ASCII order is chosen.

    Turns are taken by ``turn``, nulls first, and by role and text where turns tie. A null role or text is
    empty. Rows without a conv_id are one conversation. An empty table gives no row; other columns are ignored.
    """
    names = ["conv_id", "turn", "role", "text", "fault", "kind", "copy"]
    whole = _faults(turns).select(names).repartition("conv_id")
    schema = whole.schema
    chosen = whole.sortWithinPartitions("conv_id", *_order(backward=True)).mapInArrow(_choose_edits, schema.add("edits", "integer"))
    types = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    edits = f"conv_id {types['conv_id']}, step long, edit string, turn {types['turn']}, role string, text string, fault string, new_role string"
    return chosen.sortWithinPartitions("conv_id", *_order(backward=False)).mapInArrow(_apply_edits, edits)


class _Report:
    """What a conversation's edits add up to, gathered edit by edit."""

    def __init__(self):
        self.first = self.last = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial, self.audit, self.repaired = None, bytearray(), hashlib.sha256()
        self.any = False

    def add(self, edit: str, turn, role: str | None, text: str | None, fault: str | None, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[EDITS.index(edit)]
        if edit != "I":
            if turn is not None and (self.last is None or turn != self.last):
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.distinct += 1
            initial = INITIALS.find(role[0]) if role else -1
            self.illegal += self.initial is not None and (self.initial, initial) not in LEGAL
            self.initial = initial
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.repaired.update(f"{chr(10) if self.any else ''}{new_role}:{text or ''}".encode())
            self.any = True

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, and what :func:`repair_conversations` does about it.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), turns by fault, illegal
    (neighbouring roles that can't follow each other), cost and letters of the edits (audit), and a checksum
    of the repaired turns as ``role:text`` lines. Conversations named in ``conversations`` (column conv_id) that
    have no turn are reported too, with nothing wrong and nothing done.
    """
    id_type = turns.schema["conv_id"].dataType
    fields = [("conv_id", to_arrow_type(id_type)), *((c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in REPORT.split(", "))]
    schema = pa.schema(fields)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = object()
        current, report = none, _Report()
        for batch in batches:
            rows = []
            columns = [batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "role", "text", "fault", "new_role")]
            for conv_id, *edit in zip(*columns, strict=True):
                if conv_id != current:
                    if current is not none:
                        rows.append((current, *report.row()))
                    current, report = conv_id, _Report()
                report.add(*edit)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)
        if current is not none:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, *report.row()), strict=True))], schema=schema)

    # The edits of a conversation still lie in one partition, in order.
    reports = repair_conversations(turns).mapInArrow(summed, f"conv_id {id_type.simpleString()}, {REPORT}")
    if conversations is None:
        return reports
    named = conversations.select(F.col("conv_id").alias("named_id")).distinct()
    joined = named.join(reports, F.col("named_id").eqNullSafe(F.col("conv_id")), "left")
    nothing = dict(zip((f[0] for f in fields[1:]), _Report().row(), strict=True))
    return joined.select(F.col("named_id").alias("conv_id"), *[F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()])
