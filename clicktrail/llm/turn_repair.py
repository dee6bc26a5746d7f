"""Repairs the order of roles in conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest repair is a shortest path: its cost from any turn
on depends only on what the next role must be. One pass over a conversation,
last turn first, works these costs out and stores them only at square numbers
of turns from the end. A second pass goes forward, works out the costs again
between two stored ones, and writes the edits. So a task holds about the square
root of a conversation's turns, however long it is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: What an edit costs, and what is added for a kept turn that breaks off.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What came last: nothing, a system, a user or an assistant turn. A conversation may end after nothing or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = (_NOTHING, _SYSTEM, _USER, _ASSISTANT)
#: The state after a user or assistant turn that belongs there, by the state before.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}

#: Costs are stored from this many turns on, so that short conversations go without.
FIRST_STORED = 64

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Initials of adjacent roles that may follow one another.
_LEGAL = {"su", "ua", "au"}


def _after(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this role, or None if it can't stand there."""
    if initial == "s":
        return _SYSTEM if state == _NOTHING else None
    following = _NEXT[state]
    return following if initial == _NAMES[following][0] else None


def _with_insertions(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):
        costs = [min(costs[s], COSTS[INSERT] + costs[_NEXT[s]]) for s in _STATES]
    return tuple(costs)


#: The costs when no turn is left.
_END = _with_insertions([0, math.inf, math.inf, 0])


def _costs_from(initial: str, fault: str | None, later: tuple[float, ...]) -> tuple[float, ...]:
    """The least cost from a turn on, for each state before it, given those after it."""
    costs = [COSTS[DELETE] + later[s] for s in _STATES]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for s in _STATES:
            costs[s] = min(costs[s], COSTS[REROLE] + extra + later[_NEXT[s]])
            kept = _after(s, initial)
            if kept is not None:
                costs[s] = min(costs[s], extra + later[kept])
    return _with_insertions(costs)


def _walk(state: int, turns: list[tuple], later: tuple[float, ...], last: bool) -> Iterator[tuple[int, str, int | None, int]]:
    """(state, edit, turn's place or None, cost) of the cheapest edits that come first in the alphabet.

    `turns` are pairs of a role's initial and a fault, `later` the costs after
    them. Insertions after the final turn are made only if this is the `last` part.
    """
    costs = [later]
    for initial, fault in reversed(turns):
        costs.append(_costs_from(initial, fault, costs[-1]))
    costs.reverse()
    at = 0
    while at < len(turns) or (last and state not in (_NOTHING, _ASSISTANT)):
        here = costs[at][state]
        if at < len(turns) and COSTS[DELETE] + costs[at + 1][state] == here:
            yield state, DELETE, at, COSTS[DELETE]
            at += 1
        elif COSTS[INSERT] + costs[at][_NEXT[state]] == here:
            state = _NEXT[state]
            yield state, INSERT, None, COSTS[INSERT]
        else:
            initial, fault = turns[at]
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            kept = _after(state, initial)
            if kept is not None and extra + costs[at + 1][kept] == here:
                state = kept
                yield state, KEEP, at, extra
            else:
                state = _NEXT[state]
                yield state, REROLE, at, COSTS[REROLE] + extra
            at += 1


def _is_stored(number: int, first: int) -> bool:
    return number >= first and math.isqrt(number) ** 2 == number


def find_faults(turns: DataFrame) -> DataFrame:
    """`turns` with digest, copy (1 for the first turn of its role and text in the conversation) and its first fault, if any."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"digest": F.md5("text"), "ending": F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))})
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault",
        F.when(F.col("ending") == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("ending").isin(".", "!", "?"), TRUNCATED),
    ).drop("ending")


def _stored_costs(marked: DataFrame, first_stored: int) -> DataFrame:
    """The keys of the turns at which costs are stored, with the costs from there on."""
    keys = ["conv_id", "turn", "role", "digest", "copy"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, number, costs = None, 0, _END
        for batch in batches:
            chosen, stored = [], []
            columns = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "role", "fault")]
            for row, (conv, role, fault) in enumerate(zip(*columns)):
                if number == 0 or conv != at:
                    at, number, costs = conv, 0, _END
                number += 1
                costs = _costs_from(role[:1], fault, costs)
                if _is_stored(number, first_stored):
                    chosen.append(row)
                    stored.append([int(c) for c in costs])
            kept = batch.select(keys).take(pa.array(chosen, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(stored, pa.list_(pa.int64()))], names=[*keys, "costs"])

    backwards = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("digest"), F.desc("copy")]
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in marked.select(*keys).schema.fields]
    return (
        marked.select(*keys, "fault")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *backwards)
        .mapInArrow(run, ", ".join([*fields, "costs array<bigint>"]))
    )


def repair_conversations(turns: DataFrame, first_stored: int = FIRST_STORED) -> DataFrame:
    """Every turn with what became of it, and the inserted ones, in order within one partition for each conversation.

    `turns` has conv_id, turn (its number; null comes first, and turns that
    share one go by role and a digest of the text), role and text; other columns are ignored.
    Only the role's first letter counts. Null roles and texts read as empty, a
    turn without anything but white space is blank, and rows without conv_id
    form one conversation. An empty table gives an empty result.

    Returns conv_id, turn, old_role, fault (blank, duplicate, truncated or
    null), edit (one of K, R, D and I), cost, role and text. Turn and old_role
    are null for inserted turns, which have no text. Of equally cheap repairs
    the one whose edits come first in the alphabet is taken.
    """
    marked = find_faults(turns)
    rows = marked.withColumn("costs", F.lit(None).cast("array<bigint>")).unionByName(
        _stored_costs(marked, first_stored), allowMissingColumns=True
    )
    kind, number = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, held, begun, types = None, _NOTHING, [], False, None

        def settle(later: tuple, last: bool) -> list[tuple]:
            nonlocal state, held
            out = []
            for state, edit, place, cost in _walk(state, [(role[:1], fault) for _, role, _, fault in held], later, last):
                if place is None:
                    out.append((at, None, None, None, edit, cost, _NAMES[state], ""))
                else:
                    turn, role, text, fault = held[place]
                    out.append((at, turn, role, fault, edit, cost, _NAMES[state] if edit == REROLE else role, text))
            held = []
            return out

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            names = ["conv_id", "turn", "old_role", "fault", "edit", "cost", "role", "text"]
            columns = list(zip(*done)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            text = pa.string()
            types = [batch.schema.field(0).type, batch.schema.field(1).type, text, text, text, pa.int64(), text, text]
            done = []
            for conv, turn, role, text, fault, costs in zip(*(c.to_pylist() for c in batch.columns)):
                if not begun or conv != at:
                    if begun:
                        done += settle(_END, True)
                    at, state, begun = conv, _NOTHING, True
                if costs is not None:
                    done += settle(tuple(costs), False)
                else:
                    held.append((turn, role, text, fault))
            yield batch_of(done)
        if begun:
            yield batch_of(settle(_END, True))

    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "copy", F.col("costs").isNull())
        .select("conv_id", "turn", "role", "text", "fault", "costs")
        .mapInArrow(
            run,
            f"conv_id {kind}, turn {number}, old_role string, fault string, edit string, cost bigint, role string, text string",
        )
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, whose rows must still be in order.

    gaps counts the numbers that no turn has between the first and the last;
    blank, duplicate and truncated count faults, illegal the adjacent roles
    that may not follow one another, all before the repair. audit lists the
    edits, and repaired_sha256 covers role, colon and text of the repaired
    turns, joined by line feeds.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts, first, last, before, audit, running, types = None, None, None, None, None, [], None, None

        def done() -> tuple:
            gaps = 0 if first is None else last - first + 1 - counts["turns"]
            return (at, gaps, *(counts[c] for c in names[2:7]), "".join(audit), running.hexdigest())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            out = []
            for conv, turn, old_role, fault, edit, cost, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if counts is None or conv != at:
                    if counts is not None:
                        out.append(done())
                    at, counts = conv, dict.fromkeys([*names[2:7], "turns", "written"], 0)
                    first = last = before = None
                    audit, running = [], hashlib.sha256()
                if edit != INSERT:
                    if turn is not None and turn != last:
                        first, last = turn if first is None else first, turn
                        counts["turns"] += 1
                    if fault:
                        counts[fault] += 1
                    counts["illegal"] += before is not None and before + old_role[:1] not in _LEGAL
                    before = old_role[:1]
                if edit != DELETE:
                    running.update(("\n" if counts["written"] else "").encode() + f"{role}:{text}".encode())
                    counts["written"] += 1
                counts["cost"] += cost
                audit.append(edit)
            yield batch_of(out)
        if counts is not None:
            yield batch_of([done()])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in names[1:7])
    return repaired.mapInArrow(run, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")
