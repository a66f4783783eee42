"""Repair of conversations whose turns are damaged: the cheapest edits that restore their structure.

A conversation is sound if it has an optional system turn and then user and
assistant turns in alternation, the assistant last.  States of that pattern
times turns form a lattice, edits are its arcs.  An auction sets the prices:
a path from a node grows along the cheapest arc or, where the node's price is
below that, raises it and draws back.  Prices then are the exact costs of what
is left to do, so the arcs that a price pays for exactly are the cheapest
edits, and following the first of them by name gives one answer on ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamcurve.llm.tables import in_short_batches

#: What edits cost; a turn that stays although it is cut off costs REWORK on top.
DELETE, INSERT, REROLE, REWORK = 4, 3, 3, 3
#: Faults of a turn.  Blank turns and repeats have to go.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: What the pattern has seen last: nothing, a system, a user or an assistant turn; and what an added turn makes of it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def kept(state: int, initial: str) -> int | None:
    """The state behind a turn that stays as it is, or None where it may not."""
    role = INITIALS.get(initial)
    return role if role == NEXT[state] or (role == SYSTEM and state == NOTHING) else None


def edits(state: int, initial: str, fault: int) -> Iterator[tuple[str, int, int, bool]]:
    """Arcs from a state before a turn: the edit's initial, its cost, the next state, whether it uses the turn up."""
    yield "I", INSERT, NEXT[state], False
    yield "D", DELETE, state, True
    if fault in (SOUND, TRUNCATED):
        more = REWORK if fault == TRUNCATED else 0
        yield "R", REROLE + more, NEXT[state], True
        if (to := kept(state, initial)) is not None:
            yield "K", more, to, True


def auction(arcs: dict[int, list[tuple[str, int, int, bool]]], after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, bool], ...]]:
    """Prices of the four states before a turn, and the first edit by name that each pays for exactly.

    ``after`` are the prices behind the turn.
    """
    prices, settled = [0] * 4, set()
    value = lambda arc: arc[1] + (after if arc[3] else prices)[arc[2]]
    for origin in arcs:
        path = [origin]
        while True:
            best = min(arcs[path[-1]], key=value)
            if prices[path[-1]] < value(best):
                prices[path[-1]] = value(best)
                path = path[:-1] or path
            elif best[3] or best[2] in settled:
                break
            else:
                path.append(best[2])
        settled.add(origin)
    return tuple(prices), tuple(min((a[0], a[2], a[3]) for a in arcs[state] if value(a) == prices[state]) for state in arcs)


@cache
def before(initial: str, fault: int, after: tuple[int, ...]):
    """``auction`` for a turn; few different prices occur, as they are relative to the lowest."""
    return auction({state: list(edits(state, initial, fault)) for state in NEXT}, after)


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The cost and the initials of the edits that repair turns given by their role's initial and fault."""
    # Behind the last turn a conversation may end with nothing or an assistant turn, or turns are added.
    ending = {state: [("", 0, state, True)] if state in (NOTHING, ASSISTANT) else [("I", INSERT, NEXT[state], False)] for state in NEXT}
    prices, moves = auction(ending, (0, 0, 0, 0))
    base, trail = 0, [moves]
    for initial, fault in reversed(turns):
        low = min(prices)
        base += low
        prices, moves = before(initial, fault, tuple(p - low for p in prices))
        trail.append(moves)
    state, audit = NOTHING, []
    while trail:
        name, state, done = trail[-1][state]
        audit.append(name)
        if done:
            trail.pop()
    return base + prices[NOTHING], "".join(audit)


def plain(turns: DataFrame) -> DataFrame:
    return in_short_batches(turns).select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    gaps: numbers missing between the first and the last turn.  blank,
    duplicate (role and text of an earlier turn) and truncated (no full stop,
    question or exclamation mark at the end) count turns by their first fault,
    illegal neighbours whose roles may not follow each other.  audit has one
    letter for each edit: Keep, Delete, Rerole, Insert; of equally cheap ones
    the first by alphabet.  Null roles and texts are empty, turns without
    number come first and do not count for gaps.  Turns of one number go by
    role and text.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    marked = plain(turns).repartition("conv_id").withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == DUPLICATE).select(
        "conv_id", "turn", F.substring("role", 1, 1), "fault")
    kind = turns.schema["conv_id"].dataType

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = ["conv_id", *COUNTS, "audit"], []
        held, numbers, missing, illegal = [], None, 0, 0  # of the conversation at hand: codes, last number, counts

        def finish(conversation):
            faults = [fault for _, fault in held]
            cost, audit = cheapest(held)
            rows.append((conversation, missing, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit))

        def table():
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * len(COUNTS), pa.string()])], names)

        current = id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for conversation, number, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conversation != current:
                    finish(current)
                    held, numbers, missing, illegal = [], None, 0, 0
                current = conversation
                if number is not None:
                    missing += max(0, number - numbers - 1) if numbers is not None else 0
                    numbers = number
                illegal += bool(held) and held[-1][0] + initial not in ("su", "ua", "au")
                held.append((initial, fault))
            yield table()
            rows.clear()
        if held:
            finish(current)
            yield table()

    return ordered.mapInArrow(repair, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits that ``repairs`` found for them.

    The turns of a conversation follow each other in one partition.
    """
    steps = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = plain(turns).union(steps).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")  # a null role, that of the edits, leads
    kind = turns.schema["conv_id"].dataType

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, NOTHING

        def added() -> Iterator[tuple]:
            """Turns to insert here."""
            nonlocal at, place, state
            while audit[at:at + 1] == "I":
                state, at, place = NEXT[state], at + 1, place + 1
                yield current, place, ROLES[state], ""

        current = None
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if role is None:
                    audit, at, place, state, current = text, 0, 0, NOTHING, conversation
                else:
                    name, at = audit[at], at + 1
                    if name != "D":
                        state = kept(state, role[:1]) if name == "K" else NEXT[state]
                        place += 1
                        rows.append((current, place, role if name == "K" else ROLES[state], text))
                rows += added()
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.column(0).type, pa.int64(), pa.string(), pa.string()])], ["conv_id", "place", "role", "text"])

    return ordered.mapInArrow(edit, f"conv_id {kind.simpleString()}, place long, role string, text string")
