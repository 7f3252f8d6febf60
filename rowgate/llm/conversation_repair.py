"""Find the cheapest edits that give every conversation its expected structure.

A sound conversation opens with at most one system turn, then user and
assistant take turns, and the assistant speaks last; it may also be empty.
Faulty turns are of three kinds, and the first that applies counts: blank,
duplicate of an earlier turn, or truncated (no closing mark at the end).  A turn
can be kept, get another role, be deleted, or be preceded by an inserted empty
turn, at the costs below.  Of equally cheap audits (one letter for each edit)
the least in ASCII order is chosen.

This is a shortest path through four states.  Long conversations are cut into
chunks that are solved at the same time: each starts from a speculative cost
vector for every state that may follow.  As a rule these vectors soon differ
only by constants, so what follows a chunk doesn't matter to it.  Where they
don't, passes join a chunk's vectors with those of later chunks, twice as many
each time, until they do.  The stitched costs then guide the choice of edits.

Missing roles and texts count as one space.  Turns are ordered by number, missing
ones first, then by role and text (its first 64 characters, then its digest).  A
conversation's audit is one string, a letter for each turn.  An empty table
gives empty results.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.ordering import number_in_order
from rowgate.workspace import cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns in a chunk.
CHUNK = 4096
BLANKS = " \t\n\v\f\r"

#: States: the last role so far, where 0 stands for none.
NONE, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: The state after a further user or assistant turn.
TURN = (USER, USER, ASSISTANT, USER)
#: One letter for a turn: its role's initial (s, u, a, other), then sound, truncated or to be deleted.
CODES = "abcdefghijkl"
#: No state costs more than this above another, since at most two insertions and a deletion make up for it.
SPREAD = 2 * INSERT + DELETE

Costs = tuple[int, ...]


def _with_insertions(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[TURN[state]]) for state, c in enumerate(costs)]
    return costs


#: What the end of a conversation costs from each state.
END = tuple(_with_insertions([0, SPREAD, SPREAD, 0]))


def _options(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of a turn."""
    fault, initial = divmod(CODES.index(code), 4)
    yield "D", DELETE, state
    if fault < 2:
        role = initial + 1
        if role == TURN[state] or role == SYSTEM and state == NONE:
            yield "K", TRUNCATED * fault, role
        yield "R", REROLE + TRUNCATED * fault, TURN[state]


@functools.cache
def _before(code: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn, given those after it, as differences from the least, and that."""
    costs = _with_insertions([min(cost + after[to] for _, cost, to in _options(code, state)) for state in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@functools.cache
def _edit(code: str, after: Costs, state: int) -> tuple[str, int, int]:
    """Letters of the least of the cheapest ways past a turn, their cost and the next state."""
    costs, least = _before(code, after)
    letters, paid, last = "", 0, "I"
    while last == "I":
        left = costs[state] + least
        ways = {letter: (cost, to) for letter, cost, to in _options(code, state) if cost + after[to] == left}
        if INSERT + costs[TURN[state]] + least == left:
            ways["I"] = (INSERT, TURN[state])
        last = min(ways)
        cost, state = ways[last]
        letters, paid = letters + last, paid + cost
    return letters, paid, state


def _costs(codes: str, after: Costs) -> list[int]:
    """Costs before a chunk."""
    total = 0
    for code in reversed(codes):
        after, least = _before(code, after)
        total += least
    return [total + c for c in after]


def _edits(codes: str, after: Costs, state: int) -> tuple[list[tuple[str, int]], int, int]:
    """Letters for each turn with the state that they start from, their cost and the last state."""
    behind = [after]
    for code in reversed(codes):
        behind.append(_before(code, behind[-1])[0])
    found, total = [], 0
    for code, costs in zip(codes, behind[-2::-1]):
        letters, cost, to = _edit(code, costs, state)
        found.append((letters, state))
        state, total = to, total + cost
    return found, total, state


def _joined(far: str, near: str) -> Column:
    """Costs through two neighbouring spans: from each state before the near one to each behind the far one."""
    at = lambda c, i, j: F.element_at(c, 4 * i + j + 1)
    return F.array(*(F.least(*(at(far, i, m) + at(near, m, j) for m in range(4))) for i in range(4) for j in range(4)))


def _settled(costs: str) -> Column:
    """Whether the four vectors differ only by constants."""
    at = lambda i, j: F.element_at(costs, 4 * i + j + 1)
    return functools.reduce(Column.__and__, (at(i, j) - at(i, 0) == at(0, j) - at(0, 0) for i in (1, 2, 3) for j in (1, 2, 3)))


def _settle(spans: DataFrame, step: int) -> DataFrame:
    """``(conv, chunk, vector)`` from ``(conv, chunk, costs)``: what holds beyond each chunk no longer matters.

    Each pass joins unsettled spans with the one behind them, so their length doubles.
    """
    ahead = F.when(~_settled("costs"), F.col("chunk") + step)
    spans = cut_lineage(spans.withColumn("ahead", ahead))
    while spans.where("ahead IS NOT NULL").limit(1).count():
        others = spans.select("conv", F.col("chunk").alias("ahead"), F.col("ahead").alias("next"), F.col("costs").alias("far"))
        both = spans.join(others, ["conv", "ahead"], "left").select(
            "conv", "chunk", "next", F.when(F.col("far").isNull(), F.col("costs")).otherwise(_joined("far", "costs")).alias("costs"))
        spans = cut_lineage(both.select("conv", "chunk", "costs", F.when(~_settled("costs"), F.col("next")).alias("ahead")))
    return spans.select("conv", "chunk", F.slice("costs", 1, 4).alias("vector"))


def _speculate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs before each chunk for every state that may follow it, or for the conversation's end."""
    guesses = [tuple(_with_insertions([0 if s == t else SPREAD for s in range(4)])) for t in range(4)]
    for chunks in batches:
        costs = [[c for after in ([END] * 4 if closes else guesses) for c in _costs(codes, after)]
                 for codes, closes in zip(chunks["codes"], chunks["closes"])]
        yield chunks[["conv", "chunk"]].assign(costs=costs)


def _states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state behind each chunk for every state before it, as costs of 0 for the right one."""
    for chunks in batches:
        costs = []
        for codes, after, opens in zip(chunks["codes"], chunks["after"], chunks["opens"]):
            last = [_edits(codes, _relative(after), NONE if opens else state)[2] for state in range(4)]
            costs.append([int(state != to) for to in last for state in range(4)])
        yield chunks[["conv", "chunk"]].assign(costs=costs)


def _relative(after) -> Costs:
    return END if after is None else tuple(int(c - min(after)) for c in after)


_TURN = "struct<at: long, letters: string, state: int, open: boolean>"


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each chunk; ``open`` marks a last turn that an empty assistant turn must follow."""
    for chunks in batches:
        rows = []
        for c in chunks.itertuples():
            edits, cost, state = _edits(c.codes, _relative(c.after), int(c.state))
            unanswered = c.closes and state == USER
            turns = [{"at": c.at + i, "letters": letters, "state": before, "open": False} for i, (letters, before) in enumerate(edits)]
            turns[-1]["open"] = unanswered
            initials = [CODES.index(code) % 4 for code in (c.previous or "") + c.codes]
            illegal = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(initials, initials[1:]))
            rows.append((c.conv, c.chunk, "".join(e for e, _ in edits) + "I" * unanswered, cost + INSERT * unanswered, illegal, turns))
        yield pd.DataFrame(rows, columns=["conv", "chunk", "audit", "cost", "illegal", "turns"])


class Repair(NamedTuple):
    #: One row for each conversation: its faults, and cost and letters of the edits.
    report: DataFrame
    #: The repaired turns: ``(conv_id, at, part, role, text, edit)``, in order of ``at`` and ``part``.
    turns: DataFrame


def repair_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", chunk: int = CHUNK) -> Repair:
    """Audit and repair all conversations, at most ``chunk`` turns at a time."""
    words, who = F.coalesce(text, F.lit(" ")), F.coalesce(role, F.lit(" "))
    bare = F.rtrim(words, F.lit(BLANKS))
    rows = number_in_order(turns.select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"), who.alias("role"), words.alias("text"),
        F.left(words, F.lit(64)).alias("head"), F.sha2(words, 256).alias("digest"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(*".!?")).alias("open")), "id", "turn", "role", "head", "digest")
    # Positions are unique, so joins on them spread evenly whatever conversation the rows belong to.
    new = rows.groupBy("id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("open"), "truncated")
    faults = cut_lineage(rows.select("at", "id", "turn", "role", "blank", "open").join(new, "at", "left").select(
        "at", "id", "turn", "role", fault.alias("fault")))

    of = lambda kind: F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = cut_lineage(faults.groupBy("id").agg(
        F.min("at").alias("conv"), F.max("at").alias("last"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        of("blank"), of("duplicate"), of("truncated")))

    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1)))
    initial = F.when(initial > 0, initial).otherwise(4).cast("int")
    kind = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    coded = faults.select("id", "at", F.substring(F.lit(CODES), initial + kind, F.lit(1)).alias("code"))
    pieces = F.array_sort(F.collect_list(F.struct("at", "code")))
    chunks = coded.groupBy("id", F.expr(f"at div {chunk}").alias("chunk")).agg(
        F.min("at").alias("at"), F.array_join(F.transform(pieces, lambda p: p["code"]), "").alias("codes"))
    bounds = report.select(F.col("id").alias("own"), "conv", "last")
    chunks = cut_lineage(chunks.join(bounds, F.col("id").eqNullSafe(F.col("own"))).select(
        "conv", "chunk", "at", "codes", (F.col("at") == F.col("conv")).alias("opens"),
        (F.col("at") + F.length("codes") > F.col("last")).alias("closes")))

    parts = chunks.where("NOT (opens AND closes)")
    neighbour = lambda df, step, *columns: df.select("conv", (F.col("chunk") + step).alias("chunk"), *columns)
    costs = _settle(parts.mapInPandas(_speculate, "conv long, chunk long, costs array<long>"), 1)
    parts = parts.join(neighbour(costs, -1, F.col("vector").alias("after")), ["conv", "chunk"], "left")
    states = _settle(parts.mapInPandas(_states, "conv long, chunk long, costs array<long>"), -1)
    parts = parts.join(neighbour(states, 1, (F.array_position("vector", 0) - 1).alias("state")), ["conv", "chunk"], "left")
    parts = parts.join(neighbour(chunks, 1, F.right("codes", F.lit(1)).alias("previous")), ["conv", "chunk"], "left")
    whole = chunks.where("opens AND closes").selectExpr(
        "*", "CAST(NULL AS array<long>) AS after", "0L AS state", "CAST(NULL AS string) AS previous")
    edits = cut_lineage(whole.unionByName(parts.withColumn("state", F.coalesce("state", F.lit(0)))).mapInPandas(
        _audit, f"conv long, chunk long, audit string, cost long, illegal long, turns array<{_TURN}>"))

    audits = F.array_sort(F.collect_list(F.struct("chunk", "audit")))
    totals = edits.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(audits, lambda a: a["audit"]), "").alias("audit"))
    report = report.join(totals, "conv").select(
        F.col("id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repair(report, _repaired(rows, edits).withColumnRenamed("id", conversation))


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that the edits leave, with inserted ones."""
    edit = edits.select(F.explode("turns").alias("e")).select("e.*")
    last, inserted = F.right("letters", F.lit(1)), F.length("letters") - 1
    # A turn's role follows from the number of turns since the state before it.
    role_after = lambda n: F.when((F.col("state") == USER) == (n % 2 == 0), "assistant").otherwise("user")
    turn = lambda role, text, letter: F.struct(role.alias("role"), text.alias("text"), letter.alias("edit"))
    empty = F.transform(F.slice(F.sequence(F.lit(0), F.lit(3)), 1, inserted), lambda i: turn(role_after(i), F.lit(""), F.lit("I")))
    own = F.array(turn(F.when(last == "K", F.col("role")).otherwise(role_after(inserted)), F.col("text"), last))
    answer = F.array(turn(F.lit("assistant"), F.lit(""), F.lit("I")))
    none = F.slice(own, 1, 0)
    all_of = F.concat(empty, F.when(last == "D", none).otherwise(own), F.when(F.col("open"), answer).otherwise(none))
    return rows.select("id", "at", "role", "text").join(edit, "at").select(
        "id", "at", F.posexplode(all_of).alias("part", "turn")).select("id", "at", "part", "turn.*")


def digest_conversations(turns: DataFrame, *, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, sha256)`` of each conversation's ``role:text`` lines.

    A digest needs its lines one after the other, so a conversation streams
    through one task, which never holds more than a batch.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, sums = [], []
            for own, line in zip(batch.column("id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or own != current:
                    if state is not None:
                        ids.append(current)
                        sums.append(state.hexdigest())
                    current, state = own, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("id").type), pa.array(sums, pa.string())], ["id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("id").type), pa.array([state.hexdigest()])], ["id", "sha256"])

    lines = turns.select(F.col(conversation).alias("id"), "at", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    kind = lines.schema["id"].dataType.simpleString()
    return lines.repartition("id").sortWithinPartitions("id", "at", "part").select("id", "line").mapInArrow(
        digest, f"id {kind}, sha256 string").withColumnRenamed("id", conversation)
