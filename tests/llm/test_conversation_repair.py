"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import random
from functools import cache

import pytest

from rowgate.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, at int, fault string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def expected(rows):
    """Counts, cost, letters and digest for one conversation's turns in order."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserted):
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        for kind, role in (("u", "user"), ("a", "assistant")):
            if inserted < 2 and kind in NEXT[state]:
                cost, letters, lines = best(i, kind, inserted + 1)
                ways.append((cost + 5, "I" + letters, (f"{role}:", *lines)))
        if i < len(rows):
            role, text = rows[i]
            cost, letters, lines = best(i + 1, state, 0)
            ways.append((cost + 2, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                for edit, kind, new in (("K", role[:1], role), ("R", "u", "user"), ("R", "a", "assistant")):
                    if kind in NEXT[state]:
                        cost, letters, lines = best(i + 1, kind, 0)
                        ways.append((cost + more + (edit == "R"), edit + letters, (f"{new}:{text}", *lines)))
        return min(ways, default=(10**6, "", ()))

    cost, letters, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = tuple(map(faults.count, ("blank", "duplicate", "truncated")))
    return (*counts, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    made = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                 rng.choice(["Yes.", "No", " ", "", f"Text {rng.random()}.", f"Text {rng.random()}!\n", f"Cut {rng.random()}"]))
                for _ in range(rng.randint(1, 12))] for i in range(80)}
    made[100] = [("user", f"Still me {i}.") for i in range(41)]  # what follows matters through all chunks
    made[101] = [("user", "")] * 30 + [("assistant", "Hello."), ("user", "Hello?")]
    return made


@pytest.mark.parametrize("chunk", [3, 4096])
def test_cheapest_repair_in_chunks_of_any_length(spark, conversations, chunk):
    rows = [(c, i, role, text, i, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    repair = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7), chunk=chunk)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.digest_conversations(repair.turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = {r["conv_id"]: (*r[2:], digests.get(r["conv_id"], empty)) for r in repair.report.collect()}
    assert found == {c: expected(turns) for c, turns in conversations.items()}
    assert {r["gaps"] for r in repair.report.collect()} == {0}


def test_missing_values_gaps_and_empty_tables(spark):
    rows = [(None, None, "user", "A.", 0, None), (None, 7, None, "B.", 0, None), (None, 3, "assistant", None, 0, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repair = conversation_repair.repair_conversations(turns)
    # In order: the turn without number, the blank one, the one without role.
    assert list(map(tuple, repair.report.collect())) == [(None, 3, 1, 0, 0, 1, 3, "KDR")]
    assert [r["text"] for r in repair.turns.orderBy("at").collect()] == ["A.", "B."]
    assert conversation_repair.repair_conversations(turns.limit(0)).report.count() == 0
