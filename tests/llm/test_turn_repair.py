"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from comanda.llm import turn_repair

#: Extra columns have names that the operator uses itself.
SCHEMA = "conv_id long, turn long, role string, text string, audit string, mark string"
STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen = set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        yield "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))


def expected(rows):
    """What a conversation's (turn, role, text) should give, found turn by turn over all ways to edit it."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults = list(_faults(turns))

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, audit, kept) in list(ways.items()):
                for initial, name in NAMES.items():
                    if initial in STEPS[last]:
                        way = cost + 2, f"{audit}I", [*kept, f"{name}:"]
                        ways[initial] = min(ways.get(initial, way), way)
        return ways

    ways = with_inserts({"": (0, "", [])})
    for (_, role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for last, (cost, audit, kept) in ways.items():
            options = [(last, 3, "D", [])]
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                options += [(i, 2 + extra, "R", [f"{NAMES[i]}:{text}"]) for i in NAMES if i in STEPS[last]]
                options += [(role[:1], extra, "K", [f"{role}:{text}"])] * (role[:1] in STEPS[last])
            for state, more, edit, line in options:
                way = cost + more, audit + edit, kept + line
                after[state] = min(after.get(state, way), way)
        ways = with_inserts(after)
    cost, audit, kept = min(ways[end] for end in ("", "a") if end in ways)
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def found(spark, conversations, partitions=3):
    rows = [(c, *turn, "x", "y") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    plans = turn_repair.diagnosed(turns)
    digests = {r.conv_id: r.sha256 for r in turn_repair.digests(turn_repair.repaired(turns, plans)).collect()}
    return {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in plans.collect()}


def test_cheapest_repairs(spark):
    pick = random.Random(4)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "", "tool"], ["Yes.", "No?", "So", "", " \n", None, "Fine! ", "é"]
    made = {i: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"{pick.random()}.")
                for _ in range(pick.randint(1, 9))] for i in [None, *range(150)]}
    assert found(spark, made) == {i: expected(turns) for i, turns in made.items()}


def test_one_long_conversation_among_copies(spark):
    pick = random.Random(5)
    long = [(i // 2, pick.choice(["user", "assistant"]), pick.choice(["Same.", f"{i}.", f"{i}"])) for i in range(3000)]
    copies = [(7, "user", "Again.")] * 500
    made = {1: long, 2: copies, 3: [(0, "user", "Hi."), (1, "assistant", "Well. " * 300_000)]}
    got = found(spark, made, 8)
    assert got == {i: expected(turns) for i, turns in made.items()}
    assert got[2][-2] == "K" + "D" * 499 + "I"


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello.", "", ""), (1, 2, "assistant", "Bye.", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = turn_repair.diagnosed(turns)
    assert [tuple(r) for r in plans.collect()] == [(1, 1, 0, 0, 0, 1, 2, "RK")]
    assert [tuple(r) for r in turn_repair.repaired(turns, plans).collect()] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Bye.")]


def test_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = turn_repair.diagnosed(turns)
    assert plans.collect() == turn_repair.digests(turn_repair.repaired(turns, plans)).collect() == []


@pytest.mark.parametrize("initials", ["", "suaua", "uaua", "aauu", "sas", "uuuuaaaa"])
def test_any_cut_of_a_span_gives_the_same_cells(initials):
    cells = [turn_repair.turn_cells(i, None) for i in initials] or [turn_repair.inserted()]
    whole = turn_repair.span_cells(cells)
    assert all(turn_repair.joined(turn_repair.span_cells(cells[:k]), turn_repair.span_cells(cells[k:])) == whole for k in range(1, len(cells)))
