"""Conversation repair against a plain state machine, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from lexitally.llm.conversations import Repair, repair_conversations

WHITE = " \t\n\x0b\x0c\r"
# What may follow: the state after a turn of that role.
NEXT = {("start", "s"): "system", ("start", "u"): "asked", ("system", "u"): "asked", ("pairs", "u"): "asked", ("asked", "a"): "pairs"}


def cheapest(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over all ways through the states, one turn at a time."""

    def with_insertions(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                for role in "ua":
                    if after := NEXT.get((state, role)):
                        best[after] = min(best.get(after, (10**9, "")), (cost + 3, edits + "I"))
        return best

    best = with_insertions({"start": (0, "")})
    for turn in turns:
        reached: dict = {}
        for state, (cost, edits) in best.items():
            ways = [(state, cost + 4, edits + "D")]
            for role in "sua" if turn != "-" else "":
                after, kept = NEXT.get((state, role)), role == turn.lower()
                if after and (kept or role != "s"):
                    ways.append((after, cost + 3 * (not kept) + 3 * turn.isupper(), edits + "RK"[kept]))
            for after, *way in ways:
                reached[after] = min(reached.get(after, (10**9, "")), tuple(way))
        best = with_insertions(reached)
    return min(best[state] for state in ("start", "pairs") if state in best)


def test_repair_is_cheapest():
    choose = random.Random(1)
    for length in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 20, 60] * 25:
        sound = ("s" if length % 2 else "") + "ua" * length
        turns = "".join(t if choose.random() > 0.3 else choose.choice("suaxSUAX--") for t in sound[:length])
        repair = Repair()
        for turn in turns:
            repair.add(turn)
        assert repair.result() == cheapest(turns)


def expected(conv_id, rows):
    """The result for one conversation, from its (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    faults, seen, codes = [], set(), ""
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if faults[-1] in ("blank", "duplicate") else initial.upper() if faults[-1] else initial
    cost, audit = cheapest(codes)
    left, out = iter(rows), []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit in "RI":
            role = "assistant" if out and out[-1].startswith("u") else "user"
        if edit != "D":
            out.append(f"{role}:{text}")
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (
        conv_id, max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


# Turns made up for the test: lost, repeated, cut off, blank and in the wrong role.
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "One?"), (0, "user", "One?"), (3, "assistant", "Two"), (4, "assistant", " \n")],
    3: [(None, None, None), (None, "user", "No number."), (2, "", "No role."), (2, "User", "Capital.")],
    4: [(5, "assistant", "é ü."), (6, "system", "Late."), (7, "user", "a\nb!\t")],
    5: [(i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else "same.") for i in range(100) if i % 11],
    6: [(0, "user", "word " * 300_000 + ".")],
    None: [(0, "user", "No id."), (1, "assistant", "None.")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(conv, *row, 1, "x") for conv, conversation in CONVERSATIONS.items() for row in conversation]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place int, fault string").repartition(5)


def test_repaired_conversations(spark, turns):
    ids = spark.createDataFrame([(c,) for c in [*CONVERSATIONS, 1, 77]], "conv_id bigint")
    want = [expected(conv, rows) for conv, rows in {**CONVERSATIONS, 77: []}.items()]
    assert sorted(map(tuple, repair_conversations(turns, ids).collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, repair_conversations(turns).collect()), key=repr) == sorted(want[:-1], key=repr)


def test_no_turns(turns):
    assert repair_conversations(turns.limit(0)).collect() == []
