"""Repair of chat transcripts whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  The turns are aligned to the alternating strings of that grammar, and the
cheapest edits that lead to one of them are the repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.documents import WHITE_SPACE
from lexitally.session import reliable_checkpoint

# Costs of the edits.  A cut-off turn that stays costs as much again as a new role.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Turns aligned at a time.  Longer conversations are joined from the best repairs of their blocks.
BLOCK_TURNS = 8
# What a conversation has had so far: nothing, a system turn, whole pairs, or a user's turn on top.
START, SYSTEM, PAIRS, ASKED = range(4)
SOUND_ENDS = (START, PAIRS)
AUDITS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)


def target(entry: int, end: int, length: int) -> str | None:
    """The roles of `length` turns that lead from one state to another, or None."""
    if length == 0:
        return "" if entry == end else None
    if end == SYSTEM:
        return "s" if entry == START and length == 1 else None
    if end == START:
        return None
    odd = length % 2 == 1
    if entry == START and odd == (end == PAIRS):
        return "s" + target(SYSTEM, end, length - 1) if length > 1 else None
    if entry == ASKED:
        return ("au" * length)[:length] if odd == (end == PAIRS) else None
    return ("ua" * length)[:length] if odd == (end == ASKED) else None


def align(turns: str, roles: str, most: float) -> tuple[int, str] | None:
    """The cheapest edits that give `turns` these `roles`, or None if they cost more than `most`.

    `turns` has a letter for each turn: its role's initial, a capital one if it is cut off, or
    `-` if it must go.  The edits are initials (Keep, Rerole, Delete, Insert), the ASCII-least
    string of equally cheap ones.
    """
    n, m = len(turns), len(roles)
    # What the turns from each one on cost in any case, and how many of them can stay.
    fixed, live, cut = [0] * (n + 1), [0] * (n + 1), [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        gone, capital = turns[i] == "-", turns[i].isupper()
        fixed[i] = fixed[i + 1] + (DELETE if gone else CUT_OFF if capital else 0)
        live[i], cut[i] = live[i + 1] + (not gone), cut[i + 1] + capital

    def drift(spare: int, cut_off: int) -> int:
        """The least cost of `spare` deletions, or of as many insertions if it is negative."""
        return -spare * INSERT if spare < 0 else max(spare * (DELETE - CUT_OFF), spare * DELETE - cut_off * CUT_OFF, 0)

    far = float("inf")
    rest = [[far] * (m + 2) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1] if i < n else None
        for j in range(m, -1, -1):
            # Cells outside the band are part of no alignment that costs `most` or less.
            before = drift(live[0] - live[i] - j, cut[0] - cut[i])
            if fixed[0] + before + drift(live[i] - (m - j), cut[i]) > most:
                continue
            best = 0 if i == n and j == m else far
            if j < m and roles[j] != "s":
                best = INSERT + row[j + 1]
            if i < n:
                best = min(best, DELETE + below[j])
                if j < m:
                    best = min(best, _stay(turns[i], roles[j]) + below[j + 1])
            row[j] = best
    cost = rest[0][0]
    if cost > most or cost == far:
        return None
    i, j, edits = 0, 0, []
    while i < n or j < m:
        left = rest[i][j]
        if i < n and left == DELETE + rest[i + 1][j]:
            i, edit = i + 1, "D"
        elif j < m and roles[j] != "s" and left == INSERT + rest[i][j + 1]:
            j, edit = j + 1, "I"
        else:
            edit = "K" if turns[i].lower() == roles[j] else "R"
            i, j = i + 1, j + 1
        edits.append(edit)
    return cost, "".join(edits)


def _stay(turn: str, role: str) -> float:
    """The cost of a turn that stays in this role."""
    if turn == "-" or (role == "s" and turn not in "sS"):
        return float("inf")
    return (0 if turn.lower() == role else REROLE) + (CUT_OFF if turn.isupper() else 0)


@lru_cache(maxsize=100_000)
def repair_block(turns: str, entry: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits of `turns` from one state to another, over targets of every length.

    Lengths are tried from that of the turns outwards; the best cost so far bounds the band of
    each alignment, and ends the search when no other length can reach it.
    """
    live = sum(t != "-" for t in turns)
    fixed = sum(DELETE if t == "-" else CUT_OFF if t.isupper() else 0 for t in turns)
    best: tuple[float, str] | None = None
    for away in range(live + len(turns) + 3):
        if best and fixed + away * min(DELETE - CUT_OFF, INSERT) > best[0]:
            break
        for length in {live - away, live + away}:
            roles = target(entry, end, length) if length >= 0 else None
            if roles is not None:
                found = align(turns, roles, best[0] if best else float("inf"))
                best = min(best, found) if best and found else best or found
    return best


class Repair:
    """The cheapest repair of a conversation whose turns come one after another."""

    def __init__(self) -> None:
        self.best: dict[int, tuple[int, str]] = {START: (0, "")}
        self.waiting = ""

    def add(self, turn: str) -> None:
        if len(self.waiting) == BLOCK_TURNS:
            self._close((START, SYSTEM, PAIRS, ASKED))
        self.waiting += turn

    def _close(self, ends: tuple[int, ...]) -> None:
        reached = {}
        for end in ends:
            ways = [
                (cost + more[0], edits + more[1])
                for entry, (cost, edits) in self.best.items()
                if (more := repair_block(self.waiting, entry, end))
            ]
            if ways:
                reached[end] = min(ways)
        self.best, self.waiting = reached, ""

    def result(self) -> tuple[int, str]:
        self._close(SOUND_ENDS)
        return min(self.best.values())


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a task's turns, which come in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    names = [field.split()[0] for field in AUDITS.split(", ")]
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        repair, faults = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = previous = None
        distinct = illegal = 0
        for _, turn, initial, fault in turns:
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
            illegal += previous is not None and previous + initial not in ("su", "ua", "au")
            previous = initial
            if fault:
                faults[fault] += 1
            known = initial if initial in ROLES else "x"
            repair.add("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
        gaps = last - first + 1 - distinct if distinct else 0
        found.append((conv_id, gaps, *faults.values(), illegal, *repair.result()))
        if len(found) == 1000:
            yield batch()
            found = []
    if found:
        yield batch()


def repaired_turns(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of each turn after the edits that `audit` names."""
    previous = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if previous == "u" else "u"]
        previous = role[:1]
        yield role, text


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each conversation after repair; its audit comes before its turns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        audit = next(turns)[1]
        digest, between = hashlib.sha256(), ""
        for role, text in repaired_turns(((role, text) for _, _, role, text in turns), audit):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits that mend it, and a hash of the result.

    `turns` has (conv_id, turn, role, text).  A turn's first fault counts: blank, duplicate (role and
    text of an earlier turn) or truncated (the last character is no `.`, `!` or `?`).  Blank and
    duplicate turns go.  `gaps` counts missing turn numbers, `illegal` neighbours whose roles do not
    follow one another.  `audit` has one letter for each edit: Keep, Rerole, Delete or Insert.

    Turns go by number, those without one first, then by role and text.  A NULL role or text counts
    as one space.  Turns without a conv_id are one conversation.  `conversations` may name ids (in
    conv_id) to report even if they have no turns: those have no faults and no edits.
    """
    numbered = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = ["turn", "role", "text_key"]
    keyed = numbered.select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("text_key"), F.rtrim("text", F.lit(WHITE_SPACE)).alias("bare"))
    # Copies are found with text keys; a long conversation's turns are spread over many tasks.
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn"))
    fault = (
        F.when(F.col("no_text"), "blank").when(F.col("nth") > 1, "duplicate").when(~F.col("whole"), "truncated")
    )
    marked = keyed.select(
        "conv_id", *order, (F.col("bare") == "").alias("no_text"), F.right("bare", F.lit(1)).isin(".", "!", "?").alias("whole")
    ).withColumn("nth", nth)
    audits = reliable_checkpoint(
        marked.select("conv_id", *order, F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
        .repartition("conv_id").sortWithinPartitions("conv_id", *order)
        .select("conv_id", "turn", "initial", "fault").mapInArrow(_audit, AUDITS)
    )
    nothing = F.lit(None)
    edits = audits.select("conv_id", F.lit(0).alias("place"), nothing.cast("bigint").alias("turn"), nothing.cast("string").alias("role"),
                          nothing.cast("binary").alias("text_key"), F.col("audit").alias("said"), nothing.cast("string").alias("text"))
    said = numbered.select("conv_id", F.lit(1).alias("place"), "turn", "role", F.unhex(F.md5("text")).alias("text_key"), nothing.cast("string").alias("said"), "text")
    hashes = (
        edits.unionByName(said).repartition("conv_id").sortWithinPartitions("conv_id", "place", *order)
        .select("conv_id", "said", "role", "text").mapInArrow(_hash, "conv_id bigint, repaired_sha256 string")
    )
    same = audits["conv_id"].eqNullSafe(hashes["conv_id"])
    repaired = audits.join(hashes, same).select(audits["*"], "repaired_sha256")
    if conversations is None:
        return repaired
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in repaired.columns[1:7]]
    return ids.join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
