"""Cheapest repair of chat transcripts whose turns are missing, repeated or out of order.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in turn.  Turns can be kept, given the other role, deleted or
inserted, each at a price.  What the rest of a conversation costs depends only
on the role that stands last, so it is a vector of four costs; after taking
off the least of them, few different vectors remain.  Tables hold, for each vector
and each block of four turns, the vector before the block.  A conversation is
looked up block by block from its end; then each block is opened again to read
off its edits in order, so that of equally cheap repairs the first by
alphabet is chosen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4
BLANKS = " \t\n\x0b\x0c\r"
#: What stands last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: After each of these, the state that a new user or assistant turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
#: Turns by what an edit has to know: 0 must go, then system, user, assistant and other roles, whole and cut short.
ROLES = "sua"
KINDS = 9
SOUND_PAIRS = {"su", "ua", "au"}


def _kept(kind: int, state: int) -> int | None:
    """State after keeping a turn, or None where its role can't follow."""
    role = (kind - 1) % 4 + 1
    if kind and (role == NEXT[state] or role == SYSTEM and state == NOTHING):
        return role
    return None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state when turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    found = []
    for state in range(4):
        cost = DELETE + after[state]
        if kind:
            extra = TRUNCATED if kind > 4 else 0
            cost = min(cost, RELABEL + extra + after[NEXT[state]])
            if (kept := _kept(kind, state)) is not None:
                cost = min(cost, extra + after[kept])
        found.append(cost)
    return _with_inserts(found)


def _edits(kind: int, state: int, before: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """First edits by alphabet among the cheapest that get past a turn, and the state they lead to."""
    letters = ""
    while True:
        extra = TRUNCATED if kind > 4 else 0
        kept = _kept(kind, state)
        if before[state] == DELETE + after[state]:
            return letters + "D", state
        if before[state] == INSERT + before[NEXT[state]]:
            letters, state = letters + "I", NEXT[state]
        elif kept is not None and before[state] == extra + after[kept]:
            return letters + "K", kept
        else:
            return letters + "R", NEXT[state]


class RepairTables:
    """Vectors of remaining costs, and how turns and blocks of turns lead from one to another."""

    def __init__(self):
        start = _with_inserts([0, 99, 99, 0])
        vectors, step, cost, self.edits = [start], [], [], []
        for after in vectors:
            moves = []
            for kind in range(KINDS):
                before = _before(kind, after)
                least = min(before)
                vector = tuple(c - least for c in before)
                if vector not in vectors:
                    vectors.append(vector)
                moves.append((vectors.index(vector), least))
                self.edits.append([_edits(kind, state, before, after) for state in range(4)])
            step.append([v for v, _ in moves])
            cost.append([c for _, c in moves])
        self.vectors = vectors
        self.step = step
        self.step_cost = cost
        one, price = np.array(step), np.array(cost)
        table, total = one, price
        for _ in range(BLOCK - 1):
            total = (price[:, :, None] + total[one]).transpose(0, 2, 1).reshape(len(vectors), -1)
            table = table[one].transpose(0, 2, 1).reshape(len(vectors), -1)
        self.block, self.block_cost = table.tolist(), total.tolist()

    def repair(self, kinds: bytes) -> tuple[int, str]:
        """Least cost of a conversation's repair and its edits."""
        head = len(kinds) % BLOCK
        vector, cost, ends = 0, 0, []
        for start in range(len(kinds) - BLOCK, head - 1, -BLOCK):
            a, b, c, d = kinds[start:start + BLOCK]
            number = ((a * KINDS + b) * KINDS + c) * KINDS + d
            ends.append(vector)
            cost += self.block_cost[vector][number]
            vector = self.block[vector][number]
        ends.append(vector)
        for kind in reversed(kinds[:head]):
            cost += self.step_cost[vector][kind]
            vector = self.step[vector][kind]
        cost += self.vectors[vector][NOTHING]
        state, letters, start = NOTHING, [], 0
        for stop in range(head, len(kinds) + 1, BLOCK):
            part, vector, found = kinds[start:stop], ends.pop(), []
            for kind in reversed(part):
                found.append(self.edits[vector * KINDS + kind])
                vector = self.step[vector][kind]
            for choice in reversed(found):
                edits, state = choice[state]
                letters.append(edits)
            start = stop
        while state in (SYSTEM, USER):
            letters.append("I")
            state = NEXT[state]
        return cost, "".join(letters)


@cache
def repair_tables() -> RepairTables:
    return RepairTables()


def _order(turns: DataFrame) -> DataFrame:
    """Turns with the hashes that give them one order: by conversation, turn, role and text."""
    return turns.withColumns({"conv": F.xxhash64("conv_id"), "words": F.xxhash64("role", "text")})


def _runs(column: pa.Array) -> list[int]:
    values = column.to_numpy()
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its turns follow one another, in order."""
    tables = repair_tables()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds, last, state = bytearray(), None, {}

    def report() -> list:
        cost, audit = tables.repair(bytes(kinds))
        gaps = state["turn"] - state["first"] + 1 - state["turns"] if state["turns"] else 0
        return [state["conv_id"], gaps, *state["faults"][1:], state["illegal"], cost, audit]

    for batch in batches:
        if not batch.num_rows:
            continue
        cuts, done = _runs(batch.column("conv")), []
        conv, ids = batch.column("conv").to_pylist(), batch.column("conv_id")
        turn, role, fault = (batch.column(c).to_pylist() for c in ("turn", "initial", "fault"))
        for a, b in zip(cuts, cuts[1:]):
            if state and conv[a] != last:
                done.append(report())
                state, kinds = {}, bytearray()
            last = conv[a]
            if not state:
                state = {"conv_id": ids[a].as_py(), "turns": 0, "turn": None, "first": None, "faults": [0] * 4,
                         "illegal": 0, "role": None}
            for i in range(a, b):
                if turn[i] is not None and turn[i] != state["turn"]:
                    state["turns"] += 1
                    state["turn"] = turn[i]
                    state["first"] = turn[i] if state["first"] is None else state["first"]
                if state["role"] is not None and state["role"] + role[i] not in SOUND_PAIRS:
                    state["illegal"] += 1
                state["role"] = role[i]
                state["faults"][fault[i]] += 1
                known = ROLES.find(role[i]) + 1 if role[i] else 0
                kinds.append(0 if fault[i] in (1, 2) else (known or 4) + (4 if fault[i] == 3 else 0))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, ids.type if n == 0 else None) for n, c in enumerate(zip(*done))], names)
    if state:
        yield pa.RecordBatch.from_arrays(
            [pa.array([c], ids.type if n == 0 else None) for n, c in enumerate(report())], names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; the
    number of turns that are ``blank``, ``duplicate`` (role and text stood
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end), each turn by its
    first fault; ``illegal``, neighbours whose roles don't follow one another; and the ``cost`` and
    ``audit`` of the repair: one letter per edit, K keep, R give the other role, D delete, I insert.

    Turns come by number, those without one first, ties by role and text.
    Null texts are blank; null and unknown roles fit nowhere.  Rows without a ``conv_id`` are
    one conversation.  A task holds one byte per turn of the conversation at hand, never its texts.
    """
    mark = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    alone = F.when(mark == "", 1).when(~mark.isin(".", "!", "?"), 3).otherwise(0)
    again = F.row_number().over(Window.partitionBy("conv", "words").orderBy(F.asc_nulls_first("turn"))) > 1
    rows = _order(turns.select("conv_id", F.col("turn").cast("long"), "role", "text")).withColumns(
        {"fault": alone, "initial": F.coalesce(F.substring("role", 1, 1), F.lit(""))}).drop("role", "text")
    rows = rows.withColumn("fault", F.when((F.col("fault") != 1) & again, 2).otherwise(F.col("fault")))
    rows = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "words")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv", "conv_id", "turn", "initial", "fault").mapInArrow(
        _audit, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's edits come first, then its turns in order."""
    edits, at, state, place, conv_id = "", 0, NOTHING, 0, None
    names = {USER: "user", ASSISTANT: "assistant"}

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while at < len(edits) and edits[at] == "I":
            state, at, place = NEXT[state], at + 1, place + 1
            yield conv_id, place, "I", names[state], ""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (id_type, pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        id_type, rows = batch.column("conv_id").type, []
        for conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                rows += inserted()
                edits, at, state, place, conv_id = audit, 0, NOTHING, 0, conv
                continue
            rows += inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            place += 1
            state = NEXT[state] if edit == "R" or state != NOTHING or role[0] != "s" else SYSTEM
            rows.append((conv_id, place, edit, names[state] if edit == "R" else role, text))
        if rows:
            yield batch_of(rows)
    if rows := list(inserted()):
        yield batch_of(rows)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply the edits of ``audit_conversations`` to the same turns.

    Returns the turns that stay and those inserted, with an empty text: ``conv_id``, ``place``
    from 1, ``edit``, ``role`` and ``text``.  All turns of a conversation lie in one partition, in order.
    """
    rows = _order(turns.select("conv_id", F.col("turn").cast("long"), "role", "text")).withColumns(
        {"audit": F.lit(None).cast("string"), "later": F.lit(1)})
    heads = audits.select("conv_id", "audit", F.xxhash64("conv_id").alias("conv"), F.lit(0).alias("later"))
    rows = heads.unionByName(rows, allowMissingColumns=True).repartition("conv").sortWithinPartitions(
        "conv", "later", F.asc_nulls_first("turn"), "words")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "audit", "role", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _apply, f"conv_id {kind}, place long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conv_id, done = None, None, []
    for batch in batches:
        id_type = batch.column("conv_id").type
        for conv, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                digest, conv_id = hashlib.sha256(), conv
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], id_type), pa.array([d for _, d in done])],
                                             ["conv_id", "sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], id_type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repair_conversations``, as lines ``role:text``; a task reads one turn at a time."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digest, f"conv_id {kind}, sha256 string")
