"""Repairs damaged conversations with the cheapest edits.

A repaired conversation has perhaps a system turn, and then user and assistant turns in alternation
that end with the assistant. Every turn is kept, given the other role or deleted, and empty turns
can be inserted anywhere. The cheapest edits come from a dynamic program over places between turns and who
spoke last; the initials of the edits (Keep, Rerole, Delete, Insert) are the audit of the repair.

Several repairs can cost the same. Of these the one with the least audit counts. The places are
ranked by the next 1, 2, 4, ... initials of the least audit from there on: two ranks and a pointer
make the rank for twice the length and a pointer twice as far. Two conversations whose first
places end with equal ranks have the same audit, which is spelled once by way of the pointers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.storage import map_batches

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turns whose conversations are repaired at once.
TURNS_AT_ONCE = 50_000

NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks after whom. At the beginning a system turn can be kept, too.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {(who, NAMES[follows][0]): follows for who, follows in enumerate(NEXT)} | {(NOBODY, "s"): SYSTEM}
LEGAL = {"su", "ua", "au"}

KEEP, REROLE, DELETE, INSERT, END = *map(ord, "KRDI"), 0
SPACES = " \t\n\r\x0b\x0c"

REPAIRS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role:string,text:string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def add_edits(roles: list[str], found: list[str], initial: list[int], follows: list[int]) -> int:
    """Append the nodes of one conversation, from its end to its beginning, and return its least cost.

    A node is a place between turns and who spoke last. It gets the initial of its least optimal
    edit and the node that this leads to; no two edits of a node have the same initial.
    """
    far = 1 << 60
    base = len(initial)
    best = [(0, END, base + NOBODY), (far, END, base), (far, END, base), (0, END, base + ASSISTANT)]
    for role, fault in [("", None), *zip(reversed(roles), reversed(found))]:
        if fault is not None:
            after, below, base, extra = best, base, base + 4, TRUNCATED_COST * (fault == "truncated")
            best = []
            for who in range(4):
                options = [(after[who][0] + DELETE_COST, DELETE, below + who)]
                if fault in ("", "truncated"):
                    options.append((after[NEXT[who]][0] + REROLE_COST + extra, REROLE, below + NEXT[who]))
                    if (keeps := KEEPS.get((who, role[:1]))) is not None:
                        options.append((after[keeps][0] + extra, KEEP, below + keeps))
                best.append(min(options))
        user, assistant = best[USER], best[ASSISTANT]
        best[USER] = min(user, (assistant[0] + INSERT_COST, INSERT, base + ASSISTANT))
        best[ASSISTANT] = min(assistant, (user[0] + INSERT_COST, INSERT, base + USER))
        for who in (NOBODY, SYSTEM):
            best[who] = min(best[who], (best[USER][0] + INSERT_COST, INSERT, base + USER))
        initial += [edit for _, edit, _ in best]
        follows += [node for _, _, node in best]
    return best[NOBODY][0]


def least_audits(initial: np.ndarray, follows: np.ndarray, starts: np.ndarray) -> list[str]:
    """The initials on the way from each start to its end."""
    rank, length, jumps = initial, (initial != END).astype(np.int64), [follows]
    while initial[jump := jumps[-1]].any():
        rank = np.unique(rank * (len(rank) + 256) + rank[jump], return_inverse=True)[1]
        length = length + length[jump]
        jumps.append(jump[jump])
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    sizes = length[starts[first]]
    ends = np.cumsum(sizes)
    node, step = np.repeat(starts[first], sizes), np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
    for power, jump in enumerate(jumps):
        node = np.where(step >> power & 1, jump[node], node)
    spelled = initial[node].astype(np.uint8).tobytes().decode("ascii")
    audits = [spelled[a:b] for a, b in zip(ends - sizes, ends)]
    return [audits[i] for i in same]


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits whose initials ``audit`` holds."""
    out, who, rest = [], NOBODY, iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rest)
        if edit != "D":
            who = KEEPS[who, role[:1]] if edit == "K" else NEXT[who]
            out.append((role if edit == "K" else NAMES[who], text))
    return out


def repair(conversations: list[list[tuple[int | None, str, str]]]) -> list[tuple]:
    """For each list of (turn, role, text) the values of ``REPAIRS``."""
    initial, follows, starts, rows = [], [], [], []
    for turns in conversations:
        said = [(role, text) for _, role, text in turns]
        found = faults(said)
        cost = add_edits([role for role, _ in said], found, initial, follows)
        starts.append(len(initial) - 4 + NOBODY)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(said, said[1:]))
        rows.append((gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost))
    audits = least_audits(np.array(initial, np.int64), np.array(follows, np.int64), np.array(starts, np.int64))
    return [(*row, audit, apply_audit([t[1:] for t in turns], audit)) for row, audit, turns in zip(rows, audits, conversations)]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = ["conv_id", *(column.split()[0] for column in REPAIRS.split(", "))]
    ids, conversations, size = [], [], 0

    def result() -> pa.RecordBatch:
        columns = list(zip(*repair(conversations)))
        columns[-1] = [[{"role": r, "text": t} for r, t in turns] for turns in columns[-1]]
        return pa.RecordBatch.from_arrays([pa.array(ids, id_kind), *map(pa.array, columns, kinds)], names)

    for batch in batches:
        id_kind = batch.schema.field("conv_id").type
        for conv_id, exists, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if not ids or ids[-1] != conv_id:
                if size >= TURNS_AT_ONCE:
                    yield result()
                    ids, conversations, size = [], [], 0
                ids.append(conv_id)
                conversations.append([])
            if exists:
                conversations[-1].append(tuple(turn))
                size += 1
    if ids:
        yield result()


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conv_id of ``turns`` (conv_id, turn, role, text) its faults, and its ``turns`` after the cheapest repair.

    gaps counts missing turn numbers; blank, duplicate and truncated the turns with that first
    fault; illegal the neighbours whose roles may not follow each other. ``cost`` and ``audit``
    describe the repair. Turns are read by number, those without one first, and those with equal ones
    by role and text. A null role or text counts as one space. Conversations of the table
    ``conversations`` that have no turns get zeros, an empty audit and no turns. Other columns are ignored.

    A conversation is repaired within one task, which holds its texts.
    """
    columns = ["conv_id", "exists", "turn", "role", "text"]
    rows = turns.select("conv_id", F.lit(True).alias("exists"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("exists", F.lit(False)), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(rows.repartition("conv_id").sortWithinPartitions(*columns), _repaired, f"conv_id {kind}, {REPAIRS}")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repaired_conversations`` with a SHA-256 digest of the repaired turns (lines ``role:text``) in their place."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
