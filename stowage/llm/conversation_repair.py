"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation has turns of user and assistant by turns, after at most one
system turn. The cheapest edits are found by weighted CYK parsing. The grammar has a
symbol (p, q) for every span of turns that leads from role p to role q, and its rules
are in Chomsky normal form: (p, r) becomes (p, q) (q, r), and (p, q) becomes one edited
turn. Turns can be inserted anywhere, so the symbols are closed under insertions first.
Each cell holds the least (cost, audit) of a symbol over a span.

Spans are combined by length: one turn, two, four and so on. Since (p, r) can be cut at
any turn, every cut of a span gives the same least cell, and one for each span will do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.groups import runs

START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
REROLE, INSERT, CUT_OFF, DELETE = 3, 3, 3, 4  # what edits cost, and keeping a turn that is cut off
WHITE_SPACE = " \t\n\x0b\x0c\r"
TURNS_TOGETHER = 5000
Cells = dict[tuple[int, int], tuple[int, str]]


def _least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for symbol, cell in found:
        if symbol not in cells or cell < cells[symbol]:
            cells[symbol] = cell
    return cells


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    return _least(
        ((p, r), (a[0] + b[0], a[1] + b[1])) for (p, q), a in left.items() for (other, r), b in right.items() if q == other
    )


NOTHING: Cells = {(p, p): (0, "") for p in range(4)}
_ONE_INSERTED = NOTHING | {(p, q): (INSERT, "I") for (p, role), q in FOLLOWING.items() if role != "s"}
INSERTED = joined(_ONE_INSERTED, _ONE_INSERTED)  # two turns lead from any role to any other


@functools.cache
def edited(role: str, fault: str) -> Cells:
    """The cells of one turn, given the initial of its role (or '') and its fault (or '')."""
    found = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        for (p, following), q in FOLLOWING.items():
            if following == role:
                found.append(((p, q), (extra, "K")))
            if following != "s":
                found.append(((p, q), (extra + REROLE, "R")))
    return joined(joined(INSERTED, _least(found)), INSERTED)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, audit) for turns of (initial of the role, fault)."""
    spans = [edited(role if role in "sua" else "", fault) for role, fault in turns] or [NOTHING]
    while len(spans) > 1:
        spans = [joined(*pair) if len(pair) > 1 else pair[0] for pair in (spans[i : i + 2] for i in range(0, len(spans), 2))]
    return min(cell for (p, q), cell in spans[0].items() if p == START and q in (START, ASSISTANT))


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or ''."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def after_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits in ``audit`` leave."""
    left, repaired = iter(turns), []
    system_first = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        role = ("user", "assistant")[(len(repaired) - system_first) % 2]
        if edit == "I":
            repaired.append((role, ""))
        else:
            own_role, text = next(left)
            if edit != "D":
                repaired.append((own_role if edit == "K" else role, text))
    return repaired


def repaired(conversations: DataFrame) -> DataFrame:
    """One row for each conversation in ``conversations`` (conv_id, turn, role, text), with its faults and cheapest repair.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last;
    blank, duplicate and truncated turns, each counted for its first fault; illegal, the
    neighbours whose roles don't follow each other; cost and audit, the edits in order (K
    keep, R new role, D delete, I insert); and turns, the repaired (role, text) pairs.

    Blank and repeated turns always go. Of equally cheap repairs the one whose audit comes
    first in ASCII order is taken. Turns without a number come first; turns with equal
    numbers are ordered by role and text. A null role or text counts as empty. Rows without
    a conv_id belong to no conversation and are left out; other columns are ignored. A task
    holds one conversation at a time.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * len(counts) + [pa.string(), pa.list_(pair)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), kinds)), names=[*counts, "audit", "turns"])

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for conversation in runs(batches, "conv_id"):
            found.append(_repair(conversation))
            held += len(conversation)
            if held >= TURNS_TOGETHER:
                yield batch_of(found)
                found, held = [], 0
        if found:
            yield batch_of(found)

    columns = ", ".join(f"{c} long" for c in counts)
    return rows.mapInArrow(repair, f"{columns}, audit string, turns array<struct<role: string, text: string>>")


def _repair(conversation: pa.Table) -> tuple:
    numbers = {n for n in conversation.column("turn").to_pylist() if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    turns = list(zip(conversation.column("role").to_pylist(), conversation.column("text").to_pylist()))
    faults = faults_of(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    left = [{"role": role, "text": text} for role, text in after_edits(turns, audit)]
    return (conversation.column("conv_id")[0].as_py(), gaps, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, left)
