"""Repair of conversations whose turns are lost, repeated, cut off or out of turn.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant: ``s?(ua)+`` in initials, or nothing at all.
The turns are aligned with this alternating string by edit distance (Wagner-Fischer), at
every length that it can have.  The table holds the costs of turning the last turns
into the last letters, so one table serves all lengths that end in the same letter.
An easy repair found first bounds the cost; cells further from the diagonal than this
cost allows are left out (Ukkonen's band).  For each length the first of its cheapest
edit lists in ASCII order is read off the table, and the best of these lists wins.

Long conversations are aligned in blocks, so that the work grows with their length only.
The edits of a block end with a turn; insertions after it belong to the next
block.  No such list starts with another whole one, so the best lists of the blocks, one for
each letter before and after a block, join to the best list of the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
SPACES = " \t\n\v\f\r"
CLOSED = re.compile(r"[.!?]\Z")
ALLOWED_PAIRS = {"su", "ua", "au"}

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NEVER = 1 << 40
# Turns aligned in one table.
BLOCK = 100
# From the cheapest end of a block any other start of the next one costs less than this.
DETOUR = 6

GONE = "-"  # a turn that must be deleted; the others are their initial, in capitals if cut off


def take_cost(turn: str, letter: str) -> int:
    """Cost of using a turn for a letter: kept as it is, or with its role changed to user or assistant."""
    if turn == GONE:
        return NEVER
    return (0 if turn.lower() == letter else REROLE if letter in "ua" else NEVER) + CUT_OFF * turn.isupper()


def other(letter: str) -> str:
    return "u" if letter == "a" else "a"


def easy_cost(turns: str) -> int:
    """Cost of a repair found without search, an upper bound up to the end of the block.

    It deletes what it must, and where a turn is not whose it should be, either
    always changes the role or always inserts the other side's turn.
    """
    costs = []
    for insert in (False, True):
        cost, letter = 0, "u"
        for turn in turns:
            if turn == GONE:
                cost += DELETE
                continue
            if insert and turn.lower() == other(letter):
                cost, letter = cost + INSERT, other(letter)
            cost, letter = cost + take_cost(turn, letter), other(letter)
        costs.append(cost)
    return min(costs)


@lru_cache(maxsize=4)
def suffix_costs(turns: str, last: str, limit: int) -> list[dict[int, int]]:
    """``table[i][r]``: least cost of turning ``turns[i:]`` into the last ``r`` letters before and with ``last``.

    The edits end with a turn.  Cells that take more than ``limit`` in deletions or insertions are missing.
    """
    n = len(turns)
    table: list[dict[int, int]] = [{} for _ in range(n)] + [{0: 0}]
    for i in range(n - 1, -1, -1):
        below, row = table[i + 1], table[i]
        for r in range(max(0, n - i - limit // DELETE), n - i + limit // INSERT + 1):
            cost = below.get(r, NEVER) + DELETE
            if r:
                letter = last if r % 2 else other(last)
                cost = min(cost, below.get(r - 1, NEVER) + take_cost(turns[i], letter), row.get(r - 1, NEVER) + INSERT)
            if cost < NEVER:
                row[r] = cost
    return table


def first_audit(turns: str, table: list[dict[int, int]], last: str, i: int, r: int) -> str:
    """The first in ASCII order of the cheapest edit lists from a cell to the end of its table."""
    audit = []
    while i < len(turns) or r:
        cost = table[i][r]
        letter = last if r % 2 else other(last)
        if i < len(turns) and cost == table[i + 1].get(r, NEVER) + DELETE:
            audit.append("D")
            i += 1
        elif cost == table[i].get(r - 1, NEVER) + INSERT:
            audit.append("I")
            r -= 1
        else:
            audit.append("K" if turns[i].lower() == letter else "R")
            i, r = i + 1, r - 1
    return "".join(audit)


@lru_cache(maxsize=100_000)
def align_block(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """Cost and edits of the best alignment of a block, by the letter it ends with.

    ``before`` is the letter before the block, empty at the start of a conversation.
    """
    n, limit = len(turns), easy_cost(turns) + DETOUR
    found = {before: (DELETE * n, "D" * n)}

    def offer(end: str, cost: int, audit: str) -> None:
        found[end] = min(found.get(end, (NEVER, "")), (cost, audit))

    system = [i for i, turn in enumerate(turns) if turn.lower() == "s"] if not before else []
    for i in system:
        offer("s", DELETE * (n - 1) + take_cost(turns[i], "s"), "D" * i + "K" + "D" * (n - 1 - i))
    for last in "ua":
        table = suffix_costs(turns, last, limit)
        # The first letter is a user's, unless a user's comes before; so every second length is right.
        shortest = 1 if (last == "u") != (before == "u") else 2
        starts = [(0, 0, "")] + [(i + 1, DELETE * i + take_cost(turns[i], "s"), "D" * i + "K") for i in system]
        cells = [(cost + table[i][r], i, r, head) for i, cost, head in starts
                 for r in range(shortest, n + limit // INSERT + 1, 2) if r in table[i]]
        least = min((cell[0] for cell in cells), default=NEVER)
        for cost, i, r, head in cells:
            if cost == least:
                offer(last, cost, head + first_audit(turns, table, last, i, r))
    return found


def align(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several the first in ASCII order."""
    # By last letter: cost, place of the edits so far in ASCII order, and the edits as a chain.
    ways: dict[str, tuple[int, int, tuple]] = {"": (0, 0, ())}
    for at in range(0, len(turns), BLOCK):
        block, found = turns[at:at + BLOCK], {}
        for before, (cost, place, chain) in ways.items():
            for end, (more, audit) in align_block(block, before).items():
                found.setdefault(end, []).append((cost + more, place, audit, chain))
        best = {end: min(options, key=lambda x: x[:3]) for end, options in found.items()}
        order = sorted(best, key=lambda end: best[end][1:3])
        ways = {end: (cost, order.index(end), (chain, audit)) for end, (cost, _, audit, chain) in best.items()}
    missing = {"": "", "a": "", "u": "I", "s": "II"}
    least = min(cost + INSERT * len(missing[end]) for end, (cost, _, _) in ways.items())
    audits = []
    for end, (cost, _, chain) in ways.items():
        if cost + INSERT * len(missing[end]) == least:
            parts = [missing[end]]
            while chain:
                chain, audit = chain
                parts.append(audit)
            audits.append("".join(reversed(parts)))
    return least, min(audits)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired conversation."""
    out, rest = [], iter(turns)
    for edit in audit:
        letter = "u" if not out or out[-1][0][:1] != "u" else "a"
        role, text = (ROLES[letter], "") if edit == "I" else next(rest)
        if edit != "D":
            out.append((ROLES[letter] if edit == "R" else role, text))
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, repair cost, edits and repaired turns of one conversation of ``(turn, role, text)``."""
    turns = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, codes, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in turns:
        said = text.rstrip(SPACES)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if not CLOSED.search(said) else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ROLES else "x"
        codes.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    illegal = sum(a[1][:1] + b[1][:1] not in ALLOWED_PAIRS for a, b in zip(turns, turns[1:]))
    cost, audit = align("".join(codes))
    return gaps, *faults.values(), illegal, cost, audit, apply_edits([t[1:] for t in turns], audit)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults and the cheapest repair.

    Returns ``(id_col, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired)``:
    missing turn numbers; turns without text, repeated ones and ones that end without
    ``.``, ``!`` or ``?`` (each turn counts once, for the first of these); neighbours whose
    roles may not follow each other; the cost of the edits, their initials in order (Delete, Insert, Keep,
    Rerole), and the repaired turns as an array of ``role`` and ``text``.

    Turns are taken by number, those without one first, and then by role and text.  Blank and repeated turns
    are always deleted.  A null role or text is one space, but a row with neither holds no turn; a
    conversation without turns has zeros and an empty list.  Repeated rows are repeated
    turns.  Rows with a null id belong to no conversation and are left out; an empty table gives an empty
    result, and other columns are ignored.  A conversation is one row of the result and so has to fit in memory.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            fields = [c.to_pylist() for c in lists.flatten().flatten()]
            rows, bounds = list(zip(*fields)), (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
            found = [repair(rows[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = list(zip(*found)) or [()] * 8
            told = [[dict(zip(("role", "text"), turn)) for turn in conversation] for conversation in columns[7]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:6]], pa.array(columns[6], pa.string()),
                 pa.array(told, repaired)], names=[id_col, *counts, "audit", "repaired"])

    role, text = F.col(role_col).cast("string"), F.col(text_col).cast("string")
    turn = F.struct(F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                    F.coalesce(text, F.lit(" ")).alias("text"))
    told = (turns.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.when(role.isNotNull() | text.isNotNull(), turn).alias("turn"))
            .groupBy("id").agg(F.collect_list("turn").alias("turns")))
    kind = turns.schema[id_col].dataType.simpleString()
    return told.mapInArrow(repairs, f"`{id_col}` {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, "
                                    "repaired array<struct<role: string, text: string>>")
