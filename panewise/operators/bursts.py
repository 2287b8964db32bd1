"""The failed-login counter-and-timer rule, per user.

State per user: a counter ``n`` and a set of timers.  A failure at ``t``
adds a timer at ``t + delay`` when ``n > 0``, then increments ``n``.  Any
other event sets ``n = 0`` and keeps the timers.  A timer at ``T`` fires
after the user's events with ``ts <= T`` and before later ones: it warns
when ``n > threshold`` and then sets ``n = 0``.  Timers left at the end fire
in time order.

Every event depends on the ones before it, yet one user's history, even a
single burst without a pause, is spread over many tasks.  It is cut into
blocks of time:

1. ``_summarise`` runs through each block without knowing what came before.
   A failure arms a timer exactly when the event before it failed too and no
   timer fired in between.  Where that depends on the unknown past, the answer
   is kept as a small formula instead of a truth value.
2. ``_carry`` goes through a user's summaries in order, fills in the formulas
   and so finds the counter and the timers with which each block begins.  A
   summary is about as large as the failures within one ``delay``, and a user has
   at most one for each block of time, however many events these hold.
3. ``_replay`` follows the rule inside each block from that state.

Formulas stay small because a timer takes part in a single decision, that of
the next event after it fires.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import deque

import pandas as pd
from panewise._shipping import ship_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ship_by_value()

# Stretches of time in which one user's events are followed within a task.
BLOCK_SECONDS = 600

SUMMARY_SCHEMA = ("user_id long, block long, entry_us array<long>, gates array<array<long>>, last_us long, "
                  "last_failed boolean, timers_us array<long>, timers array<long>, run array<long>")
# Rows of a block in the order in which ``_replay`` needs them.
COUNTER, TIMER, EVENT = 0, 1, 2
STEP_SCHEMA = "user_id long, block long, kind int, ts_us long, seq long, n long"
WARNING_SCHEMA = "user_id long, warned_at_us long, failures long"
# Block number of the timers that are left after a user's last event.
AFTER_LAST = 2**62

# A formula is a constant, or twice the number of a variable, plus one where it is negated.
FALSE, TRUE = -2, -1


class _Summary:
    """What a block of events does to any state that it may begin with.

    Variable ``i`` of the first events says that the counter was zero just before
    event ``i``, for reasons from before the block; ``entry_us`` has their times.
    Each later variable is a gate: true when none of its formulas is.
    """

    def __init__(self, key: tuple[int, int], delay_us: int, block_us: int):
        self.key, self.delay_us = key, delay_us
        self.past_timers_end = key[1] * block_us + delay_us
        self.entry_us: list[int] = []
        self.entry_open = True
        self.gates: list[list[int]] = []
        self.timers: deque[tuple[int, int]] = deque()
        self.run: deque[tuple[int, int]] = deque()
        self.last_us, self.last_failed = None, None

    def add(self, ts: int, failed: bool) -> None:
        inputs = []
        if self.entry_open:
            inputs.append(2 * len(self.entry_us))
            self.entry_us.append(ts)
            self.entry_open = ts < self.past_timers_end
        while self.timers and self.timers[0][0] < ts:
            inputs.append(self.timers.popleft()[1])
        if not failed:
            self.run.clear()
        else:
            arms = FALSE if self.last_failed is False else self._none_of(inputs)
            if arms == FALSE:
                self.run.clear()
            else:
                self.timers.append((ts + self.delay_us, arms))
            self.run.append((ts, arms))
            # Failures that armed a timer longer ago can't be part of the counter any more.
            while len(self.run) > 2 and self.run[1][0] < ts - self.delay_us:
                self.run.popleft()
        self.last_us, self.last_failed = ts, failed

    def _none_of(self, formulas: list[int]) -> int:
        open_ones = [f for f in formulas if f != FALSE]
        if TRUE in open_ones:
            return FALSE
        if not open_ones:
            return TRUE
        if len(open_ones) == 1:
            return open_ones[0] ^ 1
        # Gates are numbered downwards from -2, since the number of entry variables is still open.
        self.gates.append(open_ones)
        return -2 * (len(self.gates) + 1)

    def row(self) -> tuple:
        return (*self.key, self.entry_us, self.gates, self.last_us, self.last_failed,
                [t for t, _ in self.timers], [f for _, f in self.timers], [f for _, f in self.run])


def _summarise(delay_us: int, block_us: int):
    """One summary per (user, block) of events sorted by user, block and time."""
    columns = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]

    def run(batches):
        current = None
        for pdf in batches:
            done = []
            for user, block, ts, failed in zip(pdf["user_id"].tolist(), pdf["block"].tolist(), pdf["ts_us"].tolist(),
                                               pdf["failed"].tolist()):
                if current is None or current.key != (user, block):
                    if current is not None:
                        done.append(current.row())
                    current = _Summary((user, block), delay_us, block_us)
                current.add(ts, failed)
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([current.row()], columns=columns)
    return run


def _state_after(summary, n: int, timers: list[int], after_failure: bool) -> tuple[int, list[int]]:
    """Counter and waiting timers after a block that begins with ``n`` and ``timers``."""
    entry = list(summary.entry_us)
    zeroed = [False] * len(entry)
    zeroed[0] = not after_failure
    waiting = []
    for t in timers:
        at = bisect_right(entry, t)
        if at < len(entry):
            zeroed[at] = True
        else:
            waiting.append(t)
    gates: list[bool] = []

    def value(formula: int) -> bool:
        if formula in (FALSE, TRUE):
            return formula == TRUE
        number, negated = formula >> 1, formula & 1
        return (zeroed[number] if number >= 0 else gates[-number - 2]) != bool(negated)

    for formulas in summary.gates:
        gates.append(not any(value(f) for f in formulas))
    waiting = sorted({*waiting, *(t for t, f in zip(summary.timers_us, summary.timers) if value(f))})
    if not summary.last_failed:
        return 0, waiting
    count = 0
    for formula in reversed(list(summary.run)):
        count += 1
        if not value(formula):
            return count, waiting
    return n + count, waiting


def _carry(batches):
    """The state before each block, and after the last, from summaries sorted by user and block."""
    columns = [c.split()[0] for c in STEP_SCHEMA.split(", ")]
    user, n, timers, after_failure = None, 0, [], False

    def state(block):
        return [(user, block, COUNTER, 0, 0, n), *((user, block, TIMER, t, 0, 0) for t in timers)]

    for pdf in batches:
        out = []
        for summary in pdf.itertuples(index=False):
            if summary.user_id != user:
                if timers:
                    out += state(AFTER_LAST)
                user, n, timers, after_failure = summary.user_id, 0, [], False
            if n or timers:
                out += state(summary.block)
            n, timers = _state_after(summary, n, timers, after_failure)
            after_failure = summary.last_failed
        yield pd.DataFrame(out, columns=columns)
    if timers:
        yield pd.DataFrame(state(AFTER_LAST), columns=columns)


def _replay(threshold: int, delay_us: int):
    """Warnings of each block from its starting state and its events.

    Timers that are left at the end of a block belong to the next one.
    """
    def run(batches):
        current, n, timers = None, 0, []
        for pdf in batches:
            out = []
            for user, block, kind, ts, count in zip(*(pdf[c].tolist() for c in ("user_id", "block", "kind", "ts_us", "n"))):
                if (user, block) != current:
                    current, n, timers = (user, block), 0, []
                if kind == COUNTER:
                    n = count
                    continue
                if kind == TIMER and block != AFTER_LAST:
                    heapq.heappush(timers, ts)
                    continue
                if kind == TIMER:
                    if n > threshold:
                        out.append((user, ts, n))
                    n = 0
                    continue
                while timers and timers[0] < ts:
                    fired = heapq.heappop(timers)
                    if n > threshold:
                        out.append((user, fired, n))
                    n = 0
                if count and n > 0:
                    heapq.heappush(timers, ts + delay_us)
                n = n + 1 if count else 0
            yield pd.DataFrame(out, columns=["user_id", "warned_at_us", "failures"])
    return run


def counter_timer_warnings(events: DataFrame, user_col: str, ts_col: str, seq_col: str,
                           failed: "F.Column", threshold: int = 2, delay_seconds: float = 2.0,
                           block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Warnings ``(user_id, warned_at, failures)`` of the counter-and-timer rule; users and times must not be NULL."""
    delay_us, block_us = int(delay_seconds * 1_000_000), block_seconds * 1_000_000
    ts_us = F.unix_micros(ts_col)
    base = events.select(F.col(user_col).cast("long").alias("user_id"), F.floor(ts_us / F.lit(block_us)).cast("long").alias("block"),
                         ts_us.alias("ts_us"), F.col(seq_col).cast("long").alias("seq"),
                         F.coalesce(failed, F.lit(False)).alias("failed"))
    summaries = (base.repartition("user_id", "block").sortWithinPartitions("user_id", "block", "ts_us", "seq")
                 .mapInPandas(_summarise(delay_us, block_us), SUMMARY_SCHEMA))
    states = (summaries.repartition("user_id").sortWithinPartitions("user_id", "block").mapInPandas(_carry, STEP_SCHEMA))
    steps = states.unionByName(base.select("user_id", "block", F.lit(EVENT).alias("kind"), "ts_us", "seq",
                                           F.col("failed").cast("long").alias("n")))
    warnings = (steps.repartition("user_id", "block").sortWithinPartitions("user_id", "block", "kind", "ts_us", "seq")
                .mapInPandas(_replay(threshold, delay_us), WARNING_SCHEMA))
    return warnings.select("user_id", F.timestamp_micros("warned_at_us").alias("warned_at"), "failures")
