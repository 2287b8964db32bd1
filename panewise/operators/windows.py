"""Epoch-aligned tumbling and sliding windows.

Sliding windows use pane aggregation: rows are first counted per pane (a
tumbling window of one slide) and key, and only those pane counts are fanned
out to the ``size / slide`` windows that contain each pane.  With a 1 h
window sliding by 5 s a raw row would be copied 720 times before
aggregating; a pane count is copied instead, which is far fewer rows.  Both
steps are hash aggregations with a partial (map-side) phase, and the
grouping keys include the pane or window, so one hot key is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.time import MICROS_PER_SECOND
from panewise.operators.prefix import running_aggregate
from panewise.operators.ranking import top_n
from panewise.session import checkpoint_root

# Keys counted exactly to find how much the top ones of a block have, for each place of a ranking.
BUSIEST = 4
# A pane is counted in up to ``size / slide`` windows; tasks get so many panes that they sort about this many rows.
WINDOW_ROWS_PER_TASK = 3_000_000


def _pane_index(ts: Column, step_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(step_seconds * MICROS_PER_SECOND)).cast("bigint")


def _bound(index: Column, step_seconds: int, extra_seconds: int = 0) -> Column:
    return F.timestamp_micros(index * F.lit(step_seconds * MICROS_PER_SECOND)
                              + F.lit(extra_seconds * MICROS_PER_SECOND))


def with_tumbling_window(df: DataFrame, ts_col: str, size_seconds: int,
                         start_name: str = "window_start", end_name: str | None = "window_end") -> DataFrame:
    """Add the bounds of the epoch-aligned tumbling window holding ``ts_col``."""
    idx = _pane_index(F.col(ts_col), size_seconds)
    out = df.withColumn(start_name, _bound(idx, size_seconds))
    if end_name:
        out = out.withColumn(end_name, _bound(idx, size_seconds, size_seconds))
    return out


def tumbling_agg(df: DataFrame, ts_col: str, size_seconds: int, keys: list[str],
                 aggs: list[Column], with_end: bool = True) -> DataFrame:
    """Aggregate per epoch-aligned tumbling window and keys.

    Grouping is on the integer window index; bounds are derived afterwards.
    """
    idx = _pane_index(F.col(ts_col), size_seconds).alias("_w")
    grouped = df.groupBy(idx, *keys).agg(*aggs)
    cols = [_bound(F.col("_w"), size_seconds).alias("window_start")]
    if with_end:
        cols.append(_bound(F.col("_w"), size_seconds, size_seconds).alias("window_end"))
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(*cols, *rest)


def sliding_counts(df: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int,
                   keys: list[str], count_name: str = "count") -> DataFrame:
    """Rows per sliding window ``[start, start + size)`` and key.

    ``start`` is any multiple of ``slide`` since the epoch, so each row is in
    ``k = size / slide`` windows; windows without rows give no output.
    Returns ``window_start, window_end, *keys, <count_name>``.

    Windows are indexed by their last pane (a pane is one slide long):

    1. rows are counted per (pane, key) - a hash aggregation with a map-side
       partial phase;
    2. pane counts are grouped into blocks of ``k`` panes per key, and each
       block also receives the previous block's panes; a block therefore
       holds at most ``3k`` rows, so a hot key is spread over its blocks;
    3. in each block the window ends that can hold rows form at most two
       ranges (up to ``k - 1`` panes past the previous block's last pane,
       and from the block's first pane to its end);
    4. a window's count is the difference of two running sums over the pane
       index - up to its end, and up to ``k`` panes before - which Spark
       computes incrementally in one sorted pass per block.

    Work per block is linear in ``k`` rather than ``k`` per pane, and no row
    is copied into ``k`` windows.  The number of tasks follows the number of panes, so
    that a task needs no more memory for a longer table.
    """
    if size_seconds % slide_seconds != 0:
        return _native_sliding_counts(df, ts_col, size_seconds, slide_seconds, keys, count_name)
    k = size_seconds // slide_seconds
    checkpoint_root(df.sparkSession)
    panes = pane_counts(df, ts_col, slide_seconds, keys).checkpoint()
    return _bounded(_counts_in_blocks(_in_blocks(panes, k, keys), k, keys, _tasks(panes, k)), k, slide_seconds, keys,
                    count_name)


def _tasks(panes: DataFrame, k: int) -> int:
    """How many tasks count stored panes in windows, so that each has about ``WINDOW_ROWS_PER_TASK`` rows at most."""
    return max(panes.sparkSession.sparkContext.defaultParallelism, panes.count() * k // WINDOW_ROWS_PER_TASK + 1)


def counts_of_panes(panes: DataFrame, size_seconds: int, slide_seconds: int, keys: list[str],
                    count_name: str = "count") -> DataFrame:
    """``sliding_counts`` from stored pane counts ``(_idx, *keys, _n)``."""
    k = size_seconds // slide_seconds
    return _bounded(_counts_in_blocks(_in_blocks(panes, k, keys), k, keys), k, slide_seconds, keys, count_name)


def pane_counts(df: DataFrame, ts_col: str, slide_seconds: int, keys: list[str]) -> DataFrame:
    """Rows per key in each pane, a pane being one slide long: ``(_idx, *keys, _n)``."""
    return (df.groupBy(_pane_index(F.col(ts_col), slide_seconds).alias("_idx"), *keys)
            .agg(F.count(F.lit(1)).alias("_n")))


def _in_blocks(panes: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """Each pane in its own block of ``k`` panes and, marked, in the next one."""
    own_block = F.floor(F.col("_idx") / F.lit(k)).cast("bigint")
    placements = F.array(F.struct(own_block.alias("b"), F.lit(False).alias("prev")),
                         F.struct((own_block + 1).alias("b"), F.lit(True).alias("prev")))
    return (panes.select(*keys, "_idx", "_n", F.explode(placements).alias("_at"))
            .select(*keys, "_idx", "_n", F.col("_at.b").alias("_block"), F.col("_at.prev").alias("_prev")))


def _counts_in_blocks(placed: DataFrame, k: int, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``(_block, _idx, *keys, _count)`` for the windows that end with pane ``_idx``, from panes placed in blocks."""
    placed = placed.repartition(*([tasks] if tasks else []), *[F.col(c) for c in keys], F.col("_block"))
    group = Window.partitionBy(*keys, "_block")
    placed = (placed.withColumn("_first_own", F.min(F.when(~F.col("_prev"), F.col("_idx"))).over(group))
              .withColumn("_last_prev", F.max(F.when(F.col("_prev"), F.col("_idx"))).over(group))
              .withColumn("_leader", F.row_number().over(group.orderBy("_idx", "_prev")) == 1))
    first_own, last_prev, leader = F.col("_first_own"), F.col("_last_prev"), F.col("_leader")
    first_end = F.col("_block") * F.lit(k)
    last_end = first_end + F.lit(k - 1)
    # sequence() counts down when start > stop, so empty ranges are explicit.
    prev_reach_end = last_prev + F.lit(k - 1)
    empty = F.array().cast("array<bigint>")
    reach_of_prev = F.when(prev_reach_end >= first_end, F.sequence(first_end, prev_reach_end)).otherwise(empty)
    from_own = F.when(first_own.isNotNull(), F.sequence(first_own, last_end)).otherwise(empty)
    end_idx = F.when(leader, F.array_union(reach_of_prev, from_own)).otherwise(empty)
    as_row = F.struct(F.col("_idx").alias("i"), F.col("_n").alias("n"), F.lit(False).alias("end"))
    end_rows = F.transform(end_idx, lambda e: F.struct(e.alias("i"), F.lit(0).cast("bigint").alias("n"),
                                                          F.lit(True).alias("end")))
    rows = (placed.select(*keys, "_block", F.explode(F.concat(F.array(as_row), end_rows)).alias("_r"))
            .select(*keys, "_block", F.col("_r.i").alias("_idx"), F.col("_r.n").alias("_n"),
                    F.col("_r.end").alias("_end")))

    ordered = group.orderBy("_idx")
    upto = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    before = F.sum("_n").over(ordered.rangeBetween(Window.unboundedPreceding, -k))
    return (rows.withColumn("_count", upto - F.coalesce(before, F.lit(0)))
            .where(F.col("_end") & (F.col("_count") > 0)).select("_block", "_idx", *keys, "_count"))


def _bounded(counts: DataFrame, k: int, slide_seconds: int, keys: list[str], count_name: str) -> DataFrame:
    return counts.select(
        _bound(F.col("_idx") - F.lit(k - 1), slide_seconds).alias("window_start"),
        _bound(F.col("_idx") + F.lit(1), slide_seconds).alias("window_end"),
        *keys, F.col("_count").cast("bigint").alias(count_name))


def sliding_top_n(df: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int, key: str, n: int,
                  count_name: str = "count", within: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` most frequent keys of every sliding window, ties to the smaller key; with ``within`` of each of its groups.

    Returns ``window_start, window_end, *within, rank, key, <count_name>``, the same rows as ranking all
    of ``sliding_counts``.  Most keys never get near the top, so they are dropped before
    they are counted in windows (a threshold algorithm):

    1. what a key has in a block of panes and the one before it bounds its count in every window that ends in the block,
    2. the busiest keys of each block are counted exactly; the lowest ``n``-th place
       among them in any window of the block is a floor that the true ``n``-th place cannot be under,
    3. only keys whose bound reaches the floor are counted in the windows of the block.

    ``key`` and ``within`` must not be NULL, and the size must be a multiple of the slide.
    """
    checkpoint_root(df.sparkSession)
    # Pane counts are small and read in all three steps.
    panes = pane_counts(df, ts_col, slide_seconds, [*within, key]).checkpoint()
    return top_n_of_panes(panes, size_seconds, slide_seconds, key, n, count_name, within,
                          _tasks(panes, size_seconds // slide_seconds))


def top_n_of_panes(panes: DataFrame, size_seconds: int, slide_seconds: int, key: str, n: int, count_name: str = "count",
                   within: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """``sliding_top_n`` from stored pane counts ``(_idx, *within, key, _n)``, which are read three times."""
    k, keys = size_seconds // slide_seconds, [*within, key]
    placed = _in_blocks(panes, k, keys)
    candidates = _reaching_floor(placed, k, key, n, within)
    counts = _counts_in_blocks(placed.join(candidates, [*keys, "_block"], "left_semi"), k, keys, tasks)
    ranked = top_n(_bounded(counts, k, slide_seconds, keys, count_name), ["window_end", *within],
                   [F.desc(count_name), F.asc(key)], n)
    return ranked.select("window_start", "window_end", *within, "rank", key, count_name)


def _reaching_floor(placed: DataFrame, k: int, key: str, n: int, within: tuple[str, ...] = ()) -> DataFrame:
    """The ``(*within, key, _block)`` that may be among the first ``n`` of a window ending in the block."""
    keys, block = [*within, key], [*within, "_block"]
    most = placed.groupBy(*keys, "_block").agg(F.sum("_n").alias("_most"))
    busiest = top_n(most, block, [F.desc("_most"), F.asc(key)], BUSIEST * n).select(*keys, "_block")
    exact = _counts_in_blocks(placed.join(busiest, [*keys, "_block"], "left_semi"), k, keys)
    places = top_n(exact, [*block, "_idx"], [F.desc("_count"), F.asc(key)], n).where(F.col("rank") == n)
    # A window with fewer of the busiest keys has no floor, and then neither has its block.
    floors = places.groupBy(*block).agg(F.min("_count").alias("_floor")).where(F.count(F.lit(1)) == k)
    return (most.join(floors, block, "left").where(F.col("_most") >= F.coalesce("_floor", F.lit(0)))
            .select(*keys, "_block"))


def sliding_distinct(df: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int, member: str,
                     count_name: str = "members") -> DataFrame:
    """Exact number of distinct ``member`` values in every sliding window with rows.

    No row is copied into its windows.  A member's panes, in order, each add the windows that
    the pane before did not reach; these are intervals of windows without overlap.  A running sum over their starts and
    ends gives every window's count.  The size must be a multiple of the slide.
    """
    k = size_seconds // slide_seconds
    seen = df.select(F.col(member).alias("_m"), _pane_index(F.col(ts_col), slide_seconds).alias("_p")).distinct()
    # Windows are numbered by their first pane.
    first = F.greatest(F.col("_p") - F.lit(k - 1), F.lag("_p").over(Window.partitionBy("_m").orderBy("_p")) + 1)
    edges = (seen.select(first.alias("_first"), (F.col("_p") + 1).alias("_after"))
             .select(F.explode(F.array(F.struct(F.col("_first").alias("w"), F.lit(1).alias("d")),
                                       F.struct(F.col("_after").alias("w"), F.lit(-1).alias("d")))).alias("e"))
             .groupBy("e.w").agg(F.sum("e.d").alias("d")))
    with_rows = (seen.select("_p").distinct().select(F.explode(F.sequence(F.col("_p") - F.lit(k - 1), "_p")).alias("w"))
                 .distinct().withColumn("d", F.lit(0).cast("bigint")))
    changes = edges.unionByName(with_rows).groupBy("w").agg(F.sum("d").alias("d"))
    running = running_aggregate(changes, [], ["w"], F.floor(F.col("w") / F.lit(1000)), {"n": ("sum", "d")})
    return running.where(F.col("n") > 0).select(
        _bound(F.col("w"), slide_seconds).alias("window_start"),
        _bound(F.col("w"), slide_seconds, size_seconds).alias("window_end"), F.col("n").cast("bigint").alias(count_name))


def _native_sliding_counts(df, ts_col, size_seconds, slide_seconds, keys, count_name):
    """Fallback when the size is not a multiple of the slide."""
    w = F.window(F.col(ts_col), f"{size_seconds} seconds", f"{slide_seconds} seconds")
    out = df.groupBy(w.alias("_win"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return out.select(F.col("_win.start").alias("window_start"), F.col("_win.end").alias("window_end"),
                      *keys, count_name)


def closed_window_count(ts: Column, max_seen: Column, size_seconds: int, slide_seconds: int,
                        delay_seconds: int = 0) -> Column:
    """How many of the sliding windows holding ``ts`` are closed at ``max_seen``.

    A window is closed when ``max_seen >= window_end + delay``.  Window
    starts are multiples of the slide, so the closed ones are the earliest
    windows of the row; the count is computed arithmetically per row.
    """
    per_window = size_seconds // slide_seconds
    slide = F.lit(slide_seconds * MICROS_PER_SECOND)
    pane = F.floor(F.unix_micros(ts) / slide).cast("bigint")
    # Largest window index whose end + delay <= max_seen.
    last_closed = F.floor((F.unix_micros(max_seen)
                           - F.lit((size_seconds + delay_seconds) * MICROS_PER_SECOND)) / slide).cast("bigint")
    first_open_offset = pane - last_closed  # windows pane-j for j >= this are closed
    closed = F.lit(per_window) - F.greatest(first_open_offset, F.lit(0))
    return F.when(max_seen.isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(closed, F.lit(0)), F.lit(per_window))).cast("int")
