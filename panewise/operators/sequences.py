"""Event-sequence patterns per key: adjacent pairs and "A followed by B within d".

Both patterns only look a bounded time ahead, so a key's events need not be
gathered in one task.  Events are cut into ``(key, time bucket)`` groups and
every event near the start of a bucket is also copied, marked, into the
previous bucket as look-ahead.  A window over ``(key, bucket)`` then sees the
events that can complete a pattern started in that bucket.  A hot key is
therefore spread over many buckets, and the copies are only the events in
the first ``horizon`` of each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
DEFAULT_BUCKET_SECONDS = 600


def _with_lookahead(df: DataFrame, ts_col: str, horizon_seconds: float, bucket_seconds: int,
                    copy_when: Column | None = None) -> DataFrame:
    """Add ``_bucket`` and ``_copy``; events within ``horizon`` of their
    bucket start are repeated in the previous bucket with ``_copy = true``."""
    if bucket_seconds < horizon_seconds:
        raise ValueError("the time bucket must be at least as long as the pattern horizon")
    micros = F.unix_micros(ts_col)
    bucket = F.floor(micros / F.lit(bucket_seconds * MICROS)).cast("bigint")
    near_start = micros - bucket * F.lit(bucket_seconds * MICROS) < F.lit(int(horizon_seconds * MICROS))
    if copy_when is not None:
        near_start = near_start & copy_when
    own = F.struct(bucket.alias("_bucket"), F.lit(False).alias("_copy"))
    ahead = F.struct((bucket - 1).alias("_bucket"), F.lit(True).alias("_copy"))
    places = F.when(near_start, F.array(own, ahead)).otherwise(F.array(own))
    return df.select("*", F.inline(places))


def adjacent_pairs(df: DataFrame, key_cols: list[str], ts_col: str, seq_col: str,
                   is_first: Column, is_second: Column, within_seconds: float,
                   carry_cols: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows where an event matching ``is_first`` is *immediately* followed, in
    ``(ts, seq)`` order within its key, by an event matching ``is_second``
    less than ``within_seconds`` later.  Matches overlap.

    Returns the key columns plus ``first_<c>`` and ``last_<c>`` for ``ts``,
    ``seq`` and every ``carry_cols`` column.
    """
    cols = [ts_col, seq_col, *carry_cols]
    base = df.select(*key_cols, *cols, is_first.alias("_is_first"), is_second.alias("_is_second"))
    spread = _with_lookahead(base, ts_col, within_seconds, bucket_seconds)
    w = Window.partitionBy(*key_cols, "_bucket").orderBy(F.col(ts_col), F.col(seq_col))
    nxt = F.lead(F.struct(*[F.col(c) for c in cols], F.col("_is_second").alias("_ok"))).over(w)
    paired = spread.withColumn("_next", nxt).where(~F.col("_copy") & F.col("_is_first"))
    gap = F.unix_micros(F.col(f"_next.{ts_col}")) - F.unix_micros(F.col(ts_col))
    matched = paired.where(F.coalesce(F.col("_next._ok"), F.lit(False))
                           & (gap < F.lit(int(within_seconds * MICROS))))
    out = [*[F.col(k) for k in key_cols]]
    out += [F.col(c).alias(f"first_{c}") for c in cols]
    out += [F.col(f"_next.{c}").alias(f"last_{c}") for c in cols]
    return matched.select(*out)


def first_follower(df: DataFrame, key_cols: list[str], ts_col: str, seq_col: str,
                   is_start: Column, is_end: Column, within_seconds: float,
                   end_cols: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For every start event, the first later end event of its key (in
    ``(ts, seq)`` order, other events skipped) less than ``within_seconds``
    after it.

    Returns the start rows (all input columns except helper ones) with
    ``matched`` and ``end_<c>`` for ``ts``, ``seq`` and ``end_cols``; the end
    columns are NULL when nothing matched.  One end may settle several starts.
    """
    flagged = (df.withColumn("_start", is_start).withColumn("_end", is_end)
               .where(F.col("_start") | F.col("_end")))
    spread = _with_lookahead(flagged, ts_col, within_seconds, bucket_seconds, copy_when=F.col("_end"))
    later = (Window.partitionBy(*key_cols, "_bucket")
             .orderBy(F.col(ts_col).desc(), F.col(seq_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    cols = [ts_col, seq_col, *end_cols]
    end_struct = F.when(F.col("_end"), F.struct(*[F.col(c) for c in cols]))
    nearest = spread.withColumn("_follower", F.last(end_struct, ignorenulls=True).over(later))
    starts = nearest.where(F.col("_start") & ~F.col("_copy"))
    gap = F.unix_micros(F.col(f"_follower.{ts_col}")) - F.unix_micros(F.col(ts_col))
    ok = F.coalesce(gap < F.lit(int(within_seconds * MICROS)), F.lit(False))
    keep = [c for c in df.columns]
    return starts.select(*keep, ok.alias("matched"),
                         *[F.when(ok, F.col(f"_follower.{c}")).alias(f"end_{c}") for c in cols])


def idle_ends(df: DataFrame, key_cols: list[str], ts_col: str, seq_col: str,
              is_start: Column, is_end: Column, within_seconds: float,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The end events that ``first_follower`` pairs with no start event.

    An end event is paired when a start lies between the end event before it and
    itself, less than ``within_seconds`` back. So the events of the last ``within_seconds``
    of a bucket are repeated in the next one, and only the latest start and end are compared.
    """
    flagged = (df.withColumn("_start", is_start).withColumn("_end", is_end)
               .where(F.col("_start") | F.col("_end")))
    micros, length = F.unix_micros(ts_col), F.lit(bucket_seconds * MICROS)
    bucket = F.floor(micros / length).cast("bigint")
    near_stop = (bucket + 1) * length - micros <= F.lit(int(within_seconds * MICROS))
    own = F.struct(bucket.alias("_bucket"), F.lit(False).alias("_copy"))
    later = F.struct((bucket + 1).alias("_bucket"), F.lit(True).alias("_copy"))
    spread = flagged.select("*", F.inline(F.when(near_stop, F.array(own, later)).otherwise(F.array(own))))
    earlier = (Window.partitionBy(*key_cols, "_bucket").orderBy(ts_col, seq_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    place = F.struct(ts_col, seq_col)
    seen = (spread.withColumn("_last_start", F.max(F.when(F.col("_start"), place)).over(earlier))
            .withColumn("_last_end", F.max(F.when(F.col("_end"), place)).over(earlier))
            .where(F.col("_end") & ~F.col("_copy")))
    recent = micros - F.unix_micros(f"_last_start.{ts_col}") < F.lit(int(within_seconds * MICROS))
    unclaimed = F.col("_last_end").isNull() | (F.col("_last_start") > F.col("_last_end"))
    return seen.where(~F.coalesce(recent & unclaimed, F.lit(False))).select(*df.columns)
