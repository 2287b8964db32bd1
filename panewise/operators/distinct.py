"""Distinct counts: exact, one-hash bitmap, and approximate.

The bitmap count splits the 2^bits slot space into Spark's fixed-size bitmap
buckets: a partial bitmap is built per (group, bucket) on the map side,
merged after one shuffle, and the set bits are summed per group.  The state
is bounded by the bitmap size whatever the number of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sketch keeps about 2**14 hashed values: exact below that, then with a standard error of 0.8 %.
SKETCH_BITS = 14


def bitmap_distinct(df: DataFrame, group_cols: list[str], slot: Column, out_name: str) -> DataFrame:
    """Number of distinct slots per group, via bitmap buckets (slot is 0-based)."""
    # Repeated (group, slot) pairs are dropped first by a cheap hash
    # aggregation; the bitmap aggregate then sees each slot once per group.
    pairs = df.select(*group_cols, slot.alias("_slot")).distinct()
    one_based = F.col("_slot") + F.lit(1)
    parts = (pairs.groupBy(*group_cols, F.bitmap_bucket_number(one_based).alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(one_based)).alias("_bits")))
    return parts.groupBy(*group_cols).agg(F.sum(F.bitmap_count("_bits")).cast("bigint").alias(out_name))


def approx_distinct(col: Column, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ estimate; order-independent and mergeable."""
    return F.greatest(F.approx_count_distinct(col, relative_error), F.lit(1)).cast("bigint")


def day_summaries(df: DataFrame, day: Column, member: str) -> DataFrame:
    """``(day, summary)``: a theta sketch of each day's ``member`` values, of a fixed size at most.

    Sketches answer for unions and intersections of days without the rows they were made from.
    """
    return df.groupBy(day.alias("day")).agg(F.theta_sketch_agg(member, SKETCH_BITS).alias("summary"))


def span_estimates(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, members, both_days)`` for every span of days with a summary.

    ``members`` estimates the distinct values from the first to the last day, ``both_days`` those seen on
    each of the two.  Sums over days run along the spans that start on one day.
    """
    days = [r["day"] for r in summaries.select("day").collect()]  # one date for each day of the calendar
    firsts = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: d <= F.col("day"))
    span = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    spans = summaries.select(F.explode(firsts).alias("first_day"), "day", "summary").select(
        "first_day", "day", "summary", F.first("summary").over(span).alias("_first"),
        F.theta_union_agg("summary", SKETCH_BITS).over(span).alias("_all"))
    members = F.theta_sketch_estimate("_all")
    both = F.theta_sketch_estimate(F.theta_intersection("_first", "summary"))
    return spans.select("first_day", F.col("day").alias("last_day"), members.alias("members"),
                        F.when(F.col("first_day") == F.col("day"), members).otherwise(both).alias("both_days"))
