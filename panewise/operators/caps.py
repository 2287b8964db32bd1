"""Position of each event within its group, in time order, for daily caps.

A cap keeps the first N events of every (key, day) group.  One group may be
very large (one user clicking one ad all day), so positions are not computed
with one window per group.  Instead each group is cut into sub-buckets of
time:

1. rows are counted per (group, sub-bucket): a small table,
2. a running sum over sub-buckets gives each sub-bucket's offset,
3. ``row_number`` inside (group, sub-bucket) plus the offset is the position.

No task holds more than one sub-bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SUB_BUCKET_SECONDS = 600


def ordered_positions(df: DataFrame, group_cols: list[str], ts_col: str, seq_col: str,
                      out_col: str = "position", total_col: str | None = None,
                      sub_bucket_seconds: int = DEFAULT_SUB_BUCKET_SECONDS) -> DataFrame:
    """Add ``out_col``: 1-based position in ``(ts, seq)`` order within the group.

    With ``total_col`` the group's size is added as well.
    """
    sub = F.floor(F.unix_micros(ts_col) / F.lit(sub_bucket_seconds * 1_000_000)).cast("bigint")
    keyed = df.withColumn("_sub", sub)
    keys = [*group_cols, "_sub"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_n")
    inner = Window.partitionBy(*keys).orderBy(F.col(ts_col), F.col(seq_col))
    local = keyed.withColumn("_local", F.row_number().over(inner))
    joined = local.join(offsets, on=keys, how="inner")
    return (joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_sub", "_offset", "_local"))
