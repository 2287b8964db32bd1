"""Top-N per group.

``row_number`` over the group, ordered by the measure and a tie-break key,
filtered to ``<= n``.  Spark plans this with a window group limit, so each
task keeps only its local top rows per group before the shuffle; the final
sort sees at most ``n`` rows per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``; rank from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n)
            .withColumn(rank_name, F.col(rank_name).cast("int")))


def leaderboard_text(df: DataFrame, group_cols: list[str], rank_col: str, line: Column,
                     header: Column, out_name: str = "report") -> DataFrame:
    """Join one line per ranked row into a text block per group.

    Lines are ordered by rank; ``header`` is the first line.  Groups hold at
    most the N ranked rows, so the collected list is bounded by N.
    """
    grouped = df.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_lines"),
        F.first(header).alias("_header"))
    body = F.array_join(F.transform(F.col("_lines"), lambda s: s["l"]), "\n")
    return grouped.select(*group_cols, F.concat_ws("\n", F.col("_header"), body).alias(out_name))
