"""Running aggregates over ordered rows, computed block by block.

A running maximum over a whole log would need a window with no partition key,
and one over a busy user's history a window that holds all of it.  Here the
caller cuts the order into blocks, usually stretches of time:

1. the rows of each block are aggregated (one row per partition key and block),
2. a running aggregate over these block results gives what each block starts with,
3. a window over ``(partition, block)`` adds the rows inside the block,

so a task sorts one block at most, and no size or bound has to be known first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPS = {"max": F.max, "sum": F.sum}


def time_block(ts_col: str, seconds: int) -> Column:
    """The number of the ``seconds`` long stretch of time that holds a TIMESTAMP."""
    return F.floor(F.unix_micros(ts_col) / F.lit(seconds * 1_000_000)).cast("bigint")


def running_aggregate(df: DataFrame, partition_cols: list[str], order_cols: list[str], block: Column,
                      values: dict[str, tuple[str, str]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates over the earlier rows of each row's partition.

    ``values`` maps a new column to ``(op, column)`` with ``op`` ``max`` or ``sum``;
    a maximum of structs carries fields of the latest row.  ``order_cols`` must be
    unique within a partition, and ``block`` must never fall as they rise.
    ``inclusive`` counts the row itself.  Where no earlier row has a value, a
    maximum is NULL and a sum 0.  Rows with a NULL in ``partition_cols`` see only
    rows of their own block.
    """
    keys = [*partition_cols, "_block"]
    blocked = df.withColumn("_block", block)
    totals = blocked.groupBy(*keys).agg(*[_OPS[op](col).alias(f"_total_{out}") for out, (op, col) in values.items()])
    before = (Window.partitionBy(*partition_cols).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carries = totals.select(*keys, *[_OPS[op](f"_total_{out}").over(before).alias(f"_carry_{out}")
                                     for out, (op, _) in values.items()])
    inside = (Window.partitionBy(*keys).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = blocked.select("*", *[_OPS[op](col).over(inside).alias(f"_local_{out}")
                                  for out, (op, col) in values.items()])

    def combined(out: str, op: str) -> Column:
        carry, own = F.col(f"_carry_{out}"), F.col(f"_local_{out}")
        if op == "max":
            return F.greatest(carry, own)
        return F.coalesce(carry, F.lit(0)) + F.coalesce(own, F.lit(0))

    return (local.join(carries, keys, "left")
            .select(*df.columns, *[combined(out, op).alias(out) for out, (op, _) in values.items()]))
