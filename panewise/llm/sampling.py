"""Bounded samples for training on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose hashed key is lowest; the same rows every time.

    Only the hashes are sorted, so that wide rows are read but never shuffled.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    last = rows.select(order.alias("h")).orderBy("h").limit(limit).agg(F.max("h")).first()[0]
    return rows.where(order <= last if last is not None else F.lit(False)).limit(limit)


def sample_per_group(rows: DataFrame, group: str, key: str, limit: int, least: int = 50) -> DataFrame:
    """A sample with rows of every value of ``group``; the same rows every time.

    All values get an equal share of ``limit``, and what rare ones leave of theirs goes
    to the others.  If there are so many values that a share falls below ``least``,
    each still gets that many rows.
    """
    order = F.xxhash64(F.col(key).cast("string"))
    groups = rows.groupBy(group).agg(F.count("*").alias("n"), F.min(order).alias("first")).collect()
    share, left = least, limit
    for k, n in enumerate(sorted(r["n"] for r in groups)):
        share = max(least, left // (len(groups) - k))
        left = max(0, left - min(n, share))
    # Hashes are spread evenly, so this keeps a little more than the share and little has to be sorted.
    wanted = share + 6 * share ** 0.5
    last = [(r[group], max(r["first"], int(min(1.0, wanted / r["n"]) * (2 ** 64 - 2 ** 12)) - 2 ** 63 + 2 ** 12 - 1))
            for r in groups]
    kind = rows.schema[group].dataType.simpleString()
    lasts = rows.sparkSession.createDataFrame(last, f"`{group}` {kind}, last_hash bigint")
    place = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return (rows.join(F.broadcast(lasts), group).where(order <= F.col("last_hash")).withColumn("place", place)
            .where(F.col("place") <= share).select(*rows.columns))
