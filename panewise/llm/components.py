"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again.

    This cuts the lineage, so that a lost executor costs no earlier step, and
    several readers share one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its smallest node.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to its smallest neighbour, then all its smaller ones.  Each turn
    roughly squares the reach, so the number of turns grows with the logarithm
    of the longest path.  Null ends and links from a node to itself are ignored.
    """
    edges = saved(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                  .distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.where(F.col("other") > F.col("node")).join(least, "node")
                 .select(F.col("other").alias("hi"), F.col("m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where(F.col("lo") != F.col("m"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        edges = saved(small.union(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("hi", "lo").cast("bigint"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
