"""Plain text files whose lines keep their number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.outputs import stored
from panewise.session import scratch_path


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files below ``path``: ``file``, ``line_no`` from 1, ``line`` and the folders' partition columns.

    Only a line feed ends a line. Spark reads a large file in several blocks. So lines are
    first numbered within their block, in reading order, and then moved on by the lines of
    the file's earlier blocks; no file has to pass through one task.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    folders = [c for c in text.columns if c != "value"]
    read = text.select(*folders, F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                       F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"))
    # Ids depend on how the scan was split, so they are written once before they are used twice.
    lines = stored(read, scratch_path(spark, "text-lines"))
    blocks = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(starts, ["file", "_block"]).select(
        *folders, "file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")
