"""Start a stream with as many tasks as its cluster can use.

Every trigger runs one task for each shuffle partition, however few rows it has, and each
task reads and writes its own state and result files.  With many more partitions than cores a stream
spends its time on starting tasks and listing small files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

TASKS_PER_CORE = 2
# Executors may still be starting when a stream does, and a checkpoint keeps its number of partitions.
LEAST_TASKS = 24


def start_stream(rows: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_path: str, name: str,
                 trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Pass each micro-batch of ``rows`` to ``sink``; without a ``trigger`` until all that is there now has been read.

    A new checkpoint gets ``TASKS_PER_CORE`` shuffle partitions for each core, but never more than the session's
    ``spark.sql.shuffle.partitions``; an old one keeps its own number.
    """
    spark = rows.sparkSession
    setting = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(setting)
    tasks = max(LEAST_TASKS, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    writer = (rows.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_path)
              .queryName(name).trigger(**(trigger or {"availableNow": True})))
    # A stream copies the session's settings as it starts.
    spark.conf.set(setting, str(min(int(configured), tasks)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, configured)
