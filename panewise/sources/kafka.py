"""Reading a message-log topic as a raw log stream.

Each Kafka record becomes one log row ``seq, arrival_ts, line``: the value
as text, the broker timestamp as arrival time, and a log position built
from the partition and offset (partition in the top 16 bits), which is
unique and ascends with arrival within a partition.  The Kafka connector
must be on the classpath; the jobs only see the resulting columns, so any
other source with the same columns works too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", group_id: str | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic of text lines; new consumers start at the latest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_log_rows(reader.load())


def as_log_rows(records: DataFrame) -> DataFrame:
    """Kafka source columns to the raw log layout."""
    seq = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")
    return records.select(seq.alias("seq"), F.col("timestamp").alias("arrival_ts"),
                          F.col("value").cast("string").alias("line"))


def in_arrival_order(records: DataFrame) -> DataFrame:
    """Add ``seq``, unique and ascending by broker timestamp, then partition, then offset, over all partitions.

    Rows are sorted into ranges and numbered within them, each range far above the one
    before, so no task sees them all.  Numbers have gaps and differ between runs: write the rows before using them twice.
    """
    order = ["timestamp", "partition", "offset"]
    return (records.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("seq", F.monotonically_increasing_id()))
