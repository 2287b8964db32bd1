"""Reading the landed tables.

Landed Parquet stores times as TIMESTAMP_NTZ holding UTC wall-clock values.
``read_table`` turns every such column into a TIMESTAMP instant so all later
arithmetic (windows, days, ordering) is zone-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from panewise.functions.time import as_instant

# Raw logs: one text record per row, keyed by log position ``seq``; a
# re-landed stretch repeats rows exactly.
LOG_TABLES = ("behavior_log", "access_log", "order_log")
# Typed event tables: ``seq`` is unique.
EVENT_TABLES = ("marketing_events", "ad_click_events", "login_events")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def with_instants(df: DataFrame) -> DataFrame:
    """Replace every TIMESTAMP_NTZ column by the UTC instant it denotes."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, TimestampNTZType):
            cols.append(as_instant(df[field.name]).alias(field.name))
        else:
            cols.append(df[field.name])
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with instants for its time columns."""
    return with_instants(spark.read.parquet(table_path(base_dir, name)))


def read_stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of landed Parquet files as a stream, a few files per batch."""
    raw = (spark.readStream.schema(schema)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(path))
    return with_instants(raw)
