"""Tables that batch jobs write.

One run of a job writes each of its tables as Parquet into an own folder below
its output folder and returns the result as stored there, so the result is
computed once. Nothing is replaced: a second run into the same folder fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panewise.operators.records import one_per_key
from panewise.session import scratch_path
from panewise.sources.logs import log_rejects, split_log
from panewise.sources.tables import read_table


def stored(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write rows to a new folder and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class OutputFolder:
    """The folder of one run's tables; without a path, a new one below the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, path: str | None, job: str):
        self.path = path.rstrip("/") if path else scratch_path(spark, job)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        return stored(rows, f"{self.path}/{name}")


def parsed_rows(raw: DataFrame, log_name: str, columns: list[str], out: OutputFolder) -> DataFrame:
    """The valid rows of a raw log; its invalid lines go to the table ``rejects``.

    The log is read and parsed once, into a scratch table of the asked columns. A
    re-landed record is one row of ``rejects`` but still repeats among the valid rows.
    """
    lines = stored(split_log(raw, log_name, columns), scratch_path(raw.sparkSession, f"{log_name}-lines"), ("valid",))
    out.write("rejects", log_rejects(lines.where("NOT valid").select("rejected.*"), log_name))
    return lines.where("valid").select(*columns)


def log_rows(spark: SparkSession, tables_dir: str, log_name: str, columns: list[str], out: OutputFolder) -> DataFrame:
    """``parsed_rows`` of a log in a tables folder."""
    return parsed_rows(read_table(spark, tables_dir, log_name), log_name, columns, out)


def log_records(spark: SparkSession, tables_dir: str, log_name: str, columns: list[str],
                out: OutputFolder) -> DataFrame:
    """``log_rows`` with one row per ``seq``, which must be among the columns."""
    return one_per_key(log_rows(spark, tables_dir, log_name, columns, out), "seq")
