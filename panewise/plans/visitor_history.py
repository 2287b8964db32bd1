"""Hourly visitors as they were known at the end of each day.

Late page views change the numbers of past hours.  Reports that were made from an
earlier state can be checked only if that state is still there, so the table of
hourly visitors is loaded in the order in which page views arrived, one version for
each hour of arrival, and keeps the last version of every day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.time import SECONDS_PER_DAY, epoch_floor, utc_day
from panewise.outputs import OutputFolder
from panewise.plans.behavior import HOUR_SECONDS, load_page_views
from panewise.plans.sql_parts import BEHAVIOR_PARSED_SQL
from panewise.streaming.sinks import KeyedTable

LOADS_PER_DAY = SECONDS_PER_DAY // HOUR_SECONDS
MEASURES = ("page_views", "visitors")


def hourly_changes(views: DataFrame) -> DataFrame:
    """What each hour of arrival (``load``) adds to the page views and visitors of each hour (``window_start``).

    A user is new to an hour in the first load that has a page view of theirs in it.
    """
    per_user = views.groupBy(epoch_floor(F.col("ts"), HOUR_SECONDS).alias("_hour"), "user_id",
                             epoch_floor(F.col("arrival_ts"), HOUR_SECONDS).alias("load")).agg(F.count(F.lit(1)).alias("_n"))
    first_load = F.min("load").over(Window.partitionBy("_hour", "user_id"))
    return (per_user.withColumn("_new", F.col("load") == first_load).groupBy("load", "_hour")
            .agg(F.sum("_n").alias("page_views"), F.count_if("_new").alias("visitors"))
            .select("load", F.timestamp_seconds(F.col("_hour") * F.lit(HOUR_SECONDS)).alias("window_start"), *MEASURES))


def visitors_table(path: str) -> KeyedTable:
    """One row per hour, one file or few per year; the caller says which versions to keep."""
    def added_up(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy("window_start").agg(*[F.sum(c).alias(c) for c in MEASURES])
    return KeyedTable(path, ["window_start"], lambda df: F.year(utc_day(df["window_start"])), added_up, readable_batches=None)


def load_history(changes: DataFrame, table: KeyedTable) -> list[int]:
    """Load the changes in order, one version each, and keep each day's last version; returns the kept ones."""
    kept: list[int] = []
    for load in sorted(r["load"] for r in changes.select("load").distinct().collect()):
        table.upsert(changes.where(F.col("load") == load).drop("load"), load)
        if kept and kept[-1] // LOADS_PER_DAY == load // LOADS_PER_DAY:
            kept.pop()
        kept.append(load)
        table.keep_versions(changes.sparkSession, kept)
    return kept


def visitor_table_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Page views and distinct visitors of every hour as known after each day of arrival, from stored versions.

    Writes ``changes`` (see ``hourly_changes``) and the versioned table ``visitors``.
    """
    out = OutputFolder(spark, output_dir, "visitor_table_history")
    changes = out.write("changes", hourly_changes(load_page_views(spark, tables_dir, ["arrival_ts", "ts", "user_id"])))
    table = visitors_table(f"{out.path}/visitors")
    days = [table.read(spark, before=load + 1).select(
        F.date_from_unix_date(F.lit(load // LOADS_PER_DAY)).alias("load_day"), "window_start", *MEASURES)
        for load in load_history(changes, table)]
    empty = spark.createDataFrame([], "load_day date, window_start timestamp, page_views bigint, visitors bigint")
    return reduce(DataFrame.unionByName, days) if days else empty


VISITOR_TABLE_HISTORY_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
  v AS (SELECT CAST(arrival_ts AS DATE) AS day, date_trunc('hour', ts) AS window_start, user_id
        FROM b_records WHERE behavior = 'pv')
SELECT d.day AS load_day, window_start, count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT day FROM v) d JOIN v ON v.day <= d.day GROUP BY ALL"""
