"""Jobs over ad clicks: a daily click cap per user and ad, and regional counts.

Clicks of one user on one ad are numbered per UTC day in ``(ts, seq)``
order.  Positions 1-100 are accepted, position 101 raises the group's one
blacklist warning, and later clicks are dropped silently.  The cap resets at
each UTC midnight of event time.

Jobs with an ``output_dir`` write their tables there (see ``panewise.outputs``),
the blacklist warnings as a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.time import utc_day
from panewise.operators.caps import ordered_positions
from panewise.operators.ranking import top_n
from panewise.operators.windows import sliding_counts, tumbling_agg
from panewise.outputs import OutputFolder, stored
from panewise.session import scratch_path
from panewise.sources.tables import read_table

DAILY_CAP = 100
PROVINCE_WINDOW_SECONDS = 3600
PROVINCE_SLIDE_SECONDS = 5
TOP_N = 3
ACCEPTED, WARNED, DROPPED = "accepted", "warned", "dropped"
CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]


def load_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_events")


def cap_status_from(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Every click with its day, position in its (user, ad, day) group,
    the group's click total and its status."""
    dated = clicks.withColumn("day", utc_day(F.col("ts")))
    positioned = ordered_positions(dated, ["user_id", "ad_id", "day"], "ts", "seq",
                                   total_col="clicks")
    status = (F.when(F.col("position") <= cap, F.lit(ACCEPTED))
              .when(F.col("position") == cap + 1, F.lit(WARNED))
              .otherwise(F.lit(DROPPED)))
    return positioned.withColumn("status", status)


def accepted_clicks_from(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """The first ``cap`` clicks of each group; Spark keeps no more than these per task before the shuffle."""
    dated = clicks.withColumn("day", utc_day(F.col("ts")))
    order = Window.partitionBy("user_id", "ad_id", "day").orderBy("ts", "seq")
    return dated.withColumn("position", F.row_number().over(order)).where(F.col("position") <= cap).select(*CLICK_COLUMNS)


def blacklist_warnings_from(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Side output: one warning per group that passed the cap, at its (cap+1)-th click."""
    return warnings_of(cap_status_from(clicks, cap))


def warnings_of(status: DataFrame) -> DataFrame:
    """The blacklist warnings among clicks tagged by ``cap_status_from``."""
    return status.where(F.col("status") == WARNED).select(
        "user_id", "ad_id", "day", F.col("ts").alias("warned_at"),
        F.col("seq").alias("warned_seq"), F.col("clicks").cast("bigint").alias("clicks"))


def ad_click_cap_status(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every click tagged accepted, warned or dropped under the daily cap.

    Writes ``accepted`` (the clicks unchanged) and ``warnings``.
    """
    out = OutputFolder(spark, output_dir, "ad_click_cap")
    status = stored(cap_status_from(load_clicks(spark, tables_dir)), scratch_path(spark, "click-status"), ("status",))
    out.write("accepted", status.where(F.col("status") == ACCEPTED).select(*CLICK_COLUMNS))
    out.write("warnings", warnings_of(status))
    return status.select("seq", "user_id", "ad_id", "day", "position", "status")


def ad_clicks_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks within the daily cap, columns unchanged."""
    return accepted_clicks_from(load_clicks(spark, tables_dir))


def ad_blacklist_warnings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One warning per user, ad and day with more clicks than the cap; writes ``warnings``."""
    out = OutputFolder(spark, output_dir, "ad_blacklist")
    return out.write("warnings", blacklist_warnings_from(load_clicks(spark, tables_dir)))


def ad_daily_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per user, ad and day, how many pass the cap, and whether it was capped."""
    clicks = load_clicks(spark, tables_dir)
    counts = (clicks.groupBy("user_id", "ad_id", utc_day(F.col("ts")).alias("day"))
              .agg(F.count(F.lit(1)).alias("clicks")))
    return counts.select("user_id", "ad_id", "day", "clicks",
                         F.least(F.col("clicks"), F.lit(DAILY_CAP).cast("bigint")).alias("accepted"),
                         (F.col("clicks") > DAILY_CAP).alias("capped"))


def province_counts_from(accepted: DataFrame) -> DataFrame:
    counts = sliding_counts(accepted.select("ts", "province"), "ts", PROVINCE_WINDOW_SECONDS,
                            PROVINCE_SLIDE_SECONDS, ["province"], "clicks")
    return counts.select("window_start", "window_end", "province", "clicks")


def ad_province_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Capped clicks per province in 1 h windows sliding by 5 s; writes ``counts`` and ``warnings``."""
    out = OutputFolder(spark, output_dir, "ad_province_counts")
    clicks = load_clicks(spark, tables_dir)
    out.write("warnings", blacklist_warnings_from(clicks))
    return out.write("counts", province_counts_from(accepted_clicks_from(clicks)))


def ad_province_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped clicks, distinct users and distinct ads per province and UTC day."""
    accepted = accepted_clicks_from(load_clicks(spark, tables_dir))
    return (accepted.groupBy(utc_day(F.col("ts")).alias("day"), "province")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct("ad_id").alias("ads")))


def ad_top_ads_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three ads by capped clicks per province and UTC hour."""
    accepted = accepted_clicks_from(load_clicks(spark, tables_dir)).select("ts", "province", "ad_id")
    hourly = tumbling_agg(accepted, "ts", 3600, ["province", "ad_id"],
                          [F.count(F.lit(1)).alias("clicks")], with_end=False)
    ranked = top_n(hourly, ["window_start", "province"], [F.desc("clicks"), F.asc("ad_id")], TOP_N)
    return ranked.select("window_start", "province", "rank", "ad_id", "clicks")
