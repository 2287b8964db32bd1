"""Jobs over marketing events: app-promotion actions per channel.

Every row counts, resends included.  Channel and behaviour are exact text,
and NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import utc_day
from panewise.operators.prefix import running_aggregate, time_block
from panewise.operators.windows import sliding_counts
from panewise.outputs import OutputFolder
from panewise.sources.tables import read_table

CHANNEL_WINDOW_SECONDS = 3600
CHANNEL_SLIDE_SECONDS = 10
CLICK, INSTALL, UNINSTALL = "click", "install", "uninstall"
# One user's actions are ordered within stretches of this length.
ATTRIBUTION_BLOCK_SECONDS = 3600


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marketing_events")


def kept_actions(events: DataFrame) -> DataFrame:
    """Drop rows whose behaviour is exactly ``uninstall``; NULL behaviour stays."""
    return events.where(~F.col("behavior").eqNullSafe(UNINSTALL))


def channel_behavior_counts_from(events: DataFrame) -> DataFrame:
    counts = sliding_counts(kept_actions(events).select("ts", "channel", "behavior"), "ts",
                            CHANNEL_WINDOW_SECONDS, CHANNEL_SLIDE_SECONDS, ["channel", "behavior"], "events")
    return counts.select("window_start", "window_end", "channel", "behavior", "events")


def channel_behavior_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Actions per channel and type, without uninstalls, in 1 h windows sliding by 10 s; writes ``counts``."""
    out = OutputFolder(spark, output_dir, "channel_behavior_counts")
    return out.write("counts", channel_behavior_counts_from(load_events(spark, tables_dir)))


def channel_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions, distinct users, installs and uninstalls per channel and UTC day."""
    events = load_events(spark, tables_dir)
    return (events.groupBy(utc_day(F.col("ts")).alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("behavior") == "install").alias("installs"),
                 F.count_if(F.col("behavior") == UNINSTALL).alias("uninstalls")))


def credited_installs(events: DataFrame) -> DataFrame:
    """Every install with the user's last promotion click before it, if any.

    Clicks and installs are ordered by ``(ts, seq)``.  Installs without a user have no
    click, and a click without a channel is not replaced by an older one.
    """
    actions = events.where(F.col("behavior").isin(CLICK, INSTALL)).withColumn(
        "_click", F.when((F.col("behavior") == CLICK) & F.col("user_id").isNotNull(),
                         F.struct("ts", "seq", "channel")))
    seen = running_aggregate(actions, ["user_id"], ["ts", "seq"], time_block("ts", ATTRIBUTION_BLOCK_SECONDS),
                             {"_last_click": ("max", "_click")}, inclusive=False)
    return seen.where(F.col("behavior") == INSTALL).select(
        "seq", "user_id", "ts", "channel", F.col("_last_click.seq").alias("click_seq"),
        F.col("_last_click.ts").alias("click_ts"), F.col("_last_click.channel").alias("click_channel"))


def install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit every install to the channel of the user's last click before it."""
    return credited_installs(load_events(spark, tables_dir))
