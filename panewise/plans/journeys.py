"""Jobs that follow users through the behaviour log: visits, purchases, returns.

Input records are the valid lines of ``behavior_log``, one per distinct ``seq``.
Every record counts however late it arrived.  Busy users shrink to a few rows
before any step that orders or joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.time import SECONDS_PER_DAY, epoch_floor, utc_day
from panewise.plans.behavior import PAGE_VIEW, load_records, load_view_rows

SESSION_GAP_SECONDS = 1800
CART, PURCHASE = "cart", "buy"


def sessions_from(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits of each user; a pause of ``gap_seconds`` or more starts a new one.

    Records of one user in the same ``gap_seconds`` long stretch of time always
    belong together, so they are aggregated first and only stretches are ordered.
    """
    stretches = records.groupBy("user_id", epoch_floor(F.col("ts"), gap_seconds).alias("_stretch")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("behavior") == PURCHASE).alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    starts = stretches.withColumn("_starts", F.coalesce(pause >= F.lit(gap_seconds * 1_000_000), F.lit(True)).cast("int"))
    numbered = starts.withColumn("_visit", F.sum("_starts").over(in_order))
    visits = numbered.groupBy("user_id", "_visit").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")])
    return visits.drop("_visit")


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits split at half an hour without activity, with their page views and purchases."""
    return sessions_from(load_records(spark, tables_dir, ["seq", "user_id", "behavior", "ts"]))


def purchase_funnel_from(records: DataFrame) -> DataFrame:
    """Users per item who viewed it, then put it in the cart, then bought it.

    A user's first cart after the first view and the latest purchase decide: some
    purchase follows that cart exactly when the latest one does.
    """
    pair = ["user_id", "item_id"]
    at = F.struct("ts", "seq")

    def is_(kind: str) -> Column:
        return F.col("behavior") == kind

    views = records.where(is_(PAGE_VIEW)).groupBy(*pair).agg(F.min(at).alias("viewed"))
    actions = (records.where(is_(CART) | is_(PURCHASE))
               .select(*pair, F.when(is_(CART), at).alias("cart"), F.when(is_(PURCHASE), at).alias("bought")))
    steps = (views.join(actions, pair, "left").groupBy(*pair)
             .agg(F.min(F.when(F.col("cart") > F.col("viewed"), F.col("cart"))).alias("carted"),
                  F.max("bought").alias("bought")))
    return steps.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carters"),
        F.count_if(F.col("bought") > F.col("carted")).alias("buyers"))


def item_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, carters and buyers of every viewed item."""
    return purchase_funnel_from(load_records(spark, tables_dir, ["seq", "user_id", "item_id", "behavior", "ts"]))


def retention_from(views: DataFrame) -> DataFrame:
    """Users of each first day who are seen again on later days.

    Page views more than a day older than their arrival come from reset clocks and
    are left out.  Repeated rows don't matter.
    """
    age = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    days = (views.where(age <= F.lit(SECONDS_PER_DAY * 1_000_000))
            .select("user_id", utc_day(F.col("ts")).alias("day")).distinct())
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = (cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    first_day = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", first_day)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning visitors per day of the first visit and number of days since."""
    return retention_from(load_view_rows(spark, tables_dir, ["user_id", "arrival_ts", "ts"]))
