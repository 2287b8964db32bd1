"""Jobs over the user-behaviour log: trending items, page views, visitors.

Input records are the valid lines of ``behavior_log``, one per distinct
``seq`` (see ``panewise.sources.logs``).  A page view is a record whose
behaviour is exactly ``pv``.  Every record counts however late it arrived:
these are the corrected results of the whole input.

Jobs with an ``output_dir`` write their tables there (see ``panewise.outputs``),
the log's invalid lines as ``rejects`` among them, and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions.bitmap import bitmap_slot
from panewise.functions.time import utc_day, utc_text
from panewise.operators.distinct import approx_distinct, bitmap_distinct, day_summaries, span_estimates
from panewise.operators.prefix import running_aggregate, time_block
from panewise.operators.ranking import leaderboard_text, top_n
from panewise.operators.windows import closed_window_count, sliding_counts, sliding_distinct, sliding_top_n, tumbling_agg
from panewise.outputs import OutputFolder, log_records, log_rows
from panewise.sources.kafka import in_arrival_order
from panewise.sources.logs import BEHAVIOR_COLUMNS, behavior_records, behavior_rejects, behavior_rows
from panewise.streaming.sinks import KeyedTable
from panewise.sources.tables import read_table

# Trending windows: one hour, sliding by five minutes; the top three per window.
HOT_WINDOW_SECONDS = 3600
HOT_SLIDE_SECONDS = 300
TOP_N = 3
HOUR_SECONDS = 3600
PAGE_VIEW = "pv"
# Records are put in log order within stretches of this length; arrival times ascend with ``seq``.
ARRIVAL_BLOCK_SECONDS = 10


def load_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                 where=None) -> DataFrame:
    """Valid behaviour records, one per ``seq``, narrowed to ``columns``."""
    return behavior_records(read_table(spark, tables_dir, "behavior_log"), columns, where)


def load_page_views(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Page-view records with only ``columns`` (plus ``seq``)."""
    cols = columns if "seq" in columns else ["seq", *columns]
    return load_records(spark, tables_dir, cols, F.col("behavior") == PAGE_VIEW)


def load_view_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Page-view rows where a re-landed copy may repeat; for repeat-insensitive aggregates."""
    return behavior_rows(read_table(spark, tables_dir, "behavior_log"), columns, F.col("behavior") == PAGE_VIEW)


def page_views_of(records: DataFrame) -> DataFrame:
    return records.where(F.col("behavior") == PAGE_VIEW)


# ------------------------------------------------------------ ingestion
def ingest_behavior_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed behaviour records, one per distinct ``seq`` with a valid line; writes ``records`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "behavior_log")
    return out.write("records", log_records(spark, tables_dir, "behavior_log", BEHAVIOR_COLUMNS, out))


def behavior_log_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records whose line cannot be parsed, with the stored line and a reason; writes ``rejects``."""
    raw = read_table(spark, tables_dir, "behavior_log")
    return OutputFolder(spark, output_dir, "behavior_log").write("rejects", behavior_rejects(raw))


def ingest_topic_records(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Typed behaviour records of a message topic (``partition, offset, timestamp, value``), in arrival order.

    ``seq`` ascends with arrival over all partitions.  A record delivered twice counts once.  Writes ``records``
    and ``rejects``, which keep each record's partition and offset.
    """
    out = OutputFolder(records.sparkSession, output_dir, "behavior_topic")
    # Within the parser a record is known by its place in the topic.
    lines = records.select(F.struct("partition", "offset").alias("seq"), F.col("timestamp").alias("arrival_ts"),
                           F.col("value").cast("string").alias("line"))
    out.write("rejects", behavior_rejects(lines).select("seq.*", "arrival_ts", "line", "reason"))
    typed = behavior_records(lines).select("seq.*", F.col("arrival_ts").alias("timestamp"), *BEHAVIOR_COLUMNS[2:])
    return out.write("records", in_arrival_order(typed).select(
        "partition", "offset", "seq", F.col("timestamp").alias("arrival_ts"), *BEHAVIOR_COLUMNS[2:]))


# ------------------------------------------------------------ trending
def item_window_counts_from(records: DataFrame, size_seconds: int = HOT_WINDOW_SECONDS,
                            slide_seconds: int = HOT_SLIDE_SECONDS) -> DataFrame:
    return sliding_counts(page_views_of(records).select("ts", "item_id"), "ts",
                          size_seconds, slide_seconds, ["item_id"], "views")


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of every item in every 1 h window sliding by 5 min."""
    return _item_counts(load_page_views(spark, tables_dir, ["ts", "item_id"]))


def _item_counts(views: DataFrame) -> DataFrame:
    return sliding_counts(views.select("ts", "item_id"), "ts", HOT_WINDOW_SECONDS, HOT_SLIDE_SECONDS,
                          ["item_id"], "views")


def hot_items_from(records: DataFrame, n: int = TOP_N) -> DataFrame:
    return _top_items(page_views_of(records), n)


def _top_items(views: DataFrame, n: int = TOP_N) -> DataFrame:
    return sliding_top_n(views.select("ts", "item_id"), "ts", HOT_WINDOW_SECONDS, HOT_SLIDE_SECONDS, "item_id", n, "views")


def hot_items(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top three most-viewed items per 1 h window sliding by 5 min; ties to the smaller id.

    Writes ``ranking`` and ``rejects``.
    """
    out = OutputFolder(spark, output_dir, "hot_items")
    records = log_records(spark, tables_dir, "behavior_log", ["seq", "ts", "item_id", "behavior"], out)
    return out.write("ranking", hot_items_from(records))


def hot_items_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per behaviour text and sliding window."""
    records = load_records(spark, tables_dir, ["seq", "ts", "item_id", "behavior"]).drop("seq")
    return sliding_top_n(records, "ts", HOT_WINDOW_SECONDS, HOT_SLIDE_SECONDS, "item_id", TOP_N, "events", ("behavior",))


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three most-viewed categories per sliding window, by each record's own category."""
    views = load_page_views(spark, tables_dir, ["ts", "category_id"]).drop("seq")
    return sliding_top_n(views, "ts", HOT_WINDOW_SECONDS, HOT_SLIDE_SECONDS, "category_id", TOP_N, "views")


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable leaderboard per window of the hot-item ranking."""
    ranked = _top_items(load_page_views(spark, tables_dir, ["ts", "item_id"]))
    line = F.format_string("No.%d: item_id=%d views=%d", F.col("rank"), F.col("item_id"), F.col("views"))
    header = F.concat(F.lit("window_end: "), utc_text(F.col("window_end")))
    return leaderboard_text(ranked, ["window_end"], "rank", line, header)


def late_behavior_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views arriving after some of their hot-item windows closed.

    The in-order watermark of a record is the greatest event time among valid
    records earlier in the log (smaller ``seq``).  A window is closed to the
    record once that maximum reaches the window end.
    """
    records = load_records(spark, tables_dir, ["seq", "arrival_ts", "ts", "behavior"])
    seen = running_aggregate(records.withColumn("_t", F.unix_micros("ts")), [], ["seq"],
                             time_block("arrival_ts", ARRIVAL_BLOCK_SECONDS), {"_max_seen": ("max", "_t")},
                             inclusive=False)
    max_seen = F.timestamp_micros(F.col("_max_seen"))
    out = (seen.where((F.col("behavior") == PAGE_VIEW) & F.col("_max_seen").isNotNull())
           .select("seq", "ts", max_seen.alias("max_seen_ts"),
                   closed_window_count(F.col("ts"), max_seen, HOT_WINDOW_SECONDS,
                                       HOT_SLIDE_SECONDS).alias("closed_windows")))
    return out.where(F.col("closed_windows") >= 1)


# ------------------------------------------------------------ page views and visitors
def hourly_page_views_from(records: DataFrame) -> DataFrame:
    return tumbling_agg(page_views_of(records).select("ts"), "ts", HOUR_SECONDS, [],
                        [F.count(F.lit(1)).alias("page_views")])


def hourly_page_views(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Page views per UTC clock hour; writes ``page_views`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "hourly_page_views")
    records = log_records(spark, tables_dir, "behavior_log", ["seq", "ts", "behavior"], out)
    return out.write("page_views", hourly_page_views_from(records))


def hourly_unique_visitors_from(records: DataFrame) -> DataFrame:
    return tumbling_agg(page_views_of(records).select("ts", "user_id"), "ts", HOUR_SECONDS, [],
                        [F.count_distinct("user_id").alias("visitors")])


def hourly_unique_visitors(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact distinct page-viewing users per UTC clock hour; writes ``visitors`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "hourly_unique_visitors")
    rows = log_rows(spark, tables_dir, "behavior_log", ["ts", "user_id", "behavior"], out)
    return out.write("visitors", hourly_unique_visitors_from(rows))


def daily_visitor_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour with most distinct page-viewing users among those that start on a UTC day at a five-minute mark.

    Of several the earliest is taken.
    """
    views = load_view_rows(spark, tables_dir, ["ts", "user_id"])
    hours = sliding_distinct(views, "ts", HOT_WINDOW_SECONDS, HOT_SLIDE_SECONDS, "user_id", "visitors")
    peaks = top_n(hours.withColumn("day", utc_day(F.col("window_start"))), ["day"],
                  [F.desc("visitors"), F.asc("window_start")], 1)
    return peaks.select("day", "window_start", "window_end", "visitors")


def audience_spans(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated page-viewing users of every span of days, and those seen on both its first and last day.

    Writes ``days``, one small summary for each day, and answers from these alone.
    """
    views = load_view_rows(spark, tables_dir, ["ts", "user_id"])
    days = OutputFolder(spark, output_dir, "audience").write("days", day_summaries(views, utc_day(F.col("ts")), "user_id"))
    return span_estimates(days).withColumnRenamed("members", "visitors")


def _hour_slots(records: DataFrame) -> DataFrame:
    views = page_views_of(records).select("ts", "user_id")
    hour = F.floor(F.unix_micros("ts") / F.lit(HOUR_SECONDS * 1_000_000)).cast("bigint")
    return views.select(hour.alias("_h"), bitmap_slot(F.col("user_id")).alias("slot"), "user_id")


def _hour_bounds(with_end: bool = True):
    start = F.timestamp_seconds(F.col("_h") * F.lit(HOUR_SECONDS)).alias("window_start")
    end = F.timestamp_seconds(F.col("_h") * F.lit(HOUR_SECONDS) + F.lit(HOUR_SECONDS)).alias("window_end")
    return [start, end] if with_end else [start]


def hourly_unique_visitors_bitmap_from(records: DataFrame) -> DataFrame:
    counts = bitmap_distinct(_hour_slots(records), ["_h"], F.col("slot"), "bitmap_visitors")
    return counts.select(*_hour_bounds(), "bitmap_visitors")


def hourly_unique_visitors_bitmap(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                  hours_path: str | None = None) -> DataFrame:
    """Distinct page-viewing users per hour as occupied slots of a 2^29-bit one-hash bitmap.

    Writes ``rejects`` and replaces the counted hours in the keyed table at ``hours_path``
    (by default ``hours`` in the output folder), which later runs can share.
    """
    out = OutputFolder(spark, output_dir, "hourly_unique_visitors_bitmap")
    rows = log_rows(spark, tables_dir, "behavior_log", ["ts", "user_id", "behavior"], out)
    hours = KeyedTable(hours_path or f"{out.path}/hours", ["window_end"], lambda df: utc_day(df["window_start"]))
    counts = hourly_unique_visitors_bitmap_from(rows)
    hours.upsert(counts)
    return hours.read(spark, counts.schema)


def unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct page-viewing users per hour."""
    views = load_view_rows(spark, tables_dir, ["ts", "user_id"])
    return tumbling_agg(views, "ts", HOUR_SECONDS, [],
                        [approx_distinct(F.col("user_id")).alias("approx_visitors")])


def bitmap_undercount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact versus bitmap visitors per hour and the users lost to slot collisions.

    A user always falls in the same bitmap bucket, so distinct users per
    (hour, bucket) add up to the hour's exact visitors; after one pass that
    keeps each (hour, user) once, both counts come from one aggregation.
    """
    slots = _hour_slots(load_view_rows(spark, tables_dir, ["ts", "user_id", "behavior"]))
    hour_users = slots.select("_h", "user_id", "slot").distinct()
    one_based = F.col("slot") + F.lit(1)
    parts = (hour_users.groupBy("_h", F.bitmap_bucket_number(one_based).alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(one_based)).alias("_bits"),
                  F.count(F.lit(1)).alias("_users")))
    hourly = parts.groupBy("_h").agg(F.sum("_users").cast("bigint").alias("visitors"),
                                     F.sum(F.bitmap_count("_bits")).cast("bigint").alias("bitmap_visitors"))
    return hourly.select(*_hour_bounds(with_end=False), "visitors", "bitmap_visitors",
                         (F.col("visitors") - F.col("bitmap_visitors")).alias("lost"))


def running_bitmap_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each page view (in ``seq`` order), the bitmap visitor count of its hour so far.

    The count at a record is the number of the hour's slots whose first
    page view has a ``seq`` at most the record's: each record is flagged
    when it is the first sighting of its (hour, slot), and the flags are
    summed by a blocked running sum, so no hour lands in one task.
    """
    views = load_page_views(spark, tables_dir, ["arrival_ts", "ts", "user_id"]).select(
        "seq", "arrival_ts", "user_id",
        F.floor(F.unix_micros("ts") / F.lit(HOUR_SECONDS * 1_000_000)).cast("bigint").alias("_h"))
    firsts = (views.groupBy("_h", bitmap_slot(F.col("user_id")).alias("_slot")).agg(F.min("seq").alias("seq"))
              .select("seq", F.lit(1).alias("_first")))
    flagged = views.join(firsts, "seq", "left")
    running = running_aggregate(flagged, ["_h"], ["seq"], time_block("arrival_ts", ARRIVAL_BLOCK_SECONDS),
                                {"_count": ("sum", "_first")})
    return running.select("seq", *_hour_bounds(with_end=False), "user_id",
                          F.col("_count").cast("bigint").alias("running_bitmap_visitors"))


def user_bitmap_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bitmap slot of every distinct user and how many users share that slot."""
    users = behavior_rows(read_table(spark, tables_dir, "behavior_log"), ["user_id"]).distinct()
    slotted = users.withColumn("slot", bitmap_slot(F.col("user_id")))
    return slotted.select("user_id", "slot",
                          F.count(F.lit(1)).over(Window.partitionBy("slot")).alias("users_in_slot"))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page-viewing users and page views per UTC day."""
    views = load_page_views(spark, tables_dir, ["ts", "user_id"])
    return (views.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("page_views")))


def hourly_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct users per UTC hour and exact behaviour text."""
    records = load_records(spark, tables_dir, ["seq", "ts", "behavior", "user_id"]).drop("seq")
    return tumbling_agg(records, "ts", HOUR_SECONDS, ["behavior"],
                        [F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")],
                        with_end=False)


def item_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct viewing users per item and UTC day."""
    views = load_page_views(spark, tables_dir, ["ts", "item_id", "user_id"])
    return (views.groupBy(utc_day(F.col("ts")).alias("day"), "item_id")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors")))
