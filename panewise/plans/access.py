"""Jobs over the web-server log: trending URLs, busy clients, hourly traffic.

Input records are the valid lines of ``access_log``, one per distinct
``seq``, with event time converted to UTC from each line's own offset.
Every method and URL counts, assets included; URLs and addresses are
compared as exact text.

Jobs with an ``output_dir`` write their tables there (see ``panewise.outputs``),
the log's invalid lines as ``rejects`` among them, and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions.time import utc_text
from panewise.operators.prefix import running_aggregate, time_block
from panewise.operators.ranking import leaderboard_text
from panewise.operators.windows import closed_window_count, sliding_counts, sliding_top_n, tumbling_agg
from panewise.outputs import OutputFolder, log_records
from panewise.sources.logs import ACCESS_COLUMNS, access_records, access_rejects
from panewise.sources.tables import read_table

# Ranking windows: ten minutes sliding by five seconds; top three.
URL_WINDOW_SECONDS = 600
URL_SLIDE_SECONDS = 5
TOP_N = 3
# Watermark of the streaming form: 1 s disorder bound plus 60 s allowed lateness.
LATENESS_SECONDS = 61
# Records are put in log order within stretches of this length; arrival times ascend with ``seq``.
ARRIVAL_BLOCK_SECONDS = 10


def load_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid request records, one per ``seq``, narrowed to ``columns``."""
    return access_records(read_table(spark, tables_dir, "access_log"), columns)


def ingest_access_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed request records, one per distinct ``seq`` with a valid line; writes ``records`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "access_log")
    return out.write("records", log_records(spark, tables_dir, "access_log", ACCESS_COLUMNS, out))


def access_log_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records whose line cannot be parsed, with the stored line and a reason; writes ``rejects``."""
    raw = read_table(spark, tables_dir, "access_log")
    return OutputFolder(spark, output_dir, "access_log").write("rejects", access_rejects(raw))


def url_window_counts_from(records: DataFrame) -> DataFrame:
    return sliding_counts(records.select("ts", "url"), "ts", URL_WINDOW_SECONDS, URL_SLIDE_SECONDS,
                          ["url"], "hits")


def url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL in every 10 min window sliding by 5 s."""
    return url_window_counts_from(load_records(spark, tables_dir, ["seq", "ts", "url"]))


def hot_urls_from(records: DataFrame, n: int = TOP_N) -> DataFrame:
    return sliding_top_n(records.select("ts", "url"), "ts", URL_WINDOW_SECONDS, URL_SLIDE_SECONDS, "url", n, "hits")


def hot_urls(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top three URLs per sliding window; ties to the smaller URL in code-point order.

    Writes ``ranking`` and ``rejects``.
    """
    out = OutputFolder(spark, output_dir, "hot_urls")
    return out.write("ranking", hot_urls_from(log_records(spark, tables_dir, "access_log", ["seq", "ts", "url"], out)))


def hot_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable leaderboard per window of the hot-URL ranking."""
    ranked = hot_urls_from(load_records(spark, tables_dir, ["seq", "ts", "url"]))
    line = F.format_string("No.%d: url=%s hits=%d", F.col("rank"), F.col("url"), F.col("hits"))
    header = F.concat(F.lit("window_end: "), utc_text(F.col("window_end")))
    return leaderboard_text(ranked, ["window_end"], "rank", line, header)


def hot_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three client addresses per sliding window, to spot crawlers."""
    records = load_records(spark, tables_dir, ["seq", "ts", "ip"]).drop("seq")
    return sliding_top_n(records, "ts", URL_WINDOW_SECONDS, URL_SLIDE_SECONDS, "ip", TOP_N, "requests")


def hourly_url_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct client addresses per URL and UTC hour."""
    records = load_records(spark, tables_dir, ["seq", "ts", "url", "ip"]).drop("seq")
    return tumbling_agg(records, "ts", 3600, ["url"],
                        [F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("client_ips")],
                        with_end=False)


def late_access_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records arriving after some of their ranking windows closed.

    The watermark seen by a record is the greatest event time among valid
    records earlier in the log; a window is closed once that reaches the
    window end plus 61 s.  Rows with all 120 windows closed are the ones a
    streaming ranking drops.
    """
    records = load_records(spark, tables_dir, ["seq", "arrival_ts", "ts"])
    seen = running_aggregate(records.withColumn("_t", F.unix_micros("ts")), [], ["seq"],
                             time_block("arrival_ts", ARRIVAL_BLOCK_SECONDS), {"_max_seen": ("max", "_t")},
                             inclusive=False)
    max_seen = F.timestamp_micros(F.col("_max_seen"))
    out = (seen.where(F.col("_max_seen").isNotNull())
           .select("seq", "ts", max_seen.alias("max_seen_ts"),
                   closed_window_count(F.col("ts"), max_seen, URL_WINDOW_SECONDS, URL_SLIDE_SECONDS,
                                       LATENESS_SECONDS).alias("closed_windows")))
    return out.where(F.col("closed_windows") >= 1)
