"""Jobs over login events: failure pairs, failure bursts and hourly outcomes.

A failure is an event whose type is exactly ``fail``; every other value,
NULL and ``FAIL`` included, is a non-failure.  Events of one user (or one
address) are ordered by ``(ts, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.bursts import counter_timer_warnings
from panewise.operators.prefix import running_aggregate, time_block
from panewise.operators.sequences import adjacent_pairs
from panewise.operators.windows import tumbling_agg
from panewise.outputs import OutputFolder
from panewise.session import checkpoint_root
from panewise.sources.tables import read_table

PAIR_WITHIN_SECONDS = 2
BURST_THRESHOLD = 2
BURST_TIMER_SECONDS = 2
FAIL, SUCCESS = "fail", "success"
# One user's events are ordered within stretches of this length.
LOGIN_BLOCK_SECONDS = 600


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events")


def _is_fail():
    return F.coalesce(F.col("event_type") == FAIL, F.lit(False))


def fail_pairs_from(events: DataFrame, within_seconds: float = PAIR_WITHIN_SECONDS) -> DataFrame:
    pairs = adjacent_pairs(events, ["user_id"], "ts", "seq", _is_fail(), _is_fail(), within_seconds, [])
    return pairs.select("user_id", "first_ts", "first_seq", "last_ts", "last_seq")


def login_fail_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A failure immediately followed by another failure of the same user less than 2 s later; writes ``warnings``."""
    out = OutputFolder(spark, output_dir, "login_fail_pairs")
    return out.write("warnings", fail_pairs_from(load_events(spark, tables_dir)))


def login_fail_pairs_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same pattern per client address, across accounts."""
    events = load_events(spark, tables_dir).where(F.col("ip").isNotNull())
    pairs = adjacent_pairs(events, ["ip"], "ts", "seq", _is_fail(), _is_fail(), PAIR_WITHIN_SECONDS,
                           ["user_id"])
    return pairs.select("ip", "first_ts", "first_seq", "first_user_id", "last_ts", "last_seq", "last_user_id")


def login_fail_bursts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Warnings of the failed-login counter when a 2 s timer finds more than two failures; writes ``warnings``."""
    events = load_events(spark, tables_dir)
    out = OutputFolder(spark, output_dir, "login_fail_bursts")
    return out.write("warnings", counter_timer_warnings(events, "user_id", "ts", "seq", _is_fail(),
                                                        BURST_THRESHOLD, BURST_TIMER_SECONDS))


def hourly_login_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct users and distinct addresses per UTC hour and event type."""
    events = load_events(spark, tables_dir).select("ts", "event_type", "user_id", "ip")
    return tumbling_agg(events, "ts", 3600, ["event_type"],
                        [F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                         F.count_distinct("ip").alias("ips")], with_end=False)


def breaches_from(events: DataFrame, more_than: int = BURST_THRESHOLD,
                  within_seconds: int = PAIR_WITHIN_SECONDS) -> DataFrame:
    """Successes directly after more than ``more_than`` failures, each under ``within_seconds`` before the next event.

    An event continues a chain when the one before it is such a failure; otherwise it
    starts a chain.  So only the last event of a chain can be a success.
    """
    order = ["ts", "seq"]
    block = time_block("ts", LOGIN_BLOCK_SECONDS)
    flagged = events.select("user_id", *order, "ip", _is_fail().alias("failed"),
                            F.coalesce(F.col("event_type") == SUCCESS, F.lit(False)).alias("success"))
    seen = running_aggregate(flagged.withColumn("_event", F.struct(*order, "failed")), ["user_id"], order, block,
                             {"_previous": ("max", "_event")}, inclusive=False)
    gap = F.unix_micros("ts") - F.unix_micros("_previous.ts")
    continues = F.coalesce(F.col("_previous.failed") & (gap < F.lit(within_seconds * 1_000_000)), F.lit(False))
    # Both passes of the next running aggregate read these rows; the checkpoint computes them once.
    checkpoint_root(events.sparkSession)
    linked = seen.select(*flagged.columns, F.when(~continues, F.struct(*order)).alias("_start")).checkpoint()
    chains = (running_aggregate(linked, ["user_id"], order, block, {"chain": ("max", "_start")})
              .groupBy("user_id", "chain")
              .agg(F.count_if("failed").alias("failures"), F.max(F.struct(*order, "ip", "success")).alias("last")))
    return (chains.where(F.col("last.success") & (F.col("failures") > more_than))
            .select("last.seq", "user_id", "last.ts", "last.ip", "failures", F.col("chain.ts").alias("first_fail_ts")))


def breached_logins(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Successful logins that end a burst of failed ones: perhaps a guessed password.

    Writes ``alerts`` and prints the first of them to the console.
    """
    out = OutputFolder(spark, output_dir, "breached_logins")
    alerts = out.write("alerts", breaches_from(load_events(spark, tables_dir)))
    alerts.write.format("console").mode("append").option("truncate", "false").save()
    return alerts
