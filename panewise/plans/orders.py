"""Jobs over the order log: payment within fifteen seconds of creation.

Each ``create`` is paired with the first later ``pay`` of the same order
(other event types skipped) less than 15 s after it: ``paid``; otherwise
``timeout``, including creates still open at the end of the input.  One pay
may settle several creates; a pay with no earlier create settles nothing.

Jobs with an ``output_dir`` write their tables there (see ``panewise.outputs``),
the log's invalid lines as ``rejects`` among them, and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.sequences import first_follower, idle_ends
from panewise.operators.windows import tumbling_agg
from panewise.outputs import OutputFolder, log_records, parsed_rows, stored
from panewise.sources.logs import ORDER_COLUMNS, order_records, order_rejects, parse_order_log
from panewise.session import scratch_path
from panewise.sources.tables import read_table
from panewise.sources.text_files import numbered_lines

PAY_WITHIN_SECONDS = 15
PAID, TIMEOUT = "paid", "timeout"
EVENT_COLUMNS = ["seq", "order_id", "event_type", "tx_id", "ts"]
RESULT_COLUMNS = ["order_id", "create_ts", "create_seq", "status", "pay_ts", "pay_seq", "tx_id"]


def load_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid order records, one per ``seq``, narrowed to ``columns``."""
    return order_records(read_table(spark, tables_dir, "order_log"), columns)


def ingest_order_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed order records, one per distinct ``seq`` with a valid line; writes ``records`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "order_log")
    return out.write("records", log_records(spark, tables_dir, "order_log", ORDER_COLUMNS, out))


def order_log_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records whose line cannot be parsed, with the stored line and a reason; writes ``rejects``."""
    raw = read_table(spark, tables_dir, "order_log")
    return OutputFolder(spark, output_dir, "order_log").write("rejects", order_rejects(raw))


def order_events_from_text(spark: SparkSession, text_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order events of plain text log files, with their place: ``log_hour`` and ``line_no``.

    The files lie in folders ``hour=<hours since 1970, UTC>``, one per folder. Equal lines each
    give an event. Writes ``events`` and ``rejects``, where ``seq`` is the line number and
    ``arrival_ts`` the hour.
    """
    out = OutputFolder(spark, output_dir, "order_text")
    lines = numbered_lines(spark, text_dir).select(
        F.col("line_no").alias("seq"), F.timestamp_seconds(F.col("hour").cast("bigint") * 3600).alias("arrival_ts"), "line")
    events = parsed_rows(lines, "order_log", ORDER_COLUMNS, out)
    return out.write("events", events.withColumnsRenamed({"arrival_ts": "log_hour", "seq": "line_no"}).select(
        "log_hour", "line_no", "order_id", "event_type", "tx_id", "ts"))


def payment_results_from(records: DataFrame, within_seconds: float = PAY_WITHIN_SECONDS) -> DataFrame:
    """One row per create record with its status and settling pay."""
    events = records.select("order_id", "ts", "seq", "event_type", "tx_id")
    matched = first_follower(events, ["order_id"], "ts", "seq",
                             F.col("event_type") == "create", F.col("event_type") == "pay",
                             within_seconds, ["tx_id"])
    return matched.select(
        "order_id", F.col("ts").alias("create_ts"), F.col("seq").alias("create_seq"),
        F.when(F.col("matched"), F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.col("end_ts").alias("pay_ts"), F.col("end_seq").alias("pay_seq"), F.col("end_tx_id").alias("tx_id"))


def order_payment_results(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Paid or timed-out result for every order creation; writes ``paid``, ``timed_out`` and ``rejects``."""
    out = OutputFolder(spark, output_dir, "order_payments")
    results = stored(payment_results_from(log_records(spark, tables_dir, "order_log", EVENT_COLUMNS, out)),
                     scratch_path(spark, "payment-results"), ("status",))
    paid, timed_out = out.write("paid", paid_orders(results)), out.write("timed_out", timed_out_orders(results))
    return paid.unionByName(timed_out).select(*RESULT_COLUMNS)


def paid_orders(results: DataFrame) -> DataFrame:
    """Main output: settled creations."""
    return results.where(F.col("status") == PAID)


def timed_out_orders(results: DataFrame) -> DataFrame:
    """Side output: creations with no pay in time."""
    return results.where(F.col("status") == TIMEOUT)


def order_hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates, paid and timed out per UTC hour of creation."""
    results = payment_results_from(load_records(spark, tables_dir, EVENT_COLUMNS))
    return tumbling_agg(results, "create_ts", 3600, [],
                        [F.count(F.lit(1)).alias("creates"),
                         F.count_if(F.col("status") == PAID).alias("paid"),
                         F.count_if(F.col("status") == TIMEOUT).alias("timeouts")],
                        with_end=False)


def unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay records that settle no creation, flagged when the order has a create at all."""
    records = load_records(spark, tables_dir, EVENT_COLUMNS)
    is_create, is_pay = F.col("event_type") == "create", F.col("event_type") == "pay"
    unsettled = idle_ends(records, ["order_id"], "ts", "seq", is_create, is_pay, PAY_WITHIN_SECONDS)
    # Repeated rows change nothing here, so the orders with a create need no de-duplicated records.
    created = (parse_order_log(read_table(spark, tables_dir, "order_log")).where(F.col("valid") & is_create)
               .select("order_id").distinct().withColumn("has_create", F.lit(True)))
    return (unsettled.join(created, "order_id", "left")
            .select("seq", "order_id", "ts", "tx_id", F.coalesce("has_create", F.lit(False)).alias("has_create")))
