"""Tables written by batch jobs, and keyed tables under interrupted writes."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from panewise.functions.time import utc_day
from panewise.operators.sequences import first_follower, idle_ends
from panewise.plans import ads, behavior, orders
from panewise.streaming.sinks import KeyedTable

START = datetime(2025, 3, 4, 9, 0, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def log_folder(spark, tmp_path, name, lines):
    """A tables folder with one raw log; the lines are made up for the test, and the last one is landed twice."""
    rows = [(i, at(i), line) for i, line in enumerate(lines)]
    (spark.createDataFrame(rows + rows[-1:], "seq bigint, arrival_ts timestamp, line string")
     .write.parquet(str(tmp_path / "tables" / f"{name}.parquet")))
    return str(tmp_path / "tables"), str(tmp_path / "out")


def test_behavior_job_writes_ranking_and_rejects(spark, tmp_path):
    second = int(START.timestamp())
    tables, out = log_folder(spark, tmp_path, "behavior_log",
                             [f"7,70,1,pv,{second}", None, "", f"8,71,x,pv,{second}", f"9,70,1,pv,{second + 1}"])
    returned = {tuple(r) for r in behavior.hot_items(spark, tables, out).collect()}
    ranking = {tuple(r) for r in spark.read.parquet(f"{out}/ranking").collect()}
    assert ranking == returned and len(ranking) == 12
    assert {(r["item_id"], r["views"]) for r in spark.read.parquet(f"{out}/ranking").collect()} == {(70, 2)}
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.columns == ["seq", "arrival_ts", "line", "reason"]
    assert {(r["seq"], r["line"]) for r in rejects.collect()} == {(1, None), (2, ""), (3, f"8,71,x,pv,{second}")}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        behavior.hot_items(spark, tables, out)


def test_empty_log_gives_empty_tables(spark, tmp_path):
    tables = str(tmp_path / "tables")
    spark.createDataFrame([], "seq bigint, arrival_ts timestamp, line string").write.parquet(f"{tables}/behavior_log.parquet")
    assert behavior.hot_items(spark, tables).count() == 0
    assert behavior.hourly_unique_visitors_bitmap(spark, tables).count() == 0


def test_paid_and_timed_out_orders_are_separate_tables(spark, tmp_path):
    second = int(START.timestamp())
    tables, out = log_folder(spark, tmp_path, "order_log",
                             [f"1,create,,{second}", f"2,create,,{second}", f"1,pay,t1,{second + 14}", "?",
                              f"2,pay,t2,{second + 15}"])
    orders.order_payment_results(spark, tables, out)
    assert [r["order_id"] for r in spark.read.parquet(f"{out}/paid").collect()] == [1]
    assert [r["order_id"] for r in spark.read.parquet(f"{out}/timed_out").collect()] == [2]
    assert [r["line"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["?"]
    assert [(r["seq"], r["has_create"]) for r in orders.unmatched_payments(spark, tables).collect()] == [(4, True)]


def test_capped_clicks_and_warnings_are_separate_tables(spark, tmp_path):
    clicks = spark.range(103).select(F.col("id").alias("seq"), F.lit(1).cast("bigint").alias("user_id"),
                                     F.lit(2).cast("bigint").alias("ad_id"), F.lit("p").alias("province"),
                                     F.lit("c").alias("city"), F.lit(START).alias("ts"))
    clicks.write.parquet(str(tmp_path / "ad_click_events.parquet"))
    out = str(tmp_path / "out")
    assert ads.ad_click_cap_status(spark, str(tmp_path), out).count() == 103
    assert spark.read.parquet(f"{out}/accepted").count() == 100
    assert [(r["warned_seq"], r["clicks"]) for r in spark.read.parquet(f"{out}/warnings").collect()] == [(100, 103)]


def test_idle_ends_are_those_no_start_is_paired_with(spark):
    rows = [(key, at(590 + (i * 7 + key * 3) % 40), i, "start" if (i * i + key) % 3 == 0 else "end")
            for key in range(4) for i in range(40)]
    events = spark.createDataFrame(rows, "key int, ts timestamp, seq bigint, kind string")
    is_start, is_end = F.col("kind") == "start", F.col("kind") == "end"
    for within in (1, 3, 15):
        pairs = first_follower(events, ["key"], "ts", "seq", is_start, is_end, within, ["kind"])
        paired = {(r["key"], r["end_seq"]) for r in pairs.collect() if r["matched"]}
        ends = {(key, seq) for key, _, seq, kind in rows if kind == "end"}
        idle = [(r["key"], r["seq"]) for r in
                idle_ends(events, ["key"], "ts", "seq", is_start, is_end, within).collect()]
        assert sorted(idle) == sorted(ends - paired)


def hours(spark, counts):
    return spark.createDataFrame([(at(3600 * h), n) for h, n in counts], "hour timestamp, n bigint")


def stored_hours(spark, table):
    return sorted((int((r["hour"].replace(tzinfo=timezone.utc) - START).total_seconds()) // 3600, r["n"])
                  for r in table.read(spark).collect())


def test_interrupted_upsert_loses_no_stored_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "hours"), ["hour"], lambda df: utc_day(df["hour"]))
    table.upsert(hours(spark, [(0, 1), (1, 1), (30, 1)]), 0)
    table.upsert(hours(spark, [(1, 2)]), 1)
    assert stored_hours(spark, table) == [(0, 1), (1, 2), (30, 1)]

    # A write that stopped halfway leaves files of some partitions, but no mark that it finished.
    def stops_halfway(stored, new):
        return new.withColumn("n", F.when(F.col("hour") == F.lit(at(3600)), F.raise_error(F.lit("stopped")).cast("bigint"))
                              .otherwise(F.col("n")))
    broken = KeyedTable(table.path, ["hour"], table.partition_of, stops_halfway)
    with pytest.raises(Exception, match="stopped"):
        broken.upsert(hours(spark, [(1, 3), (31, 3)]), 2)
    half = tmp_path / "hours" / "version=000000000002-half" / "_part=2025-03-04"
    half.mkdir(parents=True)
    hours(spark, [(0, 9)]).toPandas().to_parquet(os.path.join(half, "part-0.parquet"))
    assert stored_hours(spark, table) == [(0, 1), (1, 2), (30, 1)]

    for _ in range(2):  # the batch is replayed, even once more after it was finished
        table.upsert(hours(spark, [(1, 3), (31, 3)]), 2)
        assert stored_hours(spark, table) == [(0, 1), (1, 3), (30, 1), (31, 3)]
    table.upsert(hours(spark, [(0, 4)]))
    assert stored_hours(spark, table) == [(0, 4), (1, 3), (30, 1), (31, 3)]
