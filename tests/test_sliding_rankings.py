"""Pruned rankings, distinct members of sliding windows and topic records against brute force."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from panewise.operators import windows
from panewise.operators.windows import _in_blocks, pane_counts, _reaching_floor, sliding_counts, sliding_distinct, sliding_top_n
from panewise.plans.behavior import ingest_topic_records

START = datetime(2025, 3, 4, 23, 0, tzinfo=timezone.utc)


def made_up_events(seed, n, seconds):
    """Events of a few busy keys and many rare ones, with a long pause."""
    rng = random.Random(seed)
    return [(START + timedelta(seconds=rng.randrange(seconds) + (7200 if rng.random() < 0.3 else 0)),
             f"k{min(rng.randrange(60), rng.randrange(200))}" if rng.random() < 0.4 else f"k{rng.randrange(6)}") for _ in range(n)]


def windows_of(events, size, slide):
    found = defaultdict(list)
    for ts, key in events:
        pane = int(ts.timestamp()) // slide
        for first in range(pane - size // slide + 1, pane + 1):
            found[first * slide].append(key)
    return found


def second(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp())


def test_pruned_ranking_equals_the_whole_one(spark):
    for seed, n in ((1, 3000), (2, 60)):
        events = made_up_events(seed, n, 1500)
        df = spark.createDataFrame(events, "ts timestamp, key string")
        want = {(start, rank, key, keys.count(key)) for start, keys in windows_of(events, 120, 10).items()
                for rank, key in enumerate(sorted(set(keys), key=lambda k: (-keys.count(k), k))[:3], 1)}
        got = {(second(r["window_start"]), r["rank"], r["key"], r["hits"])
               for r in sliding_top_n(df, "ts", 120, 10, "key", 3, "hits").collect()}
        assert got == want
    placed = _in_blocks(pane_counts(spark.createDataFrame(made_up_events(1, 3000, 1500), "ts timestamp, key string"),
                                     "ts", 10, ["key"]), 12, ["key"])
    assert _reaching_floor(placed, 12, "key", 3).count() < placed.select("key", "_block").distinct().count() / 3


def test_distinct_members_of_sliding_windows(spark):
    events = made_up_events(3, 400, 3000)
    got = {second(r["window_start"]): r["members"] for r in sliding_distinct(
        spark.createDataFrame(events, "ts timestamp, key string"), "ts", 600, 60, "key").collect()}
    assert got == {start: len(set(keys)) for start, keys in windows_of(events, 600, 60).items()}


def test_topic_records_with_equal_timestamps(spark, tmp_path):
    rows = [(p, o, START + timedelta(seconds=o // 3), f"{p},{o},1,pv,{o}".encode()) for p in range(3) for o in range(9)]
    rows += [rows[4], (0, 9, START, None), (1, 9, START, b"?")]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = ingest_topic_records(records, str(tmp_path / "out")).orderBy("seq").collect()
    assert [(r["user_id"], r["item_id"]) for r in got] == [
        (p, o) for p, o, _, _ in sorted(rows[:27], key=lambda r: (r[2], r[0], r[1]))]
    assert len({r["seq"] for r in got}) == 27
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).select("partition", "offset", F.col("line"))
    assert {tuple(r) for r in rejects.collect()} == {(0, 9, None), (1, 9, "?")}


def test_tasks_follow_the_number_of_panes(spark, monkeypatch):
    # Made-up views: one of each of 400 items, each in twelve windows.
    views = spark.createDataFrame([(START, item) for item in range(400)], "ts timestamp, item bigint")
    monkeypatch.setattr(windows, "WINDOW_ROWS_PER_TASK", 100)
    counts = windows.sliding_counts(views, "ts", 3600, 300, ["item"])
    assert counts.rdd.getNumPartitions() == 400 * 12 // 100 + 1
    assert counts.count() == 400 * 12


def test_rankings_within_groups_count_few_keys(spark):
    # Made-up events: in each group a few busy keys and many rare ones.
    rows = [(k * 7, "ab"[k % 2], k % 5 if k % 3 else 100 + k % 400) for k in range(6000)]
    events = spark.createDataFrame(rows, "s long, kind string, key long").select(F.timestamp_seconds("s").alias("ts"), "kind", "key")
    counts = sliding_counts(events, "ts", 3600, 300, ["kind", "key"])
    place = F.row_number().over(Window.partitionBy("window_end", "kind").orderBy(F.desc("count"), "key"))
    want = counts.withColumn("rank", place).where("rank <= 3").select("window_start", "window_end", "kind", "rank", "key", "count")
    got = sliding_top_n(events, "ts", 3600, 300, "key", 3, within=("kind",))
    assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect())
    placed = _in_blocks(pane_counts(events, "ts", 300, ["kind", "key"]), 12, ["kind", "key"])
    assert _reaching_floor(placed, 12, "key", 3, ("kind",)).count() < placed.select("kind", "key", "_block").distinct().count() / 3
