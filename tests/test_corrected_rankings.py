"""Rankings corrected by late rows, and the expiry of old table versions; all rows are made up for the test."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from panewise.functions.time import utc_day
from panewise.streaming.rankings import changes_table, ranking_table, start_corrected_ranking
from panewise.streaming.sinks import KeyedTable
from pyspark.sql import functions as F

START = datetime(2025, 3, 4, 23, 59, tzinfo=timezone.utc)
SIZE, SLIDE = 60, 20


def plain_ranking(rows, n):
    """Places of every window, counted row by row."""
    windows = {}
    for second, key in rows:
        first = second - second % SLIDE
        for start in range(first - SIZE + SLIDE, first + 1, SLIDE):
            windows.setdefault(start + SIZE, Counter())[key] += 1
    return {(end, rank + 1, key, count) for end, counts in windows.items()
            for rank, (key, count) in enumerate(sorted(counts.items(), key=lambda kc: (-kc[1], kc[0]))[:n])}


def places(rows):
    return [(round((r["window_end"].replace(tzinfo=timezone.utc) - START).total_seconds()), r["rank"], r["key"], r["views"])
            for r in rows]


def test_late_rows_correct_the_stored_ranking(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "ranked")
    rng = random.Random(3)
    batches = [[(rng.randrange(0, 200), rng.choice("aabbcdef")) for _ in range(60)],
               [(rng.randrange(180, 400), rng.choice("aabbcdef")) for _ in range(60)],
               [(5, "f")] * 30,  # long after its windows had ended, a key overtakes all others
               [(9000, "g")]]
    seen, copy = [], set()
    for i, batch in enumerate(batches):
        seen += batch
        (spark.createDataFrame([(START + timedelta(seconds=s), k) for s, k in batch], "ts timestamp, key string")
         .coalesce(1).write.mode("append").parquet(landing))
        query = start_corrected_ranking(spark.readStream.schema("ts timestamp, key string").parquet(landing), "key", SIZE, SLIDE,
                                        "views", root, str(tmp_path / "checkpoint"), "ranked", n=2)
        query.awaitTermination()
        want = plain_ranking(seen, 2)
        assert sorted(places(ranking_table(root).read(spark).collect())) == sorted(want)

        # A reader who applies the changes of each batch holds the same ranking.
        changes = changes_table(root).read_all(spark).where(F.col("batch") == i)
        removed = places(changes.where("change = 'removed'").collect())
        assert copy.issuperset(removed)
        copy = (copy - set(removed)) | set(places(changes.where("change = 'added'").collect()))
        assert copy == want
        assert bool(removed) == (i in (1, 2))


def test_old_versions_expire_and_foreign_ones_stay(spark, tmp_path):
    def hours(*rows):
        return spark.createDataFrame([(START + timedelta(hours=h), n) for h, n in rows], "hour timestamp, n bigint")

    def new_table():
        return KeyedTable(str(tmp_path / "hours"), ["hour"], lambda df: utc_day(df["hour"]), readable_batches=2)

    def stored(**kwargs):
        return sorted(r["n"] for r in table.read(spark, **kwargs).collect())

    new_table().upsert(hours((0, 1), (1, 1), (48, 1)), 0)
    earlier = os.listdir(tmp_path / "hours")
    table = new_table()
    for batch in range(1, 12):
        table.upsert(hours((0, batch)), batch)
        assert stored() == [1, 1, batch]
        assert stored(before=batch) == [1, 1, max(1, batch - 1)]
    assert stored(near=hours((48, 0))) == [1]
    versions = os.listdir(tmp_path / "hours")
    assert set(earlier) <= set(versions)
    assert len(versions) == len(earlier) + 3
