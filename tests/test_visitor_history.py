"""The versioned table of hourly visitors."""

import datetime as dt
import os

import duckdb

from panewise.plans import visitor_history as history
from tests.conftest import assert_same_rows, data_dir


def test_history_matches_reference_sql(spark, tmp_path):
    tables = str(tmp_path)
    duckdb.sql(f"""COPY (FROM '{data_dir("sf0.001")}/behavior_log.parquet' WHERE arrival_ts < '2025-09-02 12:00')
                   TO '{tables}/behavior_log.parquet'""")
    found = history.visitor_table_history(spark, tables, str(tmp_path / "out"))
    assert assert_same_rows(found, history.VISITOR_TABLE_HISTORY_SQL, tables) > 0
    days = found.select("load_day").distinct().count()
    assert len([v for v in os.listdir(tmp_path / "out" / "visitors") if v.startswith("version=")]) <= 2 * days


def test_late_views_leave_kept_versions_alone(spark, tmp_path):
    # Made-up page views: user 1 returns to the first hour with a view that arrives a day late.
    t = dt.datetime(2025, 9, 1, 10, 5)
    day = dt.timedelta(days=1)
    views = spark.createDataFrame([(t, t, 1), (t, t, 2), (t + day, t, 1), (t + day, t, 3), (t + day, t + day, 3)],
                                  "arrival_ts timestamp, ts timestamp, user_id bigint")
    table = history.visitors_table(str(tmp_path / "visitors"))
    kept = history.load_history(history.hourly_changes(views), table)
    states = [{(r["window_start"], r["page_views"], r["visitors"]) for r in table.read(spark, before=k + 1).collect()}
              for k in kept]
    hour = t.replace(minute=0)
    assert states == [{(hour, 2, 2)}, {(hour, 4, 3), (hour + day, 1, 1)}]
