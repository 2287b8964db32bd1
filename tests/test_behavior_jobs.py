"""Behaviour-log jobs against their reference SQL on the sf0.01 tables."""

import pytest

from panewise.plans import behavior as jobs
from panewise.plans import behavior_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    ("ingest_behavior_log", sql.INGEST_BEHAVIOR_LOG_SQL),
    ("behavior_log_rejects", sql.BEHAVIOR_LOG_REJECTS_SQL),
    ("item_window_counts", sql.ITEM_WINDOW_COUNTS_SQL),
    ("hot_items", sql.HOT_ITEMS_SQL),
    ("hot_items_by_behavior", sql.HOT_ITEMS_BY_BEHAVIOR_SQL),
    ("hot_categories", sql.HOT_CATEGORIES_SQL),
    ("hot_items_report", sql.HOT_ITEMS_REPORT_SQL),
    ("hourly_page_views", sql.HOURLY_PAGE_VIEWS_SQL),
    ("hourly_unique_visitors", sql.HOURLY_UNIQUE_VISITORS_SQL),
    ("hourly_unique_visitors_bitmap", sql.HOURLY_UNIQUE_VISITORS_BITMAP_SQL),
    ("bitmap_undercount", sql.BITMAP_UNDERCOUNT_SQL),
    ("user_bitmap_slots", sql.USER_BITMAP_SLOTS_SQL),
    ("running_bitmap_visitors", sql.RUNNING_BITMAP_VISITORS_SQL),
    ("daily_unique_visitors", sql.DAILY_UNIQUE_VISITORS_SQL),
    ("hourly_behavior_counts", sql.HOURLY_BEHAVIOR_COUNTS_SQL),
    ("daily_visitor_peaks", sql.DAILY_VISITOR_PEAKS_SQL),
    ("item_daily_visitors", sql.ITEM_DAILY_VISITORS_SQL),
    ("late_behavior_rows", sql.LATE_BEHAVIOR_ROWS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, reference):
    df = getattr(jobs, name)(spark, tables_dir)
    assert assert_same_rows(df, reference, tables_dir) > 0


def test_approx_visitors_within_bound(spark, tables_dir):
    approx = {r["window_start"]: r["approx_visitors"] for r in jobs.unique_visitors_approx(spark, tables_dir).collect()}
    exact = {r["window_start"]: r["visitors"] for r in jobs.hourly_unique_visitors(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for hour, visitors in exact.items():
        assert abs(approx[hour] - visitors) <= max(2, 0.1 * visitors)
        assert approx[hour] >= 1
