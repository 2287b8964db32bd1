"""Estimates from daily summaries against exact counts."""

from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from panewise.functions.time import utc_day
from panewise.operators.distinct import day_summaries, span_estimates
from panewise.plans import behavior


def assert_close(found, members_of):
    days = sorted(members_of)
    assert {r[:2] for r in found} == set(combinations_with_replacement(days, 2))
    for first, last, members, both in found:
        exact = len(set().union(*(members_of[d] for d in days if first <= d <= last)))
        ends = members_of[first] | members_of[last]
        assert abs(members - exact) <= max(2, 0.05 * exact)
        assert abs(both - len(members_of[first] & members_of[last])) <= max(2, 0.05 * len(ends))
        assert first != last or both == members


def test_spans_of_the_log(spark, tables_dir):
    views = behavior.load_view_rows(spark, tables_dir, ["ts", "user_id"]).select(utc_day(F.col("ts")), "user_id").distinct()
    members_of = {}
    for day, user in views.collect():
        members_of.setdefault(day, set()).add(user)
    assert_close([tuple(r) for r in behavior.audience_spans(spark, tables_dir).collect()], members_of)


def test_days_with_more_members_than_a_summary_keeps(spark):
    rows = spark.range(150_000).select(F.explode(F.sequence(F.lit(0), F.lit(2))).alias("d"), "id").where("id >= d * 40000")
    found = span_estimates(day_summaries(rows, F.date_from_unix_date("d"), "id")).collect()
    days = sorted({r["last_day"] for r in found})
    assert_close([tuple(r) for r in found], {day: set(range(k * 40_000, 150_000)) for k, day in enumerate(days)})
