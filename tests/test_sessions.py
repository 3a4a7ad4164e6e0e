"""Sessions from merged intervals, compared with a plain pass over each reader's views."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from inkwell.operators.sessions import finish_sessions, merge_intervals, merge_islands, view_intervals

START = dt.datetime(2025, 3, 29, 22)


def sessions(views, gap):
    found = []
    for reader, at, seconds in sorted(views, key=lambda view: view[:2]):
        if not found or found[-1][0] != reader or at - found[-1][2] >= gap:
            found.append([reader, at, at, 0, None])
        found[-1][2] = at
        found[-1][3] += 1
        if seconds is not None:
            found[-1][4] = (found[-1][4] or 0) + seconds
    return [(reader, first, last + gap, rows, seconds) for reader, first, last, rows, seconds in found]


def intervals(spark, views, gap):
    rows = spark.createDataFrame(views, "reader_id long, viewed_at timestamp_ntz, engaged_seconds long")
    return view_intervals(rows, "reader_id", "viewed_at", gap)


def test_merged_parts_equal_a_pass_over_all_views(spark):
    rng = random.Random(4)
    for gap in (30, 7):
        views = [(rng.randrange(4), START + dt.timedelta(minutes=rng.randrange(gap * 90)), rng.choice([5, 8, None]))
                 for _ in range(300)]
        parts = [merge_intervals(intervals(spark, views[k::3], gap), "reader_id", gap_minutes=gap) for k in range(3)]
        merged = merge_intervals(parts[0].union(parts[1]).union(parts[2]), "reader_id", gap_minutes=gap)
        got = sorted(map(tuple, finish_sessions(merged, "reader_id").collect()), key=lambda row: row[:2])
        assert got == sessions(views, dt.timedelta(minutes=gap))


def test_merging_sorts_once_and_keeps_no_table_of_all_sessions(spark):
    views = intervals(spark, [(1, START, 5)], 30)
    plan = merge_intervals(views, "reader_id", gap_minutes=30)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    assert plan.count("HashAggregate(") == 2  # of each time slot, before and after the shuffle


def test_sessions_end_at_midnight_when_merged_by_day(spark):
    late = [(1, START + dt.timedelta(minutes=m), 5) for m in (100, 115, 125, 150, 180)]  # midnight is at 120
    by_day = intervals(spark, late, 30).withColumn("session_date", F.to_date("session_start"))
    merged = merge_intervals(by_day, "reader_id", "session_date", gap_minutes=30)
    assert sorted((row.session_date.day, row.pageviews) for row in merged.collect()) == [(29, 2), (30, 1), (30, 2)]
    plan = merge_intervals(by_day, "reader_id", "session_date", gap_minutes=30)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate(") == 2 and plan.count("Sort [") == 1


def test_islands_of_several_batches_merge_like_all_views(spark):
    views = [(reader, START + dt.timedelta(minutes=m), m % 3 or None) for reader in (1, 2) for m in range(0, 400, 19 + reader * 9)]
    parts = [merge_intervals(intervals(spark, views[k::4], 30), "reader_id", gap_minutes=30) for k in range(4)]
    merged = merge_islands(parts[0].union(parts[1]).union(parts[2]).union(parts[3]), "reader_id")
    got = sorted(map(tuple, finish_sessions(merged, "reader_id").collect()), key=lambda row: row[:2])
    assert got == sessions(views, dt.timedelta(minutes=30))
