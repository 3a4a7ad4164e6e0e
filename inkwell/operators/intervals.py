"""Interval operators: calendar spines, flight days and in-force balances.

Both interval joins of the models are rewritten into equi-joins or running
sums so that no plan needs a nested-loop join:

* A flight (inclusive date range on one article) is exploded into its days
  and equi-joined on (article, day) to per-day aggregates.  Work is bounded
  by the number of flight days, not by the number of page views, and the hot
  article is spread over one join key per day.
* "Rows in force on date d" (start <= d <= end, open end allowed) becomes a
  running sum of +1/-1 events per group, evaluated only where the balance is
  positive.  The window runs over per-(group, date) event totals, so a group
  holding a third of all rows still gives one small row per event date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _date(d: dt.date | str) -> Column:
    return F.to_date(F.lit(d if isinstance(d, str) else d.isoformat()))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               column: str = "date_day", end_inclusive: bool = False) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` (end excluded unless inclusive).

    Generated by exploding a single sequence; the row count is the number of
    days, independent of any data.
    """
    last = _date(end) if end_inclusive else F.date_sub(_date(end), 1)
    return (spark.range(1)
            .select(F.explode(F.sequence(_date(start), last, F.expr("INTERVAL 1 DAY")))
                    .alias(column)))


def flight_days(intervals: DataFrame, start: str, end: str, day: str = "day",
                lowest: Column | None = None, highest: Column | None = None) -> DataFrame:
    """Explode each row's inclusive [start, end] date range into one row per day.

    Rows with a NULL bound or an end before the start produce no days.  With
    ``lowest`` / ``highest`` (e.g. scalar subqueries over the days that can
    match) each range is first clipped to them, so a dirty flight reaching
    far into the future costs no more than the span of real data.
    """
    lo = F.col(start) if lowest is None else F.greatest(F.col(start), lowest)
    hi = F.col(end) if highest is None else F.least(F.col(end), highest)
    valid = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull()
                            & (F.col(start) <= F.col(end)) & (lo <= hi))
    return valid.withColumn(day, F.explode(F.sequence(lo, hi)))


def in_force_balances(events: DataFrame, group_cols: list[str], date_col: str,
                      running_cols: list[str], at_dates: DataFrame, positive_col: str,
                      point_cols: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Running totals of per-date deltas per group, read at the dates of ``at_dates``.

    ``events`` holds (group, date, deltas...) rows; several rows per
    (group, date) are summed first.  The result has one row per group and
    date of ``at_dates`` (a one-column frame named ``date_col``) at which the
    running value of ``positive_col`` is above zero.  ``running_cols`` carry
    their running totals; ``point_cols`` carry the total of that exact date
    only (0 on other dates).  Group columns may be NULL: NULL is a group.

    Plan: events are summed per (group, date), running sums are taken with a
    window per group ordered by date, and each constant stretch between two
    event dates takes those report dates that it covers from one sorted array
    of them (a scalar subquery, bounded by the distinct dates).  Nothing is
    expanded to calendar days, so an end in the year 9999 costs one date.
    """
    point_cols = list(point_cols)
    per_date = events.groupBy(*group_cols, date_col).agg(
        *[F.sum(c).alias(c) for c in running_cols + point_cols])
    order = Window.partitionBy(*group_cols).orderBy(date_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = per_date.select(
        *group_cols,
        F.col(date_col).alias("_from"),
        F.lead(date_col).over(order).alias("_until"),
        *[F.sum(c).over(running).alias(c) for c in running_cols],
        *point_cols,
    ).where(F.col(positive_col) > 0)
    dates = at_dates.agg(F.array_sort(F.collect_set(date_col))).scalar()
    covered = F.filter("_dates", lambda day: (day >= F.col("_from"))
                       & (F.col("_until").isNull() | (day < F.col("_until"))))
    return stretches.withColumn("_dates", dates).select("*", F.explode(covered).alias(date_col)).select(
        *group_cols, date_col, *running_cols,
        *[F.when(F.col(date_col) == F.col("_from"), F.col(c)).otherwise(F.lit(0)).alias(c)
          for c in point_cols])
