"""Active readers by section over any period, from stored daily state.

The state holds each reader once for every section and day.  New page views
only touch the days on which they happened, late ones included, and repeated
views change nothing.  Any period's readers are then counted from the state
alone.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from inkwell.functions import day_of
from inkwell.operators.intervals import in_force_balances
from inkwell.plans.tables import Staged
from inkwell.sources.buckets import BucketedTable
from inkwell.sources.store import job_folder

PERIODS = (1, 7, 28)


def active_days(pageviews: DataFrame, articles: DataFrame) -> DataFrame:
    """``section, activity_date, reader_id``, each once, of the views of known articles."""
    views = (pageviews.where(F.col("reader_id").isNotNull() & F.col("article_id").isNotNull())
             .select("article_id", day_of("viewed_at").alias("activity_date"), "reader_id")
             .where("activity_date is not null").distinct())
    return (views.join(articles.select("article_id", "section"), "article_id")
            .select("section", "activity_date", "reader_id").distinct())


def add_active_days(state: BucketedTable, found: DataFrame) -> None:
    """Add ``active_days`` rows to the stored state, whose key is ``activity_date``; known ones change nothing."""
    if not state.exists():
        state.write(found)
        return
    touched = state.touched(found)
    state.replace(touched, state.read(touched).union(found).distinct())


def readers_between(state: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct readers of each section from ``first`` to ``last``, both included."""
    return (state.where(F.col("activity_date").between(F.lit(first), F.lit(last)))
            .groupBy("section").agg(F.count_distinct("reader_id").alias("readers")))


def rolling_readers(state: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Distinct readers of each section in the ``periods`` (days) that end with each day.

    An active day counts for a period until the reader's next active day takes
    over or the period has passed.  So each adds one reader on its own day and
    takes one away later, and running sums of these give exact distinct
    counts: no day's readers are repeated for the days that follow.  Days come
    up to the newest one, as long as a section has readers in the longest period.
    """
    following = F.lead("activity_date").over(Window.partitionBy("section", "reader_id").orderBy("activity_date"))
    names = [f"readers_{days}d" for days in periods]
    changes = [F.struct(F.col("activity_date").alias("day"), *(F.lit(1).alias(name) for name in names))]
    for k, days in enumerate(periods):
        until = F.least(F.date_add("activity_date", days), F.coalesce("following", F.date_add("activity_date", days)))
        changes.append(F.struct(until.alias("day"), *(F.lit(-1 if name == names[k] else 0).alias(name) for name in names)))
    events = (state.withColumn("following", following).select("section", F.inline(F.array(*changes)))
              .withColumnRenamed("day", "activity_date"))
    span = state.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    every_day = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    return in_force_balances(events, ["section"], "activity_date", names, every_day, names[periods.index(max(periods))])


def active_readers_by_section(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and four-weekly active readers of each section, for every day."""
    staged = Staged.load(spark, root)
    state = BucketedTable(spark, os.path.join(job_folder(spark, "active_readers_by_section"), "active_days"), "activity_date")
    add_active_days(state, active_days(staged.pageviews, staged.articles))
    return rolling_readers(state.read())
