"""Daily subscription balances and the calendar spine.

A subscription is in force on day d when started_at <= d and its end is
NULL or on/after d.  Rather than joining every report date to every
subscription (a keyless nested loop), each subscription adds +1 and +price
on its start day and removes them the day after its end; running sums per
(plan, billing period, status) give the balances on every report date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import day_of
from inkwell.functions.money import MONEY
from inkwell.operators.intervals import date_spine, in_force_balances
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

GROUP_KEYS = ["plan_name", "billing_period", "status"]
REVENUE_STATUSES = ["active", "trial"]

# The declared calendar spine for metric time joins.
SPINE_START = dt.date(2020, 1, 1)
SPINE_END = dt.date(2031, 1, 1)


def report_dates(subscriptions: DataFrame) -> DataFrame:
    """Every distinct non-NULL start or end date, from all rows (inverted ones included)."""
    return (subscriptions.select(F.explode(F.array("started_at", "ended_at")).alias("report_date"))
            .where(F.col("report_date").isNotNull()).distinct())


def _event(day: Column, change: int, starts: int = 0, cancellations: int = 0) -> Column:
    """What a subscription does to its group's balances on ``day``: it adds ``change`` times itself."""
    price = F.col("monthly_price_gbp")
    return F.struct(day.alias("report_date"), F.lit(change).alias("in_force"),
                    (F.coalesce(price, F.lit(0)) * change).cast(MONEY).alias("price"),
                    (price.isNotNull().cast("int") * change).alias("priced"),
                    F.lit(starts).alias("starts"), F.lit(cancellations).alias("cancellations"))


def subscription_revenue_daily(subscriptions: DataFrame) -> DataFrame:
    """Daily balances by plan, billing period and status, with the day's company total.

    Rows exist only for report dates on which the group has a subscription in
    force.  Current status applies to all history; billing period never scales
    the price; the end day is in force and counts as a cancellation.
    """
    valid = subscriptions.where(
        F.col("started_at").isNotNull()
        & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at"))))
    started, ended = F.col("started_at"), F.col("ended_at")
    changes = F.array(_event(started, 1, starts=1), _event(ended, 0, cancellations=1),
                      _event(F.date_add(ended, 1), -1))
    events = valid.select(*GROUP_KEYS, F.inline(changes)).where(F.col("report_date").isNotNull())
    balances = in_force_balances(events, GROUP_KEYS, "report_date",
                                 ["in_force", "price", "priced"], report_dates(subscriptions),
                                 "in_force", point_cols=["starts", "cancellations"])
    status = F.col("status")
    revenue = (F.when(~status.isin(REVENUE_STATUSES) | status.isNull(), F.lit(0))
               .when(F.col("priced") > 0, F.col("price")))
    daily = balances.select(
        "report_date", *GROUP_KEYS,
        F.col("starts").cast("bigint").alias("subscription_starts"),
        F.col("cancellations").cast("bigint").alias("subscription_cancellations"),
        F.when(status == "active", F.col("in_force")).otherwise(0).cast("bigint")
         .alias("active_subscriptions"),
        F.when(status == "trial", F.col("in_force")).otherwise(0).cast("bigint")
         .alias("trial_subscriptions"),
        revenue.cast("decimal(28,2)").alias("monthly_recurring_revenue_gbp"))
    return daily.withColumn(
        "total_monthly_recurring_revenue_gbp",
        F.sum("monthly_recurring_revenue_gbp").over(Window.partitionBy("report_date"))
         .cast("decimal(28,2)"))


def time_spine(spark: SparkSession, start: dt.date = SPINE_START,
               end: dt.date = SPINE_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    return date_spine(spark, start, end, "date_day")


def rpt_subscription_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily subscription balances and recurring revenue by plan, period and status."""
    return store_as(subscription_revenue_daily(Staged.load(spark, root).subscriptions),
                    "rpt_subscription_revenue_daily")


def subscriptions_at_views(pageviews: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The subscription that counts for each reader and day with views: ``reader_id, day, subscription_id, plan_name``.

    Of several in force on that day, it is the one that started last, then the
    one with the greatest id.  Readers meet their subscriptions once for each
    day they read, however many pages they viewed.
    """
    days = (pageviews.select("reader_id", day_of("viewed_at").alias("day"))
            .where("reader_id is not null and day is not null").distinct())
    in_force = ((F.col("started_at") <= F.col("day"))
                & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("day"))))
    last = F.max(F.struct("started_at", "subscription_id", "plan_name")).alias("last")
    return (days.join(subscriptions.select("reader_id", "started_at", "ended_at", "subscription_id", "plan_name"), "reader_id")
            .where(in_force).groupBy("reader_id", "day").agg(last)
            .select("reader_id", "day", "last.subscription_id", "last.plan_name"))


def reading_by_plan(pageviews: DataFrame, subscriptions: DataFrame, articles: DataFrame) -> DataFrame:
    """Views, exact readers and attention by section and by the reader's plan on the day of the view."""
    views = (pageviews.groupBy("article_id", "reader_id", day_of("viewed_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("views"), F.sum("engaged_seconds").alias("seconds")))
    return (views.join(subscriptions_at_views(pageviews, subscriptions), ["reader_id", "day"], "left")
            .join(articles.select("article_id", "section"), "article_id", "left")
            .groupBy("section", F.col("subscription_id").isNotNull().alias("subscribed"), "plan_name")
            .agg(F.sum("views").alias("pageviews"), F.count_distinct("reader_id").alias("unique_readers"),
                 F.sum("seconds").alias("engaged_seconds")))


def reading_by_plan_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Which sections the subscribers of each plan read, by the plan in force at each page view."""
    staged = Staged.load(spark, root)
    return reading_by_plan(staged.pageviews, staged.subscriptions, staged.articles)
