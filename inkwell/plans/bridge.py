"""What changed recurring revenue from one month's end to the next.

Every subscription is reduced to the month ends at which it is in force, and
these to one row per reader and month end.  Comparing a reader's neighbouring
rows tells new, returning, growing, shrinking and lost revenue apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from inkwell.plans.tables import Staged

AMOUNT = "decimal(28,2)"
PARTS = ["opening_gbp", "new_gbp", "returning_gbp", "expansion_gbp", "contraction_gbp", "churned_gbp", "closing_gbp"]
LAST_MONTH = dt.date(2025, 5, 1)


def month_number(day: Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def _part(month: Column, **amounts: Column) -> Column:
    return F.struct(month.alias("month"), *(amounts.get(name, F.lit(0)).cast(AMOUNT).alias(name) for name in PARTS))


def revenue_bridge(subscriptions: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """One row per month, from the first start to ``last_month``: opening revenue, each kind of change, closing revenue.

    Subscriptions without a reader are a reader each.  A missing price counts
    as 0.  Lost and shrinking revenue is negative, so the changes add up.
    """
    last = month_number(F.lit(last_month))
    ended = F.col("ended_at")
    # The month of the end day has its last day in force only if that is the end day itself.
    until = F.when(ended.isNull(), last).otherwise(
        F.least(last, month_number(ended) - (ended != F.last_day(ended)).cast("int")))
    covered = F.when(month_number(F.col("started_at")) <= until, F.sequence(month_number(F.col("started_at")), until))
    owner = ["reader_id", "own_id"]
    readers = (subscriptions.where(ended.isNull() | (ended >= F.col("started_at")))
               .select("reader_id", F.when(F.col("reader_id").isNull(), F.col("subscription_id")).alias("own_id"),
                       F.coalesce("monthly_price_gbp", F.lit(0)).alias("price"), F.explode(covered).alias("month"))
               .groupBy(*owner, "month").agg(F.sum("price").alias("revenue")))
    order = Window.partitionBy(*owner).orderBy("month")
    month, revenue, change = F.col("month"), F.col("revenue"), F.col("revenue") - F.col("revenue_before")
    goes_on, came_back = F.col("month_before") == month - 1, F.col("month_before") < month - 1
    now = _part(month, closing_gbp=revenue,
                new_gbp=F.when(F.col("month_before").isNull(), revenue).otherwise(0),
                returning_gbp=F.when(came_back, revenue).otherwise(0),
                expansion_gbp=F.when(goes_on & (change > 0), change).otherwise(0),
                contraction_gbp=F.when(goes_on & (change < 0), change).otherwise(0))
    stays = F.coalesce(F.col("month_after") == month + 1, F.lit(False))
    later = _part(month + 1, opening_gbp=revenue, churned_gbp=F.when(stays, 0).otherwise(-revenue))
    parts = readers.select("*", F.lag("month").over(order).alias("month_before"), F.lag("revenue").over(order).alias(
        "revenue_before"), F.lead("month").over(order).alias("month_after")).select(F.inline(F.array(now, later)))
    first = subscriptions.agg(month_number(F.min("started_at")).alias("first"))
    every = (first.where(F.col("first") <= last).select(F.explode(F.sequence("first", last)).alias("month"))
             .select("month", *(F.lit(0).cast(AMOUNT).alias(name) for name in PARTS)))
    return (parts.where(month <= last).union(every).groupBy("month").agg(*(F.sum(name).cast(AMOUNT).alias(name) for name in PARTS))
            .select(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("report_month"),
                    *PARTS))


def subscription_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in recurring revenue by new, returning, growing, shrinking and lost readers."""
    return revenue_bridge(Staged.load(spark, root).subscriptions)
