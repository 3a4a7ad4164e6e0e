"""Forecast of ad impressions by section for the coming week, for sales to book against."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.plans.clock import REPORT_DAY, day_literal
from inkwell.sources import read_raw

WEEKS = 4


def inventory_forecast(pageviews: DataFrame, articles: DataFrame, first_day: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Impressions of each section on the seven days from ``first_day``, judged by the same weekday in past weeks.

    ``expected_impressions`` is the mean over ``weeks`` weeks and ``safe_impressions``
    the least of them, which every one of these weeks delivered.  A day without views
    counts as 0.  The last two columns show how the method did a week ago: what
    it would have expected of that day, and what came.  As in the campaign
    report, a repeated view row adds its impressions again.
    """
    day = F.col("viewed_at").cast("date")
    ahead = F.datediff(day_literal(first_day), "day")  # 1 to 7 in the week before
    by_article = (pageviews.where((day < day_literal(first_day)) & (day >= day_literal(first_day - dt.timedelta(7 * (weeks + 1)))))
                  .groupBy("article_id", day.alias("day")).agg(F.sum("ad_impressions").alias("impressions")))
    past = (by_article.join(articles.select("article_id", "section"), "article_id")
            .groupBy("section", "day").agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"))
            .select("section", "impressions", F.ceil(ahead / 7).alias("week"), F.pmod(-ahead, F.lit(7)).alias("weekday")))

    def mean(first_week: int) -> Column:
        chosen = F.col("week").between(first_week, first_week + weeks - 1)
        return F.coalesce(F.sum(F.when(chosen, F.col("impressions"))), F.lit(0)) / weeks

    recent = F.when(F.col("week") <= weeks, F.col("impressions"))
    days = articles.select("section").distinct().select(
        F.col("section").alias("of_section"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("of_weekday"))
    return (days.join(past, F.col("section").eqNullSafe(F.col("of_section")) & (F.col("weekday") == F.col("of_weekday")), "left")
            .groupBy(F.col("of_section").alias("section"), F.date_add(day_literal(first_day), F.col("of_weekday")).alias("day"))
            .agg(mean(1).alias("expected_impressions"),
                 F.when(F.count(recent) == weeks, F.min(recent)).otherwise(0).alias("safe_impressions"),
                 mean(2).alias("expected_last_week"),
                 F.coalesce(F.sum(F.when(F.col("week") == 1, F.col("impressions"))), F.lit(0)).alias("came_last_week")))


def ad_inventory_forecast(spark: SparkSession, root: str, first_day: dt.date = REPORT_DAY) -> DataFrame:
    """The forecast for the week from ``first_day``, one row per section and day."""
    return inventory_forecast(read_raw(spark, root, "raw_pageviews"), read_raw(spark, root, "raw_articles"), first_day)
