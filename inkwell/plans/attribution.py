"""Credit for paywall conversions, shared among the articles a reader viewed before converting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.plans.readers import CONVERTED_STATUSES
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

LOOKBACK_DAYS = 7


def conversion_shares(paywall: DataFrame, pageviews: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per conversion and article viewed in the ``days`` before it, with its equal share.

    A conversion without such an article is one row with a NULL article and a share of 1.

    Views are reduced to the first and last per reader, article and day before
    they meet the conversions on (reader, day).  That keeps the time limits
    exact: only the first day of the span can hold views before it, and only the
    last day views after it.
    """
    viewed = (pageviews.where("reader_id IS NOT NULL AND article_id IS NOT NULL AND viewed_at IS NOT NULL")
              .groupBy("reader_id", F.to_date("viewed_at").alias("day"), "article_id")
              .agg(F.min("viewed_at").alias("first_view"), F.max("viewed_at").alias("last_view")))
    since = F.col("event_at") - F.make_dt_interval(F.lit(days))
    conversions = (paywall.where(F.col("conversion_status").isin(CONVERTED_STATUSES))
                   .select("paywall_event_id", "reader_id", "event_at", since.alias("since"),
                           F.coalesce(F.col("revenue_gbp").cast("double"), F.lit(0.0)).alias("revenue_gbp"),
                           F.explode_outer(F.sequence(F.to_date(since), F.to_date("event_at"))).alias("day")))
    matched = conversions.alias("c").join(
        viewed.alias("v"),
        (F.col("c.reader_id") == F.col("v.reader_id")) & (F.col("c.day") == F.col("v.day"))
        & (F.col("first_view") <= F.col("event_at")) & (F.col("last_view") >= F.col("since")), "left")
    articles = matched.groupBy("paywall_event_id", "article_id").agg(F.max("revenue_gbp").alias("revenue_gbp"))
    found = F.count("article_id").over(Window.partitionBy("paywall_event_id"))
    return (articles.withColumn("articles", found)
            .where("article_id IS NOT NULL OR articles = 0")
            .select("paywall_event_id", "article_id", "revenue_gbp",
                    (F.lit(1.0) / F.greatest("articles", F.lit(1))).alias("share")))


def article_credit(shares: DataFrame) -> DataFrame:
    """Conversions each article had a part in, and its part of their number and revenue."""
    return shares.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("assisted_conversions"),
        F.sum("share").alias("credited_conversions"),
        F.sum(F.col("revenue_gbp") * F.col("share")).alias("credited_revenue_gbp"))


def article_conversion_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Paywall conversions and revenue credited to the articles viewed in the week before."""
    staged = Staged.load(spark, root)
    return store_as(article_credit(conversion_shares(staged.paywall, staged.pageviews)),
                    "article_conversion_attribution")
