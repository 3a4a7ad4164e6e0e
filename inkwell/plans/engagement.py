"""Article engagement: the per-article rollup and the article fact table.

Page views are aggregated to one row per article before anything is joined
to them, so the join sees one row per article whatever the traffic, and the
one very hot article costs a map-side partial aggregate, not a skewed join.
Distinct readers and sessions are counted exactly, each from a shuffle keyed on
(article, reader) or (article, session), which spreads a hot article over
many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import cpm, day_of, safe_divide
from inkwell.operators.distinct import totals_with_distinct
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

ENGAGEMENT_COLUMNS = [
    "article_id", "pageviews", "unique_readers", "sessions", "engaged_seconds",
    "delivered_ad_impressions", "first_viewed_date", "last_viewed_date", "campaign_count",
    "booked_ad_revenue_gbp", "booked_impressions", "avg_engaged_seconds", "booked_cpm_gbp",
]

ARTICLE_COLUMNS = [
    "article_key", "article_id", "headline", "section", "author", "published_at",
    "primary_channel", "word_count", "is_premium",
]

# Fact measures that read 0 for an article without page views.
ZERO_FILLED = [
    "pageviews", "unique_readers", "sessions", "engaged_seconds", "delivered_ad_impressions",
    "campaign_count", "booked_ad_revenue_gbp", "booked_impressions",
]

FACT_COLUMNS = ARTICLE_COLUMNS + ENGAGEMENT_COLUMNS[1:] + ["updated_at"]


def pageview_rollup(pageviews: DataFrame) -> DataFrame:
    """One row per article_id of the page views (NULL included), every row counted."""
    day = day_of("viewed_at")
    return totals_with_distinct(pageviews, ["article_id"], {
        "pageviews": F.count(F.lit(1)), "engaged_seconds": F.sum("engaged_seconds"),
        "delivered_ad_impressions": F.sum("ad_impressions"), "first_viewed_date": F.min(day), "last_viewed_date": F.max(day)},
        {"unique_readers": "reader_id", "sessions": "session_id"})


def campaign_rollup(campaigns: DataFrame) -> DataFrame:
    """Booked totals per article; flight dates play no part."""
    return (campaigns.where(F.col("article_id").isNotNull())
            .groupBy("article_id").agg(
                F.count(F.lit(1)).alias("campaign_rows"),
                F.sum("spend_gbp").alias("booked_spend"),
                F.sum("booked_impressions").alias("booked_imps")))


def article_engagement(pageviews: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per-article engagement rollup with booked campaign totals attached.

    Counts and money of campaigns are zero-filled; the booked CPM divides the
    unfilled totals, so it is NULL for an article without campaigns.
    """
    views = pageview_rollup(pageviews)
    booked = campaign_rollup(campaigns)
    joined = views.join(booked, "article_id", "left")
    return joined.select(
        "article_id", "pageviews", "unique_readers", "sessions", "engaged_seconds",
        "delivered_ad_impressions", "first_viewed_date", "last_viewed_date",
        F.coalesce("campaign_rows", F.lit(0)).cast("bigint").alias("campaign_count"),
        F.coalesce("booked_spend", F.lit(0)).cast("decimal(28,2)").alias("booked_ad_revenue_gbp"),
        F.coalesce("booked_imps", F.lit(0)).cast("bigint").alias("booked_impressions"),
        safe_divide("engaged_seconds", "pageviews").alias("avg_engaged_seconds"),
        cpm("booked_spend", "booked_imps").alias("booked_cpm_gbp"),
    )


def build_time(now: dt.datetime | str | None) -> Column:
    """The build clock as a session timestamp; the current time unless given."""
    if now is None:
        return F.current_timestamp()
    text = now if isinstance(now, str) else now.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text))


def article_performance(articles: DataFrame, engagement: DataFrame,
                        now: dt.datetime | str | None = None) -> DataFrame:
    """Article fact: every article with its engagement, zero-filled where it has no views.

    An article with campaigns but no views shows 0 campaigns and 0 revenue,
    because campaign totals reach the fact only through the view rollup.
    """
    joined = articles.select(*ARTICLE_COLUMNS).join(
        engagement.select(*ENGAGEMENT_COLUMNS), "article_id", "left")
    cols = []
    for name in FACT_COLUMNS[:-1]:
        if name in ZERO_FILLED:
            cols.append(F.coalesce(F.col(name), F.lit(0).cast(joined.schema[name].dataType)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols, build_time(now).alias("updated_at"))


def int_article_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per-article engagement rollup of all page views with booked campaign totals."""
    staged = Staged.load(spark, root)
    return article_engagement(staged.pageviews, staged.campaigns)


def fct_article_performance(spark: SparkSession, root: str) -> DataFrame:
    """Article fact, full build: attributes, engagement and booked ad totals per article."""
    staged = Staged.load(spark, root)
    fact = article_performance(staged.articles,
                               article_engagement(staged.pageviews, staged.campaigns))
    return store_as(fact, "fct_article_performance")
