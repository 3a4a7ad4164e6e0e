"""Ad campaign delivery: per-campaign report, daily pacing and overlap.

A campaign books impressions on one article for an inclusive flight of
dates.  Delivery counts the page views of that article viewed on a flight
day.  The literal plan joins every view of an article to every campaign on
it, which for the hot live-blog article multiplies its views by its
bookings.  Here views are first reduced to one row per (article, day), and
flights are exploded to one row per (campaign, day); the two meet in an
equi-join on (article_id, day), whose size is bounded by flight days.

Distinct page-view ids need care: an id re-sent on two days of one article
must count once per campaign.  Ids seen on a single day (the normal case)
are counted per day and summed; ids seen on several days are matched to
flights individually and counted distinct, so the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.functions import cpm, day_of, safe_divide
from inkwell.operators.intervals import flight_days
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

CAMPAIGN_COLUMNS = ["campaign_key", "campaign_id", "campaign_name", "advertiser_category",
                    "article_id", "article_key", "section", "primary_channel",
                    "flight_start_date", "flight_end_date"]


def known_campaigns(campaigns: DataFrame, articles: DataFrame) -> DataFrame:
    """Campaigns whose article exists, with the article's key, section and channel."""
    return campaigns.join(
        articles.select("article_id", "article_key", "section", "primary_channel"),
        "article_id", "inner")


def dated_views(pageviews: DataFrame) -> DataFrame:
    """Views that can fall in a flight: known article id and view time, with the view day."""
    return (pageviews.where(F.col("article_id").isNotNull() & F.col("viewed_at").isNotNull())
            .select("article_id", "pageview_id", day_of("viewed_at").alias("day"),
                    "ad_impressions"))


def campaign_days(campaigns: DataFrame, viewed_days: DataFrame | None = None) -> DataFrame:
    """One row per campaign and flight day; NULL or inverted flights give none.

    Given per-(article, day) view aggregates, flights are clipped to their
    first and last day, outside which no view can be delivered.  The bounds
    are scalar subqueries over that small aggregate, not over the raw views.
    """
    lowest = highest = None
    if viewed_days is not None:
        lowest = viewed_days.agg(F.min("day")).scalar()
        highest = viewed_days.agg(F.max("day")).scalar()
    return flight_days(campaigns.select("campaign_id", "article_id", "flight_start_date",
                                        "flight_end_date"),
                       "flight_start_date", "flight_end_date", "day", lowest, highest)


def campaign_delivery(campaigns: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per campaign: distinct in-flight page-view ids and summed in-flight impressions."""
    return campaign_delivery_from_days(campaigns, dated_views(pageviews))


def campaign_delivery_from_days(campaigns: DataFrame, views: DataFrame) -> DataFrame:
    """Campaign delivery from (article_id, pageview_id, day, ad_impressions) rows.

    Rows may be single views or per-(article, id, day) totals; sums and
    distinct ids come out the same.
    """
    day_impressions = views.groupBy("article_id", "day").agg(
        F.sum("ad_impressions").alias("impressions"))
    days = campaign_days(campaigns, day_impressions)
    id_days = (views.where(F.col("pageview_id").isNotNull())
               .groupBy("article_id", "pageview_id")
               .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    one_day_ids = (id_days.where(F.col("first_day") == F.col("last_day"))
                   .groupBy("article_id", F.col("first_day").alias("day"))
                   .agg(F.count(F.lit(1)).alias("one_day_ids")))
    per_day = day_impressions.join(one_day_ids, ["article_id", "day"], "left")
    summed = (days.join(per_day, ["article_id", "day"], "inner")
              .groupBy("campaign_id")
              .agg(F.sum("impressions").alias("impressions"),
                   F.sum("one_day_ids").alias("one_day_ids")))
    multi_day_ids = id_days.where(F.col("first_day") < F.col("last_day")).select(
        "article_id", "pageview_id")
    multi_day_views = (views.join(multi_day_ids, ["article_id", "pageview_id"], "left_semi")
                       .select("article_id", "pageview_id", "day").distinct())
    multi_counted = (days.join(multi_day_views, ["article_id", "day"], "inner")
                     .groupBy("campaign_id")
                     .agg(F.count_distinct("pageview_id").alias("multi_day_ids")))
    return summed.join(multi_counted, "campaign_id", "full").select(
        "campaign_id",
        (F.coalesce("one_day_ids", F.lit(0)) + F.coalesce("multi_day_ids", F.lit(0)))
        .cast("bigint").alias("campaign_pageviews"),
        F.col("impressions").alias("delivered_impressions"))


def ad_campaign_performance(campaigns: DataFrame, articles: DataFrame,
                            pageviews: DataFrame) -> DataFrame:
    """Per-campaign delivery report against booked spend and impressions.

    Overlapping campaigns on one article each receive all of its in-flight
    impressions; a repeated view row adds its impressions again but its id
    counts once.
    """
    known = known_campaigns(campaigns, articles)
    # Most articles carry no campaign, so their views are dropped before any are shuffled.
    booked = pageviews.join(campaigns.select("article_id"), "article_id", "left_semi")
    delivery = campaign_delivery(known, booked)
    joined = known.join(delivery, "campaign_id", "left")
    delivered = F.coalesce("delivered_impressions", F.lit(0)).cast("bigint")
    return joined.select(
        *CAMPAIGN_COLUMNS,
        F.col("spend_gbp").alias("booked_spend_gbp"),
        "booked_impressions",
        F.coalesce("campaign_pageviews", F.lit(0)).cast("bigint").alias("campaign_pageviews"),
        delivered.alias("delivered_impressions"),
        safe_divide(delivered, "booked_impressions").alias("delivery_rate"),
        cpm("spend_gbp", "booked_impressions").alias("booked_cpm_gbp"),
        cpm("spend_gbp", delivered).alias("delivered_cpm_gbp"))


def daily_delivery(campaigns: DataFrame, articles: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per campaign and flight day with views: distinct ids, impressions and running impressions."""
    views = dated_views(pageviews)
    per_day = views.groupBy("article_id", "day").agg(
        F.count_distinct("pageview_id").alias("campaign_pageviews"),
        F.sum("ad_impressions").alias("delivered_impressions"))
    days = campaign_days(known_campaigns(campaigns, articles), per_day)
    hit = days.join(per_day, ["article_id", "day"], "inner")
    so_far = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hit.select(
        "campaign_id", F.col("day").alias("view_date"),
        F.col("campaign_pageviews").cast("bigint").alias("campaign_pageviews"),
        F.col("delivered_impressions").cast("bigint").alias("delivered_impressions"),
        F.coalesce(F.sum("delivered_impressions").over(so_far), F.lit(0)).cast("bigint")
         .alias("cumulative_impressions"))


def flight_overlap(campaigns: DataFrame, articles: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Article-days covered by two or more flights, with the impressions counted more than once."""
    days = campaign_days(known_campaigns(campaigns, articles))
    overlapping = (days.groupBy("article_id", F.col("day").alias("flight_day"))
                   .agg(F.count(F.lit(1)).alias("campaigns_in_flight"))
                   .where(F.col("campaigns_in_flight") >= 2))
    per_day = dated_views(pageviews).groupBy("article_id", F.col("day").alias("flight_day")).agg(
        F.count(F.lit(1)).alias("pageviews"), F.sum("ad_impressions").alias("impressions"))
    joined = overlapping.join(per_day, ["article_id", "flight_day"], "left")
    delivered = F.coalesce("impressions", F.lit(0)).cast("bigint")
    return joined.select(
        "article_id", "flight_day", F.col("campaigns_in_flight").cast("bigint"),
        F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
        delivered.alias("delivered_impressions"),
        (delivered * F.col("campaigns_in_flight")).cast("bigint").alias("attributed_impressions"))


def ad_campaign_performance_of(staged: Staged) -> DataFrame:
    return ad_campaign_performance(staged.campaigns, staged.articles, staged.pageviews)


def rpt_ad_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-campaign delivery report: booked against in-flight delivered impressions."""
    return store_as(ad_campaign_performance_of(Staged.load(spark, root)),
                    "rpt_ad_campaign_performance")


def campaign_daily_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery pacing per campaign over its flight days with views."""
    staged = Staged.load(spark, root)
    return daily_delivery(staged.campaigns, staged.articles, staged.pageviews)


def campaign_overlap_by_article_day(spark: SparkSession, root: str) -> DataFrame:
    """Article-days with overlapping flights and the impressions they double count."""
    staged = Staged.load(spark, root)
    return flight_overlap(staged.campaigns, staged.articles, staged.pageviews)
