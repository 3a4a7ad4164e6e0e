"""Datasets behind the dashboards and the growth scorecard.

Each dataset aggregates one or more marts at the dashboard's grain and,
where two marts meet, sets them side by side with a NULL-safe outer
alignment (one shuffle of small aggregates, NULL keys matching).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import cpm, safe_divide
from inkwell.operators.align import align_null_safe
from inkwell.plans.campaigns import ad_campaign_performance_of
from inkwell.plans.content import daily_content_of
from inkwell.plans.metrics import time_bucket
from inkwell.plans.readers import acquisition_funnel, dim_readers_of
from inkwell.plans.reports import fact_of
from inkwell.plans.subscriptions import subscription_revenue_daily
from inkwell.plans.tables import Staged


def article_dashboard_of(content: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily engagement, newsletter and paywall rates and articles published."""
    keys = ["report_date", "section", "primary_channel"]
    engagement = content.groupBy(*keys).agg(
        F.sum("pageviews").cast("bigint").alias("pageviews"),
        safe_divide(F.sum("engaged_seconds"), F.sum("pageviews")).alias("avg_engaged_seconds"),
        safe_divide(F.sum("newsletter_opens"), F.sum("delivered_newsletter_sends"))
        .alias("newsletter_open_rate"),
        safe_divide(F.sum("newsletter_clicks"), F.sum("delivered_newsletter_sends"))
        .alias("newsletter_click_rate"),
        safe_divide(F.sum("paywall_conversions"), F.sum("paywall_views"))
        .alias("paywall_conversion_rate"))
    published = fact.groupBy(F.col("published_at").cast("date").alias("report_date"),
                             "section", "primary_channel").agg(
        F.count(F.lit(1)).alias("articles_published"))
    return align_null_safe([engagement, published], keys)


def acquisition_dashboard_of(funnel: DataFrame, readers: DataFrame) -> DataFrame:
    """Cohort size, subscriber and paywall conversion, and lifetime engagement."""
    keys = ["signup_cohort_date", "acquisition_channel"]
    cohorts = funnel.groupBy(*keys).agg(
        F.sum("registered_readers").cast("bigint").alias("registered_readers"),
        safe_divide(F.sum("subscriber_readers"), F.sum("registered_readers"))
        .alias("subscriber_conversion_rate"),
        safe_divide(F.sum("paywall_conversions"), F.sum("paywall_views"))
        .alias("paywall_conversion_rate"))
    engagement = readers.groupBy(F.col("signup_date").alias("signup_cohort_date"),
                                 "acquisition_channel").agg(
        safe_divide(F.sum("lifetime_engaged_seconds"), F.sum("lifetime_pageviews"))
        .alias("avg_lifetime_engaged_seconds"))
    return align_null_safe([cohorts, engagement], keys)


def ad_revenue_dashboard_of(campaigns: DataFrame) -> DataFrame:
    """Spend, impressions, delivery rate and CPMs by advertiser category and section."""
    return campaigns.groupBy("advertiser_category", "section").agg(
        F.count_distinct("campaign_id").cast("bigint").alias("campaigns"),
        F.sum("booked_spend_gbp").cast("decimal(28,2)").alias("booked_spend_gbp"),
        F.sum("booked_impressions").cast("bigint").alias("booked_impressions"),
        F.sum("delivered_impressions").cast("bigint").alias("delivered_impressions"),
        safe_divide(F.sum("delivered_impressions"), F.sum("booked_impressions"))
        .alias("delivery_rate"),
        cpm(F.sum("booked_spend_gbp"), F.sum("booked_impressions")).alias("booked_cpm_gbp"),
        cpm(F.sum("booked_spend_gbp"), F.sum("delivered_impressions")).alias("delivered_cpm_gbp"))


def subscription_dashboard_of(daily: DataFrame) -> DataFrame:
    """Daily starts, cancellations, balances and revenue by plan, with the company total."""
    return daily.groupBy("report_date", "plan_name").agg(
        F.sum("subscription_starts").cast("bigint").alias("subscription_starts"),
        F.sum("subscription_cancellations").cast("bigint").alias("subscription_cancellations"),
        F.sum("active_subscriptions").cast("bigint").alias("active_subscriptions"),
        F.sum("trial_subscriptions").cast("bigint").alias("trial_subscriptions"),
        F.sum("monthly_recurring_revenue_gbp").cast("decimal(28,2)")
        .alias("monthly_recurring_revenue_gbp"),
        F.max("total_monthly_recurring_revenue_gbp").cast("decimal(28,2)")
        .alias("total_monthly_recurring_revenue_gbp"))


def growth_scorecard_of(content: DataFrame, funnel: DataFrame, campaigns: DataFrame,
                        daily: DataFrame, grain: str = "month") -> DataFrame:
    """Headline figures of the four reports per period, side by side."""
    period = "month" if grain == "month" else grain
    parts = [
        content.groupBy(time_bucket("report_date", grain).alias(period)).agg(
            F.sum("pageviews").cast("bigint").alias("content_pageviews"),
            F.sum("paywall_conversions").cast("bigint").alias("paywall_conversions")),
        funnel.groupBy(time_bucket("signup_cohort_date", grain).alias(period)).agg(
            F.sum("registered_readers").cast("bigint").alias("registered_readers")),
        campaigns.groupBy(time_bucket("flight_start_date", grain).alias(period)).agg(
            F.sum("booked_spend_gbp").cast("decimal(28,2)").alias("booked_spend_gbp"),
            F.sum("delivered_impressions").cast("bigint").alias("delivered_impressions")),
        daily.groupBy(time_bucket("report_date", grain).alias(period)).agg(
            F.max("total_monthly_recurring_revenue_gbp").cast("decimal(28,2)")
            .alias("peak_total_mrr_gbp")),
    ]
    return align_null_safe(parts, [period])


def article_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Article dashboard data by day, section and channel."""
    staged = Staged.load(spark, root)
    return article_dashboard_of(daily_content_of(staged), fact_of(staged))


def acquisition_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition dashboard data by signup date and channel."""
    staged = Staged.load(spark, root)
    readers = dim_readers_of(staged)
    return acquisition_dashboard_of(acquisition_funnel(readers, staged.paywall), readers)


def ad_revenue_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Ad revenue dashboard data by advertiser category and section."""
    return ad_revenue_dashboard_of(ad_campaign_performance_of(Staged.load(spark, root)))


def subscription_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Subscription dashboard data by day and plan."""
    return subscription_dashboard_of(
        subscription_revenue_daily(Staged.load(spark, root).subscriptions))


def growth_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Monthly growth scorecard across content, acquisition, advertising and subscriptions."""
    staged = Staged.load(spark, root)
    readers = dim_readers_of(staged)
    return growth_scorecard_of(daily_content_of(staged),
                               acquisition_funnel(readers, staged.paywall),
                               ad_campaign_performance_of(staged),
                               subscription_revenue_daily(staged.subscriptions))
