"""Standard metric slices over the marts.

Each report is one ``metrics_by`` call over a mart (or two marts joined
through a shared entity), so it costs a single aggregation over an already
aggregated table.  The ``*_of`` functions take mart DataFrames, so a build
that has stored its marts reads them instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators.intervals import date_spine
from inkwell.plans.campaigns import ad_campaign_performance_of
from inkwell.plans.content import daily_content_of
from inkwell.plans.engagement import article_engagement, article_performance
from inkwell.plans.metrics import (SEMANTIC_MODELS, combine_metrics, metrics_by,
                                   metrics_via_entity)
from inkwell.plans.readers import acquisition_funnel, dim_readers_of
from inkwell.plans.subscriptions import subscription_revenue_daily
from inkwell.plans.tables import Staged


def fact_of(staged: Staged) -> DataFrame:
    return article_performance(staged.articles,
                               article_engagement(staged.pageviews, staged.campaigns))


def funnel_of(staged: Staged) -> DataFrame:
    return acquisition_funnel(dim_readers_of(staged), staged.paywall)


# ---- slices over single marts -------------------------------------------------------------

def article_metrics_by_section_of(fact: DataFrame) -> DataFrame:
    return metrics_by(fact, SEMANTIC_MODELS["article_performance"].metrics(), ["section"])


def article_metrics_by_publish_month_of(fact: DataFrame) -> DataFrame:
    return metrics_by(fact, ["article_count", "article_pageviews",
                             "average_article_engaged_seconds", "article_booked_cpm_gbp"],
                      grain="month", time_column="published_at", time_alias="publish_month")


def article_metrics_by_author_of(fact: DataFrame) -> DataFrame:
    return metrics_by(fact, ["article_count", "article_pageviews", "article_engaged_seconds",
                             "article_booked_ad_revenue_gbp", "article_campaign_count",
                             "average_article_engaged_seconds"], ["author"])


def reader_metrics_by_status_of(readers: DataFrame) -> DataFrame:
    return metrics_by(readers, SEMANTIC_MODELS["readers"].metrics(), ["reader_status"])


def reader_metrics_by_signup_month_of(readers: DataFrame) -> DataFrame:
    return metrics_by(readers, ["reader_count", "reader_subscription_count",
                                "reader_monthly_recurring_revenue_gbp",
                                "reader_lifetime_pageviews",
                                "average_reader_lifetime_engaged_seconds"],
                      ["country"], grain="month", time_column="signup_date",
                      time_alias="signup_month")


def content_metrics_by_month_of(content: DataFrame) -> DataFrame:
    return metrics_by(content, SEMANTIC_MODELS["daily_content_performance"].metrics(),
                      grain="month", time_column="report_date", time_alias="report_month")


def newsletter_rates_by_week_of(content: DataFrame) -> DataFrame:
    return metrics_by(content, ["newsletter_sends", "delivered_newsletter_sends",
                                "newsletter_opens", "newsletter_clicks",
                                "newsletter_open_rate", "newsletter_click_rate"],
                      ["section"], grain="week", time_column="report_date",
                      time_alias="week_start")


def acquisition_metrics_by_channel_of(funnel: DataFrame) -> DataFrame:
    return metrics_by(funnel, SEMANTIC_MODELS["reader_acquisition_funnel"].metrics(),
                      ["acquisition_channel"])


def campaign_metrics_by_category_of(campaigns: DataFrame) -> DataFrame:
    return metrics_by(campaigns, SEMANTIC_MODELS["ad_campaign_performance"].metrics(),
                      ["advertiser_category"])


def campaign_cpm_by_author_month_of(campaigns: DataFrame, fact: DataFrame) -> DataFrame:
    """Campaign spend and delivered CPM by the booked article's author and flight month."""
    with_author = metrics_via_entity(campaigns, fact, "article_id", ["author"])
    sliced = metrics_by(with_author, ["campaign_booked_spend_gbp",
                                      "campaign_delivered_impressions",
                                      "campaign_delivered_cpm_gbp"],
                        ["author"], grain="month", time_column="flight_start_date",
                        time_alias="flight_month")
    return sliced.select("author", "flight_month", "campaign_booked_spend_gbp",
                         "campaign_delivered_impressions", "campaign_delivered_cpm_gbp")


def subscription_metrics_by_plan_month_of(daily: DataFrame) -> DataFrame:
    sliced = metrics_by(daily, SEMANTIC_MODELS["subscription_revenue_daily"].metrics(),
                        ["plan_name"], grain="month", time_column="report_date",
                        time_alias="report_month")
    return sliced.select("plan_name", "report_month",
                         *[c for c in sliced.columns if c not in ("plan_name", "report_month")])


def combined_metrics_daily_of(content: DataFrame, funnel: DataFrame, campaigns: DataFrame,
                              daily: DataFrame) -> DataFrame:
    """Metrics of four marts per day on their default time columns; NULL dates one row."""
    parts = [
        metrics_by(content, ["content_pageviews"], grain="day", time_alias="metric_date"),
        metrics_by(funnel, ["acquisition_registered_readers"], grain="day",
                   time_alias="metric_date"),
        metrics_by(campaigns, ["campaign_booked_spend_gbp"], grain="day",
                   time_alias="metric_date"),
        metrics_by(daily, ["subscription_monthly_recurring_revenue_gbp"], grain="day",
                   time_alias="metric_date"),
    ]
    return combine_metrics(parts, ["metric_date"])


SPINE_FROM = dt.date(2025, 3, 1)
SPINE_TO = dt.date(2025, 5, 31)


def mrr_on_daily_spine_of(spark: SparkSession, daily: DataFrame,
                          start: dt.date = SPINE_FROM, end: dt.date = SPINE_TO) -> DataFrame:
    """Company-wide daily MRR on every calendar day of [start, end]; NULL without a mart row."""
    spine = date_spine(spark, start, end, "date_day", end_inclusive=True)
    per_day = metrics_by(daily, ["subscription_total_monthly_recurring_revenue_gbp"],
                         grain="day", time_alias="date_day")
    return spine.join(per_day, "date_day", "left")


# ---- jobs over the raw tables --------------------------------------------------------------

def article_metrics_by_section(spark: SparkSession, root: str) -> DataFrame:
    """All eleven article metrics by article section."""
    return article_metrics_by_section_of(fact_of(Staged.load(spark, root)))


def article_metrics_by_publish_month(spark: SparkSession, root: str) -> DataFrame:
    """Article volume, views, attention and booked CPM by month of publication."""
    return article_metrics_by_publish_month_of(fact_of(Staged.load(spark, root)))


def article_metrics_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Article output, views, attention and booked revenue per author."""
    return article_metrics_by_author_of(fact_of(Staged.load(spark, root)))


def reader_metrics_by_status(spark: SparkSession, root: str) -> DataFrame:
    """The seven reader metrics by reader status."""
    return reader_metrics_by_status_of(dim_readers_of(Staged.load(spark, root)))


def reader_metrics_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """Reader counts, subscriptions, revenue and engagement by signup month and country."""
    return reader_metrics_by_signup_month_of(dim_readers_of(Staged.load(spark, root)))


def content_metrics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """All seventeen daily-content metrics by calendar month."""
    return content_metrics_by_month_of(daily_content_of(Staged.load(spark, root)))


def newsletter_rates_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly newsletter volumes and rates by article section."""
    return newsletter_rates_by_week_of(daily_content_of(Staged.load(spark, root)))


def acquisition_metrics_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """All thirteen acquisition metrics by acquisition channel."""
    return acquisition_metrics_by_channel_of(funnel_of(Staged.load(spark, root)))


def campaign_metrics_by_category(spark: SparkSession, root: str) -> DataFrame:
    """All eight campaign metrics by advertiser category."""
    return campaign_metrics_by_category_of(ad_campaign_performance_of(Staged.load(spark, root)))


def campaign_cpm_by_author_month(spark: SparkSession, root: str) -> DataFrame:
    """Campaign spend, delivered impressions and CPM by author and flight month."""
    staged = Staged.load(spark, root)
    return campaign_cpm_by_author_month_of(ad_campaign_performance_of(staged), fact_of(staged))


def subscription_metrics_by_plan_month(spark: SparkSession, root: str) -> DataFrame:
    """Subscription flows, balances and revenue by plan and month."""
    return subscription_metrics_by_plan_month_of(
        subscription_revenue_daily(Staged.load(spark, root).subscriptions))


def combined_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    """Headline metrics of four marts side by side per day."""
    staged = Staged.load(spark, root)
    return combined_metrics_daily_of(daily_content_of(staged), funnel_of(staged),
                                     ad_campaign_performance_of(staged),
                                     subscription_revenue_daily(staged.subscriptions))


def mrr_on_daily_spine(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide daily MRR on the calendar spine of the reporting period."""
    return mrr_on_daily_spine_of(
        spark, subscription_revenue_daily(Staged.load(spark, root).subscriptions))


