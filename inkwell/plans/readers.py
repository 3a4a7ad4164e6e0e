"""Reader revenue: per-reader rollup, the reader dimension and the signup-cohort funnel.

Subscriptions, page views and paywall events are each aggregated to one row
per reader before they meet the readers table, so every join is one-to-one
on reader_id and no join fans out.  The heavy reader costs one partial
aggregate per map task, not a skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import day_of, safe_divide
from inkwell.plans.clock import REPORT_DAY, day_literal
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as

READER_ATTRIBUTES = ["reader_id", "reader_key", "email_domain", "signup_date",
                     "acquisition_channel", "country", "age_band", "marketing_opt_in"]

ROLLUP_COLUMNS = ["subscription_count", "active_subscription_count",
                  "monthly_recurring_revenue_gbp", "first_subscription_date",
                  "last_subscription_activity_date", "lifetime_pageviews",
                  "lifetime_engaged_seconds", "last_seen_date"]

# Statuses of paywall outcomes that count as a conversion.
CONVERTED_STATUSES = ["converted", "trial_started"]


def subscription_rollup(subscriptions: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per reader: subscriptions, active ones, MRR over all statuses, first start, last activity."""
    return (subscriptions.where(F.col("reader_id").isNotNull())
            .groupBy("reader_id").agg(
                F.count(F.lit(1)).alias("subs_n"),
                F.count_if(F.col("status") == "active").alias("subs_active"),
                F.sum("monthly_price_gbp").alias("subs_mrr"),
                F.min("started_at").alias("first_subscription_date"),
                F.max(F.coalesce(F.col("ended_at"), day_literal(as_of)))
                 .alias("last_subscription_activity_date")))


def lifetime_rollup(pageviews: DataFrame) -> DataFrame:
    """Per reader: lifetime views (repeats included), engaged seconds and last seen date."""
    return (pageviews.where(F.col("reader_id").isNotNull())
            .groupBy("reader_id").agg(
                F.count(F.lit(1)).alias("views_n"),
                F.sum("engaged_seconds").alias("views_seconds"),
                F.max(day_of("viewed_at")).alias("last_seen_date")))


def reader_revenue(readers: DataFrame, subscriptions: DataFrame, pageviews: DataFrame,
                   as_of: dt.date | str | None = REPORT_DAY) -> DataFrame:
    """One row per reader with subscription and engagement rollups and a status.

    Status is 'subscriber' with any active subscription, else 'lapsed' with any
    subscription (a trial alone gives 'lapsed'), else 'registered'.
    """
    joined = (readers.select(*READER_ATTRIBUTES)
              .join(subscription_rollup(subscriptions, as_of), "reader_id", "left")
              .join(lifetime_rollup(pageviews), "reader_id", "left"))
    subs_n = F.coalesce("subs_n", F.lit(0)).cast("bigint")
    subs_active = F.coalesce("subs_active", F.lit(0)).cast("bigint")
    return joined.select(
        *READER_ATTRIBUTES,
        subs_n.alias("subscription_count"),
        subs_active.alias("active_subscription_count"),
        F.coalesce("subs_mrr", F.lit(0)).cast("decimal(28,2)").alias("monthly_recurring_revenue_gbp"),
        "first_subscription_date", "last_subscription_activity_date",
        F.coalesce("views_n", F.lit(0)).cast("bigint").alias("lifetime_pageviews"),
        F.coalesce("views_seconds", F.lit(0)).cast("bigint").alias("lifetime_engaged_seconds"),
        "last_seen_date",
        F.when(subs_active > 0, "subscriber").when(subs_n > 0, "lapsed")
         .otherwise("registered").alias("reader_status"),
    )


def reader_dimension(revenue: DataFrame) -> DataFrame:
    """Reader dimension: attributes, status, rollups and average engaged seconds per view.

    Seconds are zero-filled before dividing, so a reader whose views all lack
    seconds averages 0; a reader without views averages NULL.
    """
    return revenue.select(
        "reader_key", "reader_id", "email_domain", "signup_date", "acquisition_channel",
        "country", "age_band", "marketing_opt_in", "reader_status", *ROLLUP_COLUMNS,
        safe_divide("lifetime_engaged_seconds", "lifetime_pageviews")
        .alias("avg_lifetime_engaged_seconds"))


def paywall_reader_rollup(paywall: DataFrame) -> DataFrame:
    """Paywall outcomes per reader, over every event (unknown articles included)."""
    return (paywall.where(F.col("reader_id").isNotNull())
            .groupBy("reader_id").agg(
                F.count(F.lit(1)).alias("pw_events"),
                F.count_if(F.col("event_type") == "paywall_view").alias("pw_views"),
                F.count_if(F.col("conversion_status").isin(CONVERTED_STATUSES)).alias("pw_conversions"),
                F.sum("revenue_gbp").alias("pw_revenue")))


FUNNEL_KEYS = ["signup_cohort_date", "acquisition_channel", "country", "age_band"]


def acquisition_funnel(dim_readers: DataFrame, paywall: DataFrame) -> DataFrame:
    """Signup-cohort funnel by channel, country and age band.

    Readers of every status are registered readers; cohort MRR includes
    cancelled subscriptions; paywall conversions count every event type but
    the rate divides by paywall views only, so it can exceed 1.
    """
    readers = dim_readers.select(
        F.col("signup_date").alias("signup_cohort_date"), "acquisition_channel", "country",
        "age_band", "reader_id", "marketing_opt_in", "reader_status", "subscription_count",
        "active_subscription_count", "monthly_recurring_revenue_gbp")
    joined = readers.join(paywall_reader_rollup(paywall), "reader_id", "left")
    cohort = joined.groupBy(*FUNNEL_KEYS).agg(
        F.count(F.lit(1)).alias("registered_readers"),
        F.count_if(F.col("marketing_opt_in")).alias("marketing_opt_in_readers"),
        F.count_if(F.col("reader_status") == "subscriber").alias("subscriber_readers"),
        F.count_if(F.col("reader_status") == "lapsed").alias("lapsed_readers"),
        F.sum("subscription_count").alias("subscriptions_started"),
        F.sum("active_subscription_count").alias("active_subscriptions"),
        F.sum("monthly_recurring_revenue_gbp").cast("decimal(28,2)").alias("monthly_recurring_revenue_gbp"),
        F.coalesce(F.sum("pw_events"), F.lit(0)).cast("bigint").alias("paywall_events"),
        F.coalesce(F.sum("pw_views"), F.lit(0)).cast("bigint").alias("paywall_views"),
        F.coalesce(F.sum("pw_conversions"), F.lit(0)).cast("bigint").alias("paywall_conversions"),
        F.coalesce(F.sum("pw_revenue"), F.lit(0)).cast("decimal(28,2)")
         .alias("paywall_conversion_revenue_gbp"),
    )
    return cohort.select(
        *FUNNEL_KEYS, "registered_readers", "marketing_opt_in_readers", "subscriber_readers",
        "lapsed_readers", "subscriptions_started", "active_subscriptions",
        "monthly_recurring_revenue_gbp", "paywall_events", "paywall_views",
        "paywall_conversions", "paywall_conversion_revenue_gbp",
        safe_divide("subscriber_readers", "registered_readers").alias("subscriber_conversion_rate"),
        safe_divide("paywall_conversions", "paywall_views").alias("paywall_conversion_rate"))


def dim_readers_of(staged: Staged, as_of: dt.date | str | None = REPORT_DAY) -> DataFrame:
    return reader_dimension(reader_revenue(staged.readers, staged.subscriptions,
                                           staged.pageviews, as_of))


def int_reader_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per-reader subscription and lifetime engagement rollup with a reader status."""
    staged = Staged.load(spark, root)
    return reader_revenue(staged.readers, staged.subscriptions, staged.pageviews)


def dim_readers(spark: SparkSession, root: str) -> DataFrame:
    """Reader dimension over all readers, as of the reporting day, stored as a table."""
    return store_as(dim_readers_of(Staged.load(spark, root)), "dim_readers")


def rpt_reader_acquisition_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Signup-cohort funnel report, as of the reporting day."""
    staged = Staged.load(spark, root)
    return store_as(acquisition_funnel(dim_readers_of(staged), staged.paywall),
                    "rpt_reader_acquisition_funnel")
