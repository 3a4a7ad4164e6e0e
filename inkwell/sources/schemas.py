"""Declared schemas of the seven raw publisher tables.

Raw tables are always read with these schemas, never inferred.  Ids are
64-bit, timestamps are wall-clock (no time zone), money is integer pence.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "raw_articles": _schema(
        ("article_id", LongType()), ("headline", StringType()), ("section", StringType()),
        ("author", StringType()), ("published_at", TimestampNTZType()),
        ("primary_channel", StringType()), ("word_count", LongType()),
        ("is_premium", BooleanType())),
    "raw_readers": _schema(
        ("reader_id", LongType()), ("email_domain", StringType()), ("signup_date", DateType()),
        ("acquisition_channel", StringType()), ("country", StringType()),
        ("age_band", StringType()), ("marketing_opt_in", BooleanType())),
    "raw_pageviews": _schema(
        ("pageview_id", LongType()), ("article_id", LongType()), ("reader_id", LongType()),
        ("viewed_at", TimestampNTZType()), ("session_id", StringType()),
        ("device_type", StringType()), ("traffic_source", StringType()),
        ("engaged_seconds", LongType()), ("ad_impressions", LongType())),
    "raw_subscriptions": _schema(
        ("subscription_id", LongType()), ("reader_id", LongType()), ("started_at", DateType()),
        ("ended_at", DateType()), ("plan_name", StringType()), ("billing_period", StringType()),
        ("monthly_price_pence", LongType()), ("status", StringType())),
    "raw_ad_campaigns": _schema(
        ("campaign_id", LongType()), ("article_id", LongType()), ("campaign_name", StringType()),
        ("advertiser_category", StringType()), ("flight_start_date", DateType()),
        ("flight_end_date", DateType()), ("spend_pence", LongType()),
        ("booked_impressions", LongType())),
    "raw_newsletter_sends": _schema(
        ("send_id", LongType()), ("article_id", LongType()), ("reader_id", LongType()),
        ("sent_at", TimestampNTZType()), ("newsletter_name", StringType()),
        ("send_status", StringType()), ("opened_at", TimestampNTZType()),
        ("clicked_at", TimestampNTZType())),
    "raw_paywall_events": _schema(
        ("paywall_event_id", LongType()), ("article_id", LongType()), ("reader_id", LongType()),
        ("event_at", TimestampNTZType()), ("event_type", StringType()),
        ("offer_name", StringType()), ("conversion_status", StringType()),
        ("revenue_pence", LongType())),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
