"""Typed staging views of the seven raw tables.

Each staging model keeps every raw row (no filter, no de-duplication),
puts the table's id first and its surrogate key second, keeps the other
columns in raw order and turns each ``*_pence`` column into an exact
``*_gbp`` decimal in place.  Text, NULLs and off-list values pass through
unchanged: judging them is the quality checks' work.

The views are lazy: a model that reads one column of a staging view
scans one column of the raw file, because nothing here is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import pence_to_pounds, surrogate_key
from inkwell.sources import RAW_SCHEMAS, read_raw

# staging model -> (raw table, surrogate key column)
STAGING_MODELS: dict[str, tuple[str, str]] = {
    "stg_articles": ("raw_articles", "article_key"),
    "stg_readers": ("raw_readers", "reader_key"),
    "stg_pageviews": ("raw_pageviews", "pageview_key"),
    "stg_subscriptions": ("raw_subscriptions", "subscription_key"),
    "stg_ad_campaigns": ("raw_ad_campaigns", "campaign_key"),
    "stg_newsletter_sends": ("raw_newsletter_sends", "send_key"),
    "stg_paywall_events": ("raw_paywall_events", "paywall_event_key"),
}


def stage(raw: DataFrame, raw_table: str, key_name: str) -> DataFrame:
    """Cast the raw columns to their declared types, add the key second, pence -> pounds."""
    fields = RAW_SCHEMAS[raw_table].fields
    id_col = fields[0].name
    cols = [F.col(id_col).cast(fields[0].dataType).alias(id_col),
            surrogate_key(F.col(id_col).cast("bigint")).alias(key_name)]
    for field in fields[1:]:
        typed = F.col(field.name).cast(field.dataType)
        if field.name.endswith("_pence"):
            cols.append(pence_to_pounds(typed).alias(field.name[:-len("_pence")] + "_gbp"))
        else:
            cols.append(typed.alias(field.name))
    return raw.select(*cols)


def stg_articles_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_articles", "article_key")


def stg_readers_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_readers", "reader_key")


def stg_pageviews_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_pageviews", "pageview_key")


def stg_subscriptions_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_subscriptions", "subscription_key")


def stg_ad_campaigns_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_ad_campaigns", "campaign_key")


def stg_newsletter_sends_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_newsletter_sends", "send_key")


def stg_paywall_events_of(raw: DataFrame) -> DataFrame:
    return stage(raw, "raw_paywall_events", "paywall_event_key")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a session view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def staged(spark: SparkSession, root: str, model: str, publish: bool = True) -> DataFrame:
    """Read a raw table with its declared schema and return its staging view."""
    raw_table, key_name = STAGING_MODELS[model]
    df = stage(read_raw(spark, root, raw_table), raw_table, key_name)
    return publish_view(df, model) if publish else df


def stg_articles(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_articles, published as view ``stg_articles``."""
    return staged(spark, root, "stg_articles")


def stg_readers(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_readers, published as view ``stg_readers``."""
    return staged(spark, root, "stg_readers")


def stg_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_pageviews, published as view ``stg_pageviews``."""
    return staged(spark, root, "stg_pageviews")


def stg_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_subscriptions, published as view ``stg_subscriptions``."""
    return staged(spark, root, "stg_subscriptions")


def stg_ad_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_ad_campaigns, published as view ``stg_ad_campaigns``."""
    return staged(spark, root, "stg_ad_campaigns")


def stg_newsletter_sends(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_newsletter_sends, published as view ``stg_newsletter_sends``."""
    return staged(spark, root, "stg_newsletter_sends")


def stg_paywall_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of raw_paywall_events, published as view ``stg_paywall_events``."""
    return staged(spark, root, "stg_paywall_events")
