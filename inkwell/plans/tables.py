"""The staged inputs of one build, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkwell.plans import staging
from inkwell.sources import RawTables


@dataclass(frozen=True)
class Staged:
    """Staging views of the seven raw tables."""

    articles: DataFrame
    readers: DataFrame
    pageviews: DataFrame
    subscriptions: DataFrame
    campaigns: DataFrame
    sends: DataFrame
    paywall: DataFrame

    @classmethod
    def of(cls, raw: RawTables) -> "Staged":
        return cls(
            articles=staging.stg_articles_of(raw.articles),
            readers=staging.stg_readers_of(raw.readers),
            pageviews=staging.stg_pageviews_of(raw.pageviews),
            subscriptions=staging.stg_subscriptions_of(raw.subscriptions),
            campaigns=staging.stg_ad_campaigns_of(raw.campaigns),
            sends=staging.stg_newsletter_sends_of(raw.sends),
            paywall=staging.stg_paywall_events_of(raw.paywall),
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Staged":
        return cls.of(RawTables.load(spark, root))
