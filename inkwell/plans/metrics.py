"""Business metrics declared over the marts, and the standard metric slices.

A metric is a named aggregate ``Column``: a simple aggregate of one mart
column, a ratio of two sums, or a CPM derived from two sums.  Ratios are
always computed from totals at the requested grain, never by averaging row
ratios.  ``metrics_by`` evaluates any set of metrics of one semantic model
by any of its dimensions and an optional time grain in a single
``groupBy().agg()``, which Spark runs as a partial + final hash aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import cpm, safe_divide
from inkwell.operators.align import align_null_safe

MONEY_SUM = "decimal(28,2)"


@dataclass(frozen=True)
class Metric:
    """A named aggregate over the mart of one semantic model."""

    name: str
    model: str
    kind: str
    expression: Callable[[], Column]
    description: str = ""

    def column(self) -> Column:
        return self.expression().alias(self.name)


def _sum(col: str, money: bool = False) -> Callable[[], Column]:
    if money:
        return lambda: F.sum(col).cast(MONEY_SUM)
    return lambda: F.sum(col).cast("bigint")


def _distinct(col: str) -> Callable[[], Column]:
    return lambda: F.count_distinct(col).cast("bigint")


def _max(col: str) -> Callable[[], Column]:
    return lambda: F.max(col).cast(MONEY_SUM)


def _ratio(num: str, den: str) -> Callable[[], Column]:
    return lambda: safe_divide(F.sum(num), F.sum(den))


def _cpm(money: str, impressions: str) -> Callable[[], Column]:
    return lambda: cpm(F.sum(money), F.sum(impressions))


def _m(name, model, kind, expression, description=""):
    return Metric(name, model, kind, expression, description)


AP, RD, DC, RA, AC, SR = ("article_performance", "readers", "daily_content_performance",
                          "reader_acquisition_funnel", "ad_campaign_performance",
                          "subscription_revenue_daily")

METRIC_LIST: list[Metric] = [
    _m("article_count", AP, "simple", _distinct("article_id"), "Articles"),
    _m("article_pageviews", AP, "simple", _sum("pageviews")),
    _m("article_unique_readers", AP, "simple", _sum("unique_readers"),
       "Sum of per-article distinct readers (overcounts people across articles)"),
    _m("article_sessions", AP, "simple", _sum("sessions")),
    _m("article_engaged_seconds", AP, "simple", _sum("engaged_seconds")),
    _m("article_delivered_ad_impressions", AP, "simple", _sum("delivered_ad_impressions")),
    _m("article_booked_impressions", AP, "simple", _sum("booked_impressions")),
    _m("article_booked_ad_revenue_gbp", AP, "simple", _sum("booked_ad_revenue_gbp", True)),
    _m("article_campaign_count", AP, "simple", _sum("campaign_count")),
    _m("average_article_engaged_seconds", AP, "ratio", _ratio("engaged_seconds", "pageviews")),
    _m("article_booked_cpm_gbp", AP, "derived", _cpm("booked_ad_revenue_gbp", "booked_impressions")),
    _m("reader_count", RD, "simple", _distinct("reader_id")),
    _m("reader_subscription_count", RD, "simple", _sum("subscription_count")),
    _m("reader_active_subscription_count", RD, "simple", _sum("active_subscription_count")),
    _m("reader_monthly_recurring_revenue_gbp", RD, "simple",
       _sum("monthly_recurring_revenue_gbp", True)),
    _m("reader_lifetime_pageviews", RD, "simple", _sum("lifetime_pageviews")),
    _m("reader_lifetime_engaged_seconds", RD, "simple", _sum("lifetime_engaged_seconds")),
    _m("average_reader_lifetime_engaged_seconds", RD, "ratio",
       _ratio("lifetime_engaged_seconds", "lifetime_pageviews")),
    _m("content_pageviews", DC, "simple", _sum("pageviews")),
    _m("content_unique_readers", DC, "simple", _sum("unique_readers")),
    _m("content_sessions", DC, "simple", _sum("sessions")),
    _m("content_engaged_seconds", DC, "simple", _sum("engaged_seconds")),
    _m("content_delivered_ad_impressions", DC, "simple", _sum("delivered_ad_impressions")),
    _m("newsletter_sends", DC, "simple", _sum("newsletter_sends")),
    _m("delivered_newsletter_sends", DC, "simple", _sum("delivered_newsletter_sends")),
    _m("newsletter_opens", DC, "simple", _sum("newsletter_opens")),
    _m("newsletter_clicks", DC, "simple", _sum("newsletter_clicks")),
    _m("content_paywall_events", DC, "simple", _sum("paywall_events")),
    _m("content_paywall_views", DC, "simple", _sum("paywall_views")),
    _m("content_paywall_conversions", DC, "simple", _sum("paywall_conversions")),
    _m("content_paywall_revenue_gbp", DC, "simple", _sum("paywall_conversion_revenue_gbp", True)),
    _m("content_average_engaged_seconds", DC, "ratio", _ratio("engaged_seconds", "pageviews")),
    _m("newsletter_open_rate", DC, "ratio", _ratio("newsletter_opens", "delivered_newsletter_sends")),
    _m("newsletter_click_rate", DC, "ratio", _ratio("newsletter_clicks", "delivered_newsletter_sends")),
    _m("content_paywall_conversion_rate", DC, "ratio", _ratio("paywall_conversions", "paywall_views")),
    _m("acquisition_registered_readers", RA, "simple", _sum("registered_readers")),
    _m("acquisition_marketing_opt_in_readers", RA, "simple", _sum("marketing_opt_in_readers")),
    _m("acquisition_subscriber_readers", RA, "simple", _sum("subscriber_readers")),
    _m("acquisition_lapsed_readers", RA, "simple", _sum("lapsed_readers")),
    _m("acquisition_subscriptions_started", RA, "simple", _sum("subscriptions_started")),
    _m("acquisition_active_subscriptions", RA, "simple", _sum("active_subscriptions")),
    _m("acquisition_monthly_recurring_revenue_gbp", RA, "simple",
       _sum("monthly_recurring_revenue_gbp", True)),
    _m("acquisition_paywall_events", RA, "simple", _sum("paywall_events")),
    _m("acquisition_paywall_views", RA, "simple", _sum("paywall_views")),
    _m("acquisition_paywall_conversions", RA, "simple", _sum("paywall_conversions")),
    _m("acquisition_paywall_revenue_gbp", RA, "simple", _sum("paywall_conversion_revenue_gbp", True)),
    _m("acquisition_subscriber_conversion_rate", RA, "ratio",
       _ratio("subscriber_readers", "registered_readers")),
    _m("acquisition_paywall_conversion_rate", RA, "ratio",
       _ratio("paywall_conversions", "paywall_views")),
    _m("campaign_count", AC, "simple", _distinct("campaign_id")),
    _m("campaign_booked_spend_gbp", AC, "simple", _sum("booked_spend_gbp", True)),
    _m("campaign_booked_impressions", AC, "simple", _sum("booked_impressions")),
    _m("campaign_pageviews", AC, "simple", _sum("campaign_pageviews")),
    _m("campaign_delivered_impressions", AC, "simple", _sum("delivered_impressions")),
    _m("campaign_delivery_rate", AC, "ratio", _ratio("delivered_impressions", "booked_impressions")),
    _m("campaign_booked_cpm_gbp", AC, "derived", _cpm("booked_spend_gbp", "booked_impressions")),
    _m("campaign_delivered_cpm_gbp", AC, "derived", _cpm("booked_spend_gbp", "delivered_impressions")),
    _m("subscription_starts", SR, "simple", _sum("subscription_starts")),
    _m("subscription_cancellations", SR, "simple", _sum("subscription_cancellations")),
    _m("subscription_active_count", SR, "simple", _sum("active_subscriptions"),
       "Active balances summed over report dates"),
    _m("subscription_trial_count", SR, "simple", _sum("trial_subscriptions")),
    _m("subscription_monthly_recurring_revenue_gbp", SR, "simple",
       _sum("monthly_recurring_revenue_gbp", True)),
    _m("subscription_total_monthly_recurring_revenue_gbp", SR, "simple",
       _max("total_monthly_recurring_revenue_gbp"),
       "Peak company-wide total over the period (a max, not a close)"),
]

METRICS: dict[str, Metric] = {m.name: m for m in METRIC_LIST}


@dataclass(frozen=True)
class SemanticModel:
    """A mart with its entities, default time column and slicing dimensions."""

    name: str
    mart: str
    default_time: str
    time_dimensions: tuple[str, ...]
    dimensions: tuple[str, ...]
    entities: dict[str, str] = field(default_factory=dict)

    def metrics(self) -> list[str]:
        return [m.name for m in METRIC_LIST if m.model == self.name]


SEMANTIC_MODELS: dict[str, SemanticModel] = {
    AP: SemanticModel(AP, "fct_article_performance", "published_at",
                      ("published_at", "first_viewed_date", "last_viewed_date"),
                      ("headline", "section", "author", "primary_channel", "is_premium"),
                      {"article": "article_id"}),
    RD: SemanticModel(RD, "dim_readers", "signup_date",
                      ("signup_date", "first_subscription_date",
                       "last_subscription_activity_date", "last_seen_date"),
                      ("email_domain", "acquisition_channel", "country", "age_band",
                       "marketing_opt_in", "reader_status"),
                      {"reader": "reader_id"}),
    DC: SemanticModel(DC, "rpt_daily_content_performance", "report_date", ("report_date",),
                      ("section", "primary_channel", "is_premium")),
    RA: SemanticModel(RA, "rpt_reader_acquisition_funnel", "signup_cohort_date",
                      ("signup_cohort_date",), ("acquisition_channel", "country", "age_band")),
    AC: SemanticModel(AC, "rpt_ad_campaign_performance", "flight_start_date",
                      ("flight_start_date", "flight_end_date"),
                      ("campaign_name", "advertiser_category", "section", "primary_channel"),
                      {"campaign": "campaign_id", "article": "article_id"}),
    SR: SemanticModel(SR, "rpt_subscription_revenue_daily", "report_date", ("report_date",),
                      ("plan_name", "billing_period", "status")),
}

GRAINS = ("day", "week", "month", "quarter", "year")


def time_bucket(col: str | Column, grain: str) -> Column:
    """The period of a date or timestamp: its day, or the first day of its week/month/quarter/year."""
    c = F.col(col) if isinstance(col, str) else col
    if grain == "day":
        return c.cast("date")
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    return F.trunc(c.cast("date"), grain)


def metrics_by(mart: DataFrame, names: Sequence[str], dimensions: Sequence[str | Column] = (),
               grain: str | None = None, time_column: str | None = None,
               time_alias: str | None = None, where: Column | None = None) -> DataFrame:
    """Evaluate metrics of one semantic model sliced by dimensions and an optional time grain.

    With ``grain`` the rows are bucketed on ``time_column`` (the model's
    default time column unless given), output as ``time_alias``.  NULL
    dimension values form their own groups.  With no dimensions and no grain
    the result is one row of totals.
    """
    metrics = [METRICS[n] for n in names]
    models = {m.model for m in metrics}
    if len(models) != 1:
        raise ValueError(f"metrics must come from one semantic model, got {sorted(models)}")
    model = SEMANTIC_MODELS[models.pop()]
    df = mart.where(where) if where is not None else mart
    keys: list[Column] = []
    if grain is not None:
        tcol = time_column or model.default_time
        keys.append(time_bucket(tcol, grain).alias(time_alias or f"{tcol}_{grain}"))
    keys.extend(F.col(d) if isinstance(d, str) else d for d in dimensions)
    aggs = [m.column() for m in metrics]
    if not keys:
        return df.agg(*aggs)
    return df.groupBy(*keys).agg(*aggs)


def metrics_via_entity(fact: DataFrame, dimension: DataFrame, entity_key: str,
                       attributes: Sequence[str]) -> DataFrame:
    """Attach attributes of another model through a shared entity (many-to-one left join).

    The dimension side is reduced to one row per key first, so the join can
    never multiply fact rows.
    """
    dim = dimension.select(entity_key, *attributes).dropDuplicates([entity_key])
    return fact.join(dim, entity_key, "left")


def combine_metrics(results: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Set metric results of several marts side by side on shared keys (NULL matches NULL)."""
    return align_null_safe(list(results), list(keys))
