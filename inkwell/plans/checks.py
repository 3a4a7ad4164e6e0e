"""Declared data tests, the quality report and the row-level check reports.

``DECLARED_TESTS`` lists every test the project declares on its models.
``quality_report_of`` runs all of them over a dict of model DataFrames and
returns one row per test.  Null, range and accepted-value tests of one model
are answered by a single aggregation pass over that model; uniqueness,
combination and parent tests each add one aggregate or anti join.  All of
them are unioned into one DataFrame, so the report is one Spark job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.quality import (count_rows, freshness_status, null_rows, orphan_rows,
                                       outside, repeated_tuples, repeated_values,
                                       unlisted_values)
from inkwell.plans.engagement import article_engagement, article_performance
from inkwell.plans.tables import Staged
from inkwell.sources import read_raw

# Accepted values declared on model columns.
SECTIONS = ["News", "Culture", "Business", "Sports", "Media", "Entertainment"]
PRIMARY_CHANNELS = ["search", "social", "newsletter"]
ACQUISITION_CHANNELS = ["newsletter", "search", "social", "referral"]
SUBSCRIPTION_STATUSES = ["active", "cancelled", "trial"]
SEND_STATUSES = ["sent", "bounced"]
EVENT_TYPES = ["paywall_view", "meter_limit"]
CONVERSION_STATUSES = ["viewed", "converted", "dismissed", "trial_started"]
READER_STATUSES = ["subscriber", "lapsed", "registered"]

BETWEEN = "expect_column_values_to_be_between"
COMBINATION = "unique_combination_of_columns"
NON_NEGATIVE_REVENUE = "assert_non_negative_revenue"


@dataclass(frozen=True)
class DataTest:
    """One declared test: the model and column it guards and its arguments."""

    model: str
    column: str | None
    test: str
    args: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.args.get("columns") or ([self.column] if self.column else [])


def _nn(model, *cols):
    return [DataTest(model, c, "not_null") for c in cols]


def _uq(model, *cols):
    return [DataTest(model, c, "unique") for c in cols]


def _av(model, col, values):
    return [DataTest(model, col, "accepted_values", {"values": values})]


def _rel(model, col, parent, parent_field):
    return [DataTest(model, col, "relationships", {"to": parent, "field": parent_field})]


def _bt(model, col, low=None, high=None):
    return [DataTest(model, col, BETWEEN, {"min": low, "max": high})]


def _combo(model, *cols):
    return [DataTest(model, ",".join(cols), COMBINATION, {"columns": list(cols)})]


CONTENT_GRAIN = ["report_date", "section", "primary_channel", "is_premium"]
FUNNEL_GRAIN = ["signup_cohort_date", "acquisition_channel", "country", "age_band"]
SUBSCRIPTION_GRAIN = ["report_date", "plan_name", "billing_period", "status"]

DECLARED_TESTS: list[DataTest] = [
    *_nn("stg_articles", "article_id", "article_key", "section"),
    *_uq("stg_articles", "article_id", "article_key"),
    *_av("stg_articles", "section", SECTIONS),
    *_av("stg_articles", "primary_channel", PRIMARY_CHANNELS),
    *_nn("stg_readers", "reader_id", "reader_key"),
    *_uq("stg_readers", "reader_id", "reader_key"),
    *_av("stg_readers", "acquisition_channel", ACQUISITION_CHANNELS),
    *_nn("stg_pageviews", "pageview_id", "article_id", "reader_id"),
    *_uq("stg_pageviews", "pageview_id"),
    *_rel("stg_pageviews", "article_id", "stg_articles", "article_id"),
    *_rel("stg_pageviews", "reader_id", "stg_readers", "reader_id"),
    *_nn("stg_subscriptions", "subscription_id"),
    *_uq("stg_subscriptions", "subscription_id"),
    *_av("stg_subscriptions", "status", SUBSCRIPTION_STATUSES),
    *_rel("stg_subscriptions", "reader_id", "stg_readers", "reader_id"),
    *_bt("stg_subscriptions", "monthly_price_gbp", 0, 100),
    *_nn("stg_ad_campaigns", "campaign_id"),
    *_uq("stg_ad_campaigns", "campaign_id"),
    *_rel("stg_ad_campaigns", "article_id", "stg_articles", "article_id"),
    *_nn("stg_newsletter_sends", "send_id", "article_id", "reader_id", "send_status"),
    *_uq("stg_newsletter_sends", "send_id"),
    *_av("stg_newsletter_sends", "send_status", SEND_STATUSES),
    *_rel("stg_newsletter_sends", "article_id", "stg_articles", "article_id"),
    *_rel("stg_newsletter_sends", "reader_id", "stg_readers", "reader_id"),
    *_nn("stg_paywall_events", "paywall_event_id", "article_id", "reader_id", "event_type",
         "conversion_status"),
    *_uq("stg_paywall_events", "paywall_event_id"),
    *_av("stg_paywall_events", "event_type", EVENT_TYPES),
    *_av("stg_paywall_events", "conversion_status", CONVERSION_STATUSES),
    *_rel("stg_paywall_events", "article_id", "stg_articles", "article_id"),
    *_rel("stg_paywall_events", "reader_id", "stg_readers", "reader_id"),
    *_bt("stg_paywall_events", "revenue_gbp", 0),
    *_nn("int_article_engagement", "article_id"),
    *_uq("int_article_engagement", "article_id"),
    *_nn("int_reader_revenue", "reader_id"),
    *_uq("int_reader_revenue", "reader_id"),
    *_nn("time_spine_daily", "date_day"),
    *_uq("time_spine_daily", "date_day"),
    *_nn("fct_article_performance", "article_key", "article_id", "section"),
    *_uq("fct_article_performance", "article_key", "article_id"),
    *_bt("fct_article_performance", "booked_ad_revenue_gbp", 0),
    *_nn("dim_readers", "reader_key", "reader_id"),
    *_uq("dim_readers", "reader_key", "reader_id"),
    *_av("dim_readers", "reader_status", READER_STATUSES),
    *_nn("rpt_daily_content_performance", *CONTENT_GRAIN),
    *[t for c in ["pageviews", "delivered_ad_impressions", "newsletter_sends", "paywall_events",
                  "paywall_conversion_revenue_gbp"]
      for t in _bt("rpt_daily_content_performance", c, 0)],
    *_combo("rpt_daily_content_performance", *CONTENT_GRAIN),
    *_nn("rpt_reader_acquisition_funnel", *FUNNEL_GRAIN),
    *[t for c in ["registered_readers", "subscriber_readers", "subscriptions_started",
                  "monthly_recurring_revenue_gbp", "paywall_conversion_revenue_gbp"]
      for t in _bt("rpt_reader_acquisition_funnel", c, 0)],
    *_combo("rpt_reader_acquisition_funnel", *FUNNEL_GRAIN),
    *_nn("rpt_ad_campaign_performance", "campaign_key", "campaign_id", "campaign_name"),
    *_uq("rpt_ad_campaign_performance", "campaign_key", "campaign_id"),
    *[t for c in ["booked_spend_gbp", "booked_impressions", "delivered_impressions"]
      for t in _bt("rpt_ad_campaign_performance", c, 0)],
    *_nn("rpt_subscription_revenue_daily", *SUBSCRIPTION_GRAIN),
    *_av("rpt_subscription_revenue_daily", "status", SUBSCRIPTION_STATUSES),
    *[t for c in ["subscription_starts", "subscription_cancellations", "active_subscriptions",
                  "trial_subscriptions", "monthly_recurring_revenue_gbp"]
      for t in _bt("rpt_subscription_revenue_daily", c, 0)],
    *_combo("rpt_subscription_revenue_daily", *SUBSCRIPTION_GRAIN),
    DataTest("fct_article_performance", None, NON_NEGATIVE_REVENUE),
]

REPORT_COLUMNS = ["model", "column_name", "test", "failures"]


def tests_of(model: str) -> list[DataTest]:
    return [t for t in DECLARED_TESTS if t.model == model]


def _single_pass_expr(t: DataTest):
    """Failure count of a test that one aggregation pass over its model can answer."""
    if t.test == "not_null":
        return F.count_if(F.col(t.column).isNull())
    if t.test == BETWEEN:
        return F.count_if(outside(t.column, t.args.get("min"), t.args.get("max")))
    if t.test == NON_NEGATIVE_REVENUE:
        return F.count_if(F.col("booked_ad_revenue_gbp") < 0)
    if t.test == "accepted_values":
        col = F.col(t.column)
        return F.count_distinct(F.when(col.isNotNull() & ~col.isin(t.args["values"]), col))
    return None


def _label(t: DataTest) -> list:
    return [F.lit(t.model).alias("model"), F.lit(t.column).cast("string").alias("column_name"),
            F.lit(t.test).alias("test")]


def failures_of_model(model: str, tests: list[DataTest],
                      models: dict[str, DataFrame]) -> list[DataFrame]:
    """One frame per group of tests of ``model``, each with REPORT_COLUMNS rows."""
    df = models[model]
    frames = []
    single = [(t, _single_pass_expr(t)) for t in tests]
    single = [(t, e) for t, e in single if e is not None]
    if single:
        agg = df.agg(*[e.cast("bigint").alias(f"t{i}") for i, (_, e) in enumerate(single)])
        rows = F.explode(F.array(*[
            F.struct(*_label(t), F.col(f"t{i}").alias("failures"))
            for i, (t, _) in enumerate(single)]))
        frames.append(agg.select(rows.alias("r")).select("r.*"))
    for t in tests:
        if t.test == "unique":
            frames.append(count_rows(repeated_values(df, t.column)).select(*_label(t), "failures"))
        elif t.test == COMBINATION:
            frames.append(count_rows(repeated_tuples(df, t.columns)).select(*_label(t), "failures"))
        elif t.test == "relationships":
            # Count child rows per key first, so a hot key reaches the anti join as one row.
            per_key = (df.where(F.col(t.column).isNotNull()).groupBy(t.column)
                       .agg(F.count(F.lit(1)).alias("rows")))
            orphans = orphan_rows(per_key, t.column, models[t.args["to"]], t.args["field"])
            frames.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
                                      .alias("failures")).select(*_label(t), "failures"))
    return frames


def quality_report_of(models: dict[str, DataFrame],
                      tests: list[DataTest] | None = None) -> DataFrame:
    """Run the declared tests on the given models: one row per test with failures and status."""
    tests = DECLARED_TESTS if tests is None else tests
    frames = []
    for model in dict.fromkeys(t.model for t in tests):
        if model in models:
            frames.extend(failures_of_model(model, [t for t in tests if t.model == model], models))
    report = reduce(lambda a, b: a.unionByName(b), frames)
    return report.select(*REPORT_COLUMNS, F.when(F.col("failures") == 0, "pass")
                         .otherwise("fail").alias("status"))


# ---- row-level checks of staging ----------------------------------------------------------

STAGING_OF = {"stg_articles": "articles", "stg_readers": "readers", "stg_pageviews": "pageviews",
              "stg_subscriptions": "subscriptions", "stg_ad_campaigns": "campaigns",
              "stg_newsletter_sends": "sends", "stg_paywall_events": "paywall"}
ID_OF = {"stg_articles": "article_id", "stg_readers": "reader_id",
         "stg_pageviews": "pageview_id", "stg_subscriptions": "subscription_id",
         "stg_ad_campaigns": "campaign_id", "stg_newsletter_sends": "send_id",
         "stg_paywall_events": "paywall_event_id"}


def _staging_tests(kind: str) -> list[DataTest]:
    return [t for t in DECLARED_TESTS if t.model in STAGING_OF and t.test == kind]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_key_rows(staged: Staged) -> DataFrame:
    """Every staging row breaking a not-null test on a raw column, once per tested column."""
    frames = []
    for t in _staging_tests("not_null"):
        if t.column.endswith("_key"):
            continue
        df = getattr(staged, STAGING_OF[t.model])
        frames.append(null_rows(df, t.column).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
            F.col(ID_OF[t.model]).alias("row_id")))
    return _union(frames)


def duplicate_key_values(staged: Staged) -> DataFrame:
    """Every id value repeated in a staging column declared unique (keys are not repeated)."""
    frames = []
    for t in _staging_tests("unique"):
        if t.column.endswith("_key"):
            continue
        df = getattr(staged, STAGING_OF[t.model])
        frames.append(repeated_values(df, t.column).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
            F.col(t.column).cast("bigint").alias("value"),
            F.col("occurrences").cast("bigint")))
    return _union(frames)


def unlisted_value_counts(staged: Staged) -> DataFrame:
    """Every off-list value of a staging column with an accepted list, with its row count."""
    frames = []
    for t in _staging_tests("accepted_values"):
        df = getattr(staged, STAGING_OF[t.model])
        frames.append(unlisted_values(df, t.column, t.args["values"]).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
            F.col(t.column).cast("string").alias("value"), F.col("occurrences").cast("bigint")))
    return _union(frames)


def orphan_references(staged: Staged) -> DataFrame:
    """Every child row whose article or reader id has no parent row."""
    frames = []
    for t in _staging_tests("relationships"):
        child = getattr(staged, STAGING_OF[t.model])
        parent = getattr(staged, STAGING_OF[t.args["to"]])
        frames.append(orphan_rows(child.select(ID_OF[t.model], t.column), t.column, parent,
                                  t.args["field"]).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
            F.col(ID_OF[t.model]).alias("row_id"), F.col(t.column).alias("missing_id")))
    return _union(frames)


def out_of_range_rows(staged: Staged) -> DataFrame:
    """Every staging row whose money lies outside its declared inclusive bounds."""
    frames = []
    for t in _staging_tests(BETWEEN):
        df = getattr(staged, STAGING_OF[t.model])
        frames.append(df.where(outside(t.column, t.args.get("min"), t.args.get("max"))).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"),
            F.col(ID_OF[t.model]).alias("row_id"),
            F.col(t.column).cast("decimal(18,2)").alias("value")))
    return _union(frames)


def grain_text(columns: list[str]):
    """A grain tuple as text: values joined by '|', NULL as 'NULL', ISO dates, true/false."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                              for c in columns])


def duplicate_grains(marts: dict[str, DataFrame]) -> DataFrame:
    """Grain tuples occurring more than once in the report marts declared unique on them."""
    frames = []
    for t in DECLARED_TESTS:
        if t.test == COMBINATION and t.model in marts:
            frames.append(repeated_tuples(marts[t.model], t.columns).select(
                F.lit(t.model).alias("model"), grain_text(t.columns).alias("grain"),
                F.col("occurrences").cast("bigint")))
    return _union(frames)


def negative_revenue(fact: DataFrame) -> DataFrame:
    """Articles of the fact whose booked ad revenue is negative."""
    return fact.where(F.col("booked_ad_revenue_gbp") < 0).select(
        "article_id", "booked_ad_revenue_gbp")




def freshness_checks(pageviews: DataFrame, offsets_hours: tuple[int, ...] = (1, 3, 48)) -> DataFrame:
    """Freshness of viewed_at checked at clocks set after the newest view."""
    newest = pageviews.agg(F.max("viewed_at").alias("max_loaded_at"))
    clocks = F.explode(F.array(*[
        F.col("max_loaded_at") + F.make_dt_interval(F.lit(0), F.lit(h)) for h in offsets_hours]))
    checks = newest.select(clocks.alias("checked_at"), "max_loaded_at")
    age, status = freshness_status(F.col("max_loaded_at"), F.col("checked_at"))
    return checks.select(F.col("checked_at").cast("timestamp_ntz"), "max_loaded_at",
                         age.alias("age_seconds"), status.alias("status"))


def freshness_at(pageviews: DataFrame, clock: dt.datetime) -> DataFrame:
    """Freshness of viewed_at at one given wall-clock time."""
    newest = pageviews.agg(F.max("viewed_at").alias("max_loaded_at"))
    checked = F.to_timestamp_ntz(F.lit(clock.strftime("%Y-%m-%d %H:%M:%S")))
    age, status = freshness_status(F.col("max_loaded_at"), checked)
    return newest.select(checked.alias("checked_at"), "max_loaded_at", age.alias("age_seconds"),
                         status.alias("status"))


# ---- jobs ---------------------------------------------------------------------------------

def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows breaking a declared not-null test."""
    return null_key_rows(Staged.load(spark, root))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Id values repeated in staging columns declared unique."""
    return duplicate_key_values(Staged.load(spark, root))


def unlisted_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Off-list values of staging columns with accepted lists."""
    return unlisted_value_counts(Staged.load(spark, root))


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose article or reader id has no parent."""
    return orphan_references(Staged.load(spark, root))


def out_of_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose money lies outside declared bounds."""
    return out_of_range_rows(Staged.load(spark, root))


def negative_revenue_check(spark: SparkSession, root: str) -> DataFrame:
    """Articles with negative booked ad revenue in the full-build article fact."""
    staged = Staged.load(spark, root)
    return negative_revenue(article_performance(
        staged.articles, article_engagement(staged.pageviews, staged.campaigns)))


def source_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Page-view freshness at one hour, three hours and two days after the newest view."""
    return freshness_checks(read_raw(spark, root, "raw_pageviews").select("viewed_at"))




def duplicate_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Grain tuples repeated in the three report marts declared unique on their grain."""
    from inkwell.plans.content import daily_content_of
    from inkwell.plans.readers import acquisition_funnel, dim_readers_of
    from inkwell.plans.subscriptions import subscription_revenue_daily
    staged = Staged.load(spark, root)
    return duplicate_grains({
        "rpt_daily_content_performance": daily_content_of(staged),
        "rpt_reader_acquisition_funnel": acquisition_funnel(dim_readers_of(staged),
                                                            staged.paywall),
        "rpt_subscription_revenue_daily": subscription_revenue_daily(staged.subscriptions),
    })
