"""The scheduled build: stage the raw tables, build every model in dependency order, test each.

Models are built in a fixed dependency order (a straight sequence of calls,
no scheduler).  After a model is built its declared tests run at once; a
model is built only when every model it reads was built and passed all its
tests.  Staging models stay views; intermediates, marts and the spine are
written as versioned Parquet tables in the shared workspace and read back,
so dependants and tests read stored, column-prunable results instead of
recomputing them.  A failing test never aborts the run.

A failed test is an error, or a warning where the caller declares it so.
Warnings are reported but keep no model from being built.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from inkwell.plans import staging
from inkwell.plans.campaigns import ad_campaign_performance
from inkwell.plans.checks import quality_report_of, tests_of
from inkwell.plans.clock import REPORT_CLOCK, REPORT_DAY
from inkwell.plans.content import daily_content_performance
from inkwell.plans.engagement import article_engagement, article_performance
from inkwell.plans.readers import acquisition_funnel, reader_dimension, reader_revenue
from inkwell.plans.subscriptions import subscription_revenue_daily, time_spine
from inkwell.sources import RawTables
from inkwell.sources.store import VersionedTable, job_folder


@dataclass(frozen=True)
class Node:
    """A model of the build: its inputs, how it is built and how it is kept."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    keep: str  # "view" (never stored) or "table" (written as a versioned Parquet table)
    source: str | None = None  # the raw table that a staging view reads


def model_graph(spark: SparkSession, raw: RawTables, as_of: dt.date = REPORT_DAY,
                clock: dt.datetime = REPORT_CLOCK) -> list[Node]:
    """Every model of the project in dependency order."""
    return [
        Node("stg_articles", (), lambda m: staging.stg_articles_of(raw.articles), "view", "raw_articles"),
        Node("stg_readers", (), lambda m: staging.stg_readers_of(raw.readers), "view", "raw_readers"),
        Node("stg_pageviews", (), lambda m: staging.stg_pageviews_of(raw.pageviews), "view", "raw_pageviews"),
        Node("stg_subscriptions", (),
             lambda m: staging.stg_subscriptions_of(raw.subscriptions), "view", "raw_subscriptions"),
        Node("stg_ad_campaigns", (), lambda m: staging.stg_ad_campaigns_of(raw.campaigns), "view", "raw_ad_campaigns"),
        Node("stg_newsletter_sends", (),
             lambda m: staging.stg_newsletter_sends_of(raw.sends), "view", "raw_newsletter_sends"),
        Node("stg_paywall_events", (),
             lambda m: staging.stg_paywall_events_of(raw.paywall), "view", "raw_paywall_events"),
        Node("int_article_engagement", ("stg_pageviews", "stg_ad_campaigns"),
             lambda m: article_engagement(m["stg_pageviews"], m["stg_ad_campaigns"]),
             "table"),
        Node("int_reader_revenue", ("stg_readers", "stg_subscriptions", "stg_pageviews"),
             lambda m: reader_revenue(m["stg_readers"], m["stg_subscriptions"],
                                      m["stg_pageviews"], as_of), "table"),
        Node("fct_article_performance", ("stg_articles", "int_article_engagement"),
             lambda m: article_performance(m["stg_articles"], m["int_article_engagement"], clock),
             "table"),
        Node("dim_readers", ("int_reader_revenue",),
             lambda m: reader_dimension(m["int_reader_revenue"]), "table"),
        Node("rpt_daily_content_performance",
             ("stg_articles", "stg_pageviews", "stg_newsletter_sends", "stg_paywall_events"),
             lambda m: daily_content_performance(m["stg_articles"], m["stg_pageviews"],
                                                 m["stg_newsletter_sends"],
                                                 m["stg_paywall_events"]), "table"),
        Node("rpt_reader_acquisition_funnel", ("dim_readers", "stg_paywall_events"),
             lambda m: acquisition_funnel(m["dim_readers"], m["stg_paywall_events"]), "table"),
        Node("rpt_ad_campaign_performance",
             ("stg_ad_campaigns", "stg_articles", "stg_pageviews"),
             lambda m: ad_campaign_performance(m["stg_ad_campaigns"], m["stg_articles"],
                                               m["stg_pageviews"]), "table"),
        Node("rpt_subscription_revenue_daily", ("stg_subscriptions",),
             lambda m: subscription_revenue_daily(m["stg_subscriptions"]), "table"),
        Node("time_spine_daily", (), lambda m: time_spine(spark), "table"),
    ]


def keep(node: Node, df: DataFrame, folder: str) -> DataFrame:
    """Store a built model as its node asks and return the stored result."""
    if node.keep == "view":
        return staging.publish_view(df, node.name)
    table = VersionedTable(df.sparkSession, os.path.join(folder, node.name))
    table.write(df)
    return table.read()


BUILD_SCHEMA = StructType([
    StructField("model", StringType(), False), StructField("status", StringType(), False),
    StructField("row_count", LongType(), True), StructField("failed_tests", LongType(), True),
    StructField("warned_tests", LongType(), True)])
FAILURE_SCHEMA = "model string, column_name string, test string, failures bigint, severity string"

# Models whose rows are known to be dirty: their failed tests are reported as warnings.
KNOWN_DIRTY = frozenset([
    "stg_articles", "stg_readers", "stg_pageviews", "stg_subscriptions", "stg_ad_campaigns",
    "stg_newsletter_sends", "stg_paywall_events", "int_article_engagement", "int_reader_revenue"])


def failed_tests(model: str, built: dict[str, DataFrame]) -> list[Row]:
    """The declared tests that a built model fails: ``model, column_name, test, failures``."""
    tests = tests_of(model)
    return quality_report_of(built, tests).where("status = 'fail'").drop("status").collect() if tests else []


def known_dirty(failure: Row) -> bool:
    """Whether a failed test is a mere warning, as the model's rows are known to be dirty."""
    return failure.model in KNOWN_DIRTY


def run_build(spark: SparkSession, raw: RawTables, folder: str, as_of: dt.date = REPORT_DAY,
              clock: dt.datetime = REPORT_CLOCK, skip_failed: bool = True,
              warn_only: Callable[[Row], bool] = lambda failure: False
              ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Build and test every model; return the per-model outcome and the built models.

    ``warn_only`` says of a failed test (``model``, ``column_name``, ``test``,
    ``failures``) whether it is a mere warning.  All failed tests are stored as
    the table ``failed_tests`` in ``folder``.
    """
    built: dict[str, DataFrame] = {}
    passed: set[str] = set()
    outcome, failures = [], []
    for node in model_graph(spark, raw, as_of, clock):
        if skip_failed and not all(i in passed for i in node.inputs):
            outcome.append((node.name, "skipped", None, None, None))
            continue
        built[node.name] = result = keep(node, node.build(built), folder)
        row_count = result.count()
        found = failed_tests(node.name, built)
        warned = sum(map(warn_only, found))
        failures += [(*failure, "warn" if warn_only(failure) else "error") for failure in found]
        if warned == len(found):
            passed.add(node.name)
        outcome.append((node.name, "built", row_count, len(found) - warned, warned))
    VersionedTable(spark, os.path.join(folder, "failed_tests")).write(spark.createDataFrame(failures, FAILURE_SCHEMA))
    return spark.createDataFrame(outcome, BUILD_SCHEMA), built


def full_build(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled daily build at clock 2025-06-01 00:00: one row per model with its outcome."""
    raw = RawTables.load(spark, root)
    outcome, _ = run_build(spark, raw, job_folder(spark, "full_build"))
    return outcome.drop("warned_tests")


def full_build_with_severity(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled build, in which failed tests of staging and intermediate models are only warnings."""
    outcome, _ = run_build(spark, RawTables.load(spark, root), job_folder(spark, "full_build_with_severity"),
                           warn_only=known_dirty)
    return outcome


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test run on every model, whatever other tests return."""
    raw = RawTables.load(spark, root)
    built: dict[str, DataFrame] = {}
    folder = job_folder(spark, "quality_report")
    for node in model_graph(spark, raw):
        built[node.name] = keep(node, node.build(built), folder)
    return quality_report_of(built)
