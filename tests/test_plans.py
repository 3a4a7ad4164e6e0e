"""Plan checks: no Python evaluation, no nested-loop joins, pruned scans."""

import pytest

from inkwell.plans import (audience, bridge, campaigns, checks, dashboards, engagement, readers,
                           recirculation, reports, subscriptions)
from inkwell.plans.tables import Staged

JOBS = [engagement.int_article_engagement,
        campaigns.campaign_daily_delivery, campaigns.campaign_overlap_by_article_day, reports.combined_metrics_daily,
        reports.mrr_on_daily_spine, dashboards.growth_scorecard, checks.orphan_reference_check,
        audience.top_articles_by_section, audience.approx_daily_reach_by_section, audience.audience_cube,
        subscriptions.reading_by_plan_in_force, recirculation.article_recirculation, bridge.subscription_revenue_bridge]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct",
             "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loops(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(engagement.int_article_engagement(spark, sf001))
    pageview_scan = [line for line in text.splitlines()
                     if "raw_pageviews" in line and "FileScan" in line][0]
    assert "device_type" not in pageview_scan and "traffic_source" not in pageview_scan


def test_campaign_report_takes_only_views_of_booked_articles(spark, sf001, monkeypatch):
    staged, taken, delivery = Staged.load(spark, sf001), [], campaigns.campaign_delivery
    monkeypatch.setattr(campaigns, "campaign_delivery", lambda known, views: taken.append(views) or delivery(known, views))
    campaigns.ad_campaign_performance(staged.campaigns, staged.articles, staged.pageviews)
    booked = staged.pageviews.join(staged.campaigns.select("article_id").distinct(), "article_id")
    assert 0 < taken[0].count() == booked.count() < staged.pageviews.count()
