import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from inkwell.plans.campaigns import ad_campaign_performance
from inkwell.plans.engagement import article_engagement, article_performance
from inkwell.plans.metrics import metrics_by
from inkwell.plans.readers import acquisition_funnel, reader_dimension, reader_revenue
from inkwell.plans.subscriptions import subscription_revenue_daily
from inkwell.plans.tables import Staged
from inkwell.sources.store import job_folder
from tests.hand_case import hand_tables

AS_OF = dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def staged(spark):
    return Staged.of(hand_tables(spark))


@pytest.fixture(scope="module")
def fact(staged):
    return article_performance(staged.articles,
                               article_engagement(staged.pageviews, staged.campaigns))


@pytest.fixture(scope="module")
def dim(staged):
    return reader_dimension(reader_revenue(staged.readers, staged.subscriptions,
                                           staged.pageviews, AS_OF))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_fact_article_one_has_no_fan_out(fact):
    a = by(fact, "article_id")[1]
    assert (a.pageviews, a.unique_readers, a.sessions, a.engaged_seconds,
            a.delivered_ad_impressions, a.campaign_count) == (3, 2, 3, 120, 12, 2)
    assert a.booked_ad_revenue_gbp == Decimal("150.00")
    assert a.avg_engaged_seconds == 40 and a.booked_cpm_gbp == 150


def test_fact_article_without_views_shows_zero_campaigns(fact):
    a = by(fact, "article_id")[2]
    assert (a.pageviews, a.campaign_count, a.booked_ad_revenue_gbp) == (0, 0, Decimal("0.00"))
    assert a.first_viewed_date is None and a.avg_engaged_seconds is None
    assert a.booked_cpm_gbp is None


def test_reader_dimension(dim):
    rows = by(dim, "reader_id")
    assert (rows[10].reader_status, rows[10].monthly_recurring_revenue_gbp,
            rows[10].avg_lifetime_engaged_seconds) == ("subscriber", Decimal("17.98"), 30)
    assert (rows[11].reader_status, rows[11].monthly_recurring_revenue_gbp,
            rows[11].avg_lifetime_engaged_seconds) == ("lapsed", Decimal("12.99"), 40)
    assert (rows[12].reader_status, rows[12].monthly_recurring_revenue_gbp,
            rows[12].avg_lifetime_engaged_seconds) == ("registered", Decimal("0.00"), None)


def test_funnel(staged, dim):
    rows = acquisition_funnel(dim, staged.paywall).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.registered_readers, r.marketing_opt_in_readers, r.subscriber_readers,
            r.lapsed_readers, r.subscriptions_started) == (3, 1, 1, 1, 3)
    assert r.monthly_recurring_revenue_gbp == Decimal("30.97")
    assert r.subscriber_conversion_rate == pytest.approx(1 / 3) and r.paywall_conversion_rate == 2


def test_campaign_delivery(staged):
    rows = by(ad_campaign_performance(staged.campaigns, staged.articles, staged.pageviews),
              "campaign_id")
    c200, c201, c202 = rows[200], rows[201], rows[202]
    assert (c200.campaign_pageviews, c200.delivered_impressions) == (2, 6)
    assert c200.delivery_rate == pytest.approx(0.006) and c200.booked_cpm_gbp == 100
    assert c200.delivered_cpm_gbp == pytest.approx(100000 / 6)
    assert (c201.campaign_pageviews, c201.delivered_impressions) == (2, 10)
    assert c201.delivery_rate is None and c201.booked_cpm_gbp is None
    assert c201.delivered_cpm_gbp == 5000
    assert (c202.campaign_pageviews, c202.delivery_rate, c202.booked_cpm_gbp,
            c202.delivered_cpm_gbp) == (0, 0.0, 50, None)


def test_subscription_balances(staged):
    daily = subscription_revenue_daily(staged.subscriptions)
    rows = daily.collect()
    assert len(rows) == 8
    totals = {r.report_date.day: r.total_monthly_recurring_revenue_gbp for r in rows}
    assert totals == {1: Decimal("8.99"), 3: Decimal("21.98"), 5: Decimal("21.98")}
    assert sum(r.subscription_cancellations for r in rows) == 1
    assert [r.report_date.day for r in rows if r.subscription_cancellations] == [5]
    totals_row = metrics_by(daily, ["subscription_monthly_recurring_revenue_gbp",
                                    "subscription_total_monthly_recurring_revenue_gbp"]).collect()[0]
    assert totals_row[0] == Decimal("52.95") and totals_row[1] == Decimal("21.98")


def test_article_metrics_ungrouped(fact, staged):
    row = metrics_by(fact, ["article_unique_readers", "article_booked_ad_revenue_gbp"]).collect()[0]
    assert row[0] == 3 and row[1] == Decimal("150.00")
    spend = ad_campaign_performance(staged.campaigns, staged.articles, staged.pageviews) \
        .agg(F.sum("booked_spend_gbp")).collect()[0][0]
    assert spend == Decimal("350.00")


def test_running_sum_equals_literal_join_on_odd_intervals(spark):
    # Made-up subscriptions: open, same-day, inverted, NULL-start and NULL-price rows.
    from inkwell.sources import RAW_SCHEMAS
    D = dt.date
    rows = [(1, 1, D(2024, 1, 1), None, "A", "m", 100, "active"),
            (2, 1, D(2024, 1, 3), D(2024, 1, 3), "A", "m", 200, "active"),
            (3, 1, D(2024, 1, 5), D(2024, 1, 2), "A", "m", 300, "active"),
            (4, 1, None, D(2024, 1, 4), "A", "m", 400, "trial"),
            (5, 1, D(2024, 1, 2), D(2024, 1, 4), None, None, None, "trial"),
            (6, 1, D(2024, 1, 2), None, "A", "m", None, "cancelled"),
            (7, 1, D(2024, 1, 1), D(2024, 1, 6), "A", "m", 50, None)]
    subs = Staged.of(hand_tables(spark).replace(
        subscriptions=spark.createDataFrame(rows, RAW_SCHEMAS["raw_subscriptions"]))).subscriptions
    got = {(r.report_date, r.plan_name, r.billing_period, r.status): tuple(r)[4:]
           for r in subscription_revenue_daily(subs).collect()}
    dates = sorted({x for r in rows for x in (r[2], r[3]) if x is not None})
    want = {}
    for day in dates:
        for r in rows:
            if r[2] is None or r[2] > day or (r[3] is not None and r[3] < day):
                continue
            key = (day, r[4], r[5], r[7])
            cur = want.setdefault(key, [0, 0, 0, 0, None, False])
            cur[0] += r[2] == day
            cur[1] += r[3] == day
            cur[2] += r[7] == "active"
            cur[3] += r[7] == "trial"
            if r[7] in ("active", "trial"):
                if r[6] is not None:
                    cur[4] = (cur[4] or Decimal(0)) + Decimal(r[6]) / 100
            else:
                cur[5] = True
    for key, cur in want.items():
        if cur[5] and cur[4] is None and key[3] not in ("active", "trial"):
            cur[4] = Decimal("0.00")
    assert set(got) == set(want)
    for key, cur in want.items():
        assert got[key][:4] == tuple(cur[:4]), key
        assert got[key][4] == cur[4], key
