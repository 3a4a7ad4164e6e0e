"""Balances against a literal count of what is in force on each date."""

import datetime as dt
import random
import time
from collections import Counter
from decimal import Decimal

from inkwell.plans.subscriptions import subscription_revenue_daily

SCHEMA = ("plan_name string, billing_period string, status string, started_at date, ended_at date, "
          "monthly_price_gbp decimal(18,2)")


def test_an_end_far_ahead_costs_one_date(spark):
    rng, far = random.Random(6), dt.date(9999, 12, 31)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 90))
    rows = [(rng.choice(["Web", "All", None]), "monthly", "active", rng.choice([day(), day(), None]),
             rng.choice([day(), None, far]), Decimal(5)) for _ in range(300)]
    subscriptions = spark.createDataFrame(rows, SCHEMA)
    start = time.monotonic()
    got = {(row.report_date, row.plan_name): row.active_subscriptions
           for row in subscription_revenue_daily(subscriptions).collect()}
    assert time.monotonic() - start < 30
    dates = {value for row in rows for value in row[3:5] if value}
    expected = Counter((date, plan) for date in dates for plan, _, _, begin, end, _ in rows
                       if begin and begin <= date and (end or far) >= date)
    assert got == expected and (far, "Web") in got


def test_dates_are_not_expanded_or_joined(spark):
    plan = subscription_revenue_daily(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan and "Join" not in plan
