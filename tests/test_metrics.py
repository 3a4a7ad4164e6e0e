from decimal import Decimal

import pytest
from inkwell.plans.metrics import  time_bucket
from inkwell.plans.reports import fact_of


# Distinct counts and the peak total do not add up across slices.
NOT_ADDITIVE = {"article_count", "reader_count", "campaign_count",
                "subscription_total_monthly_recurring_revenue_gbp"}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))


@pytest.mark.parametrize("grain", ["day", "week", "month", "quarter", "year"])
def test_time_grains_bucket_to_period_starts(spark, grain):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2025, 5, 14),)], "d date")
    got = df.select(time_bucket("d", grain).alias("p")).collect()[0].p
    want = {"day": dt.date(2025, 5, 14), "week": dt.date(2025, 5, 12),
            "month": dt.date(2025, 5, 1), "quarter": dt.date(2025, 4, 1),
            "year": dt.date(2025, 1, 1)}[grain]
    assert got == want
