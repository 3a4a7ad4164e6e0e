import pytest

from inkwell.plans import sql_text
from inkwell.plans import staging
from tests.oracle import assert_same

STAGING = ["stg_articles", "stg_readers", "stg_pageviews", "stg_subscriptions",
           "stg_ad_campaigns", "stg_newsletter_sends", "stg_paywall_events"]


@pytest.mark.parametrize("name", STAGING)
def test_staging_matches_sql(spark, sf01, odd, name):
    for root in (sf01, odd):
        assert_same(getattr(staging, name)(spark, root), root, sql_text(name))
