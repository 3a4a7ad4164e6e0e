import datetime as dt

from inkwell.plans import sql_text
from inkwell.plans.forecast import ad_inventory_forecast, inventory_forecast
from tests.oracle import assert_same


def test_forecast_matches_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same(ad_inventory_forecast(spark, root), root, sql_text("ad_inventory_forecast"))


def test_a_day_is_judged_by_its_own_weekday(spark):
    first = dt.date(2025, 6, 2)  # a Monday
    # Made-up impressions of one article on the five Mondays before, newest first, and on one Sunday.
    views = [(1, dt.datetime.combine(first - dt.timedelta(7 * week), dt.time(23, 59)), n)
             for week, n in enumerate((50, 30, 20, 40, 10), start=1)]
    views += [(1, dt.datetime(2025, 6, 1), 8), (1, None, 1000), (1, dt.datetime(2025, 6, 2), 1000), (9, views[0][1], 1000)]
    pageviews = spark.createDataFrame(views, "article_id long, viewed_at timestamp_ntz, ad_impressions long")
    articles = spark.createDataFrame([(1, "News"), (2, None)], "article_id long, section string")
    found = {(row.section, row.day): tuple(row)[2:] for row in inventory_forecast(pageviews, articles, first).collect()}
    assert len(found) == 14
    assert found.pop(("News", first)) == (35, 20, 25, 50)
    assert found.pop(("News", dt.date(2025, 6, 8))) == (2, 0, 0, 8)
    assert set(found.values()) == {(0, 0, 0, 0)}
