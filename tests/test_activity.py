"""Active readers, the audience cube and reading by plan against their SQL; state that any period is served from."""

import datetime as dt

import pytest

from inkwell.plans import activity, audience, bridge, recirculation, sql_text, subscriptions
from inkwell.plans.tables import Staged
from tests.oracle import assert_same

JOBS = [activity.active_readers_by_section, audience.audience_cube, subscriptions.reading_by_plan_in_force,
        recirculation.article_recirculation, bridge.subscription_revenue_bridge]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_against_sql(spark, sf001, sf01, odd, job):
    for root in (sf001, sf01, odd):
        assert_same(job(spark, root), root, sql_text(job.__name__))


def test_later_days_change_no_earlier_row(spark, sf001):
    staged = Staged.load(spark, sf001)
    found = activity.active_days(staged.pageviews, staged.articles)
    until = dt.date(2025, 4, 10)
    whole = activity.rolling_readers(found).where(f"activity_date <= date '{until}'")
    part = activity.rolling_readers(found.where(f"activity_date <= date '{until}'"))
    assert sorted(map(str, whole.collect())) == sorted(map(str, part.collect())) and part.count()
    assert activity.rolling_readers(found.limit(0)).count() == 0


def test_the_latest_of_several_subscriptions_counts(spark):
    day = lambda n: dt.date(2025, 1, n)
    subs = spark.createDataFrame(
        [(1, 1, day(1), None, "A"), (2, 1, day(5), day(6), "B"), (3, 1, day(5), day(5), "C"), (4, 1, day(9), day(8), "D"),
         (5, None, day(1), None, "E"), (6, 2, None, None, "F")],
        "subscription_id long, reader_id long, started_at date, ended_at date, plan_name string")
    views = spark.createDataFrame([(1, dt.datetime(2025, 1, n, 12)) for n in (4, 5, 6, 7, 9)] + [(2, None), (None, None)],
                                  "reader_id long, viewed_at timestamp_ntz")
    got = {row.day.day: row.plan_name for row in subscriptions.subscriptions_at_views(views, subs).collect()}
    assert got == {4: "A", 5: "C", 6: "B", 7: "A", 9: "A"}


def test_bridge_adds_up(spark, sf01):
    rows = bridge.subscription_revenue_bridge(spark, sf01).orderBy("report_month").collect()
    for before, row in zip([None, *rows], rows):
        assert row.opening_gbp + sum(row[2:7]) == row.closing_gbp
        assert row.opening_gbp == (before.closing_gbp if before else 0)
    assert any(row.churned_gbp < 0 for row in rows) and any(row.new_gbp > 0 for row in rows)


def test_steps_add_up(spark, sf001):
    steps = recirculation.article_recirculation(spark, sf001)
    pageviews = Staged.load(spark, sf001).pageviews.where("viewed_at is not null and article_id is not null")
    ends = steps.where("next_article_id is null").groupBy().sum("views").first()[0]
    assert ends == pageviews.select("session_id").where("session_id is not null").distinct().count()
    assert steps.groupBy("article_id").sum("share_of_views").where("abs(`sum(share_of_views)` - 1) > 1e-9").count() == 0
