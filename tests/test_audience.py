import datetime as dt

import pytest

from inkwell.plans import audience, sql_text
from tests.oracle import duck


def within(estimate, exact, rel=0.05, small=40, absolute=2):
    if exact < small:
        return abs(estimate - exact) <= absolute
    return abs(estimate - exact) <= rel * exact


def test_top_k_with_many_buckets_and_few_rows(spark):
    rows = [("a", i, 100 - i) for i in range(30)] + [(None, 99, 5), ("b", 1, 1)]
    df = spark.createDataFrame(rows, "section string, article_id bigint, pageviews bigint")
    from pyspark.sql import functions as F
    from inkwell.operators.approx import top_k_per_group
    out = top_k_per_group(df, ["section"], [F.col("pageviews").desc(), F.col("article_id")], 3,
                          tiebreak="article_id").collect()
    got = sorted((r.section or "", r["rank"], r.article_id) for r in out)
    assert got == [("", 1, 99), ("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 1, 1)]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_approx_readers_within_tolerance(spark, root_name):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    got = {r.article_id: (r.pageviews, r.approx_unique_readers)
           for r in audience.approx_unique_readers_by_article(spark, root).collect()}
    exact = duck(root, "SELECT article_id, count(*) AS n, count(DISTINCT reader_id) AS r "
                       "FROM raw_pageviews WHERE article_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    good = 0
    for rec in exact.itertuples():
        n, est = got[rec.article_id]
        assert n == rec.n and est >= 0
        good += within(est, rec.r)
    assert good >= 0.95 * len(exact)


def test_daily_reach_within_tolerance(spark, sf01):
    got = {(r.view_date, r.section): (r.pageviews, r.approx_readers)
           for r in audience.approx_daily_reach_by_section(spark, sf01).collect()}
    exact = duck(sf01, "SELECT CAST(p.viewed_at AS DATE) AS d, a.section AS s, count(*) AS n, "
                       "count(DISTINCT p.reader_id) AS r FROM raw_pageviews p "
                       "JOIN raw_articles a ON p.article_id = a.article_id GROUP BY 1, 2")
    assert len(got) == len(exact)
    good = 0
    for rec in exact.itertuples():
        d = None if rec.d is None or str(rec.d) == "NaT" else rec.d.date()
        s = rec.s if isinstance(rec.s, str) else None
        n, est = got[(d, s)]
        assert n == rec.n
        good += within(est, rec.r)
    assert good >= 0.95 * len(exact)


def test_quantiles_within_rank_tolerance(spark, sf01):
    got = {r.section: r for r in audience.approx_engaged_seconds_quantiles(spark, sf01).collect()}
    values = duck(sf01, "SELECT a.section AS s, p.engaged_seconds AS v FROM raw_pageviews p "
                        "JOIN raw_articles a ON p.article_id = a.article_id "
                        "WHERE p.engaged_seconds IS NOT NULL")
    groups = {}
    for rec in values.itertuples():
        groups.setdefault(rec.s if isinstance(rec.s, str) else None, []).append(rec.v)
    assert set(groups) == set(got)
    for section, vals in groups.items():
        vals.sort()
        row = got[section]
        assert row.views_counted == len(vals)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            import math
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            rank_lo = sum(1 for v in vals if v < est)
            rank_hi = sum(1 for v in vals if v <= est)
            target = math.ceil(q * len(vals))
            ok_rank = rank_lo - 0.01 * len(vals) <= target <= rank_hi + 0.01 * len(vals)
            assert ok_rank or abs(est - exact) <= 0.05 * abs(exact)


def test_cube_counts_ids_once_without_multiplying_views(spark):
    month = dt.datetime(2025, 5, 3, 12)
    views = spark.createDataFrame(
        [(1, 7, "a", month, "mobile", None, 5), (2, 7, "a", month, "mobile", "search", None), (1, 8, "b", month, "desktop", None, 1),
         (1, None, None, None, "mobile", None, None), (3, 9, "c", month, "mobile", None, 1), (None, 9, "c", month, "mobile", None, 1)],
        "article_id long, reader_id long, session_id string, viewed_at timestamp_ntz, device_type string, traffic_source string, "
        "engaged_seconds long")
    articles = spark.createDataFrame([(1, "news"), (2, None)], "article_id long, section string")
    cube = audience.audience_cube_of(views, articles)
    got = {tuple(row)[:5]: tuple(row)[5:] for row in cube.collect()}
    assert got["", None, None, None, None] == (4, 2, 2, 6)
    assert got["device_type", None, None, "mobile", None] == (3, 1, 1, 5)
    assert got["section", None, None, None, None] == (1, 1, 1, None)
    assert got["view_month", None, None, None, None] == (1, 0, 0, None)
    assert got["traffic_source", None, None, None, None] == (3, 2, 2, 6)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    assert audience.audience_cube_of(views.limit(0), articles).count() == 0
