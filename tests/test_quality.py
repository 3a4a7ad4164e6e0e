import datetime as dt
import os

from inkwell.operators.quality import (null_rows, orphan_rows,
                                       out_of_bounds_rows, repeated_tuples, repeated_values,
                                       unlisted_values)
from inkwell.plans import build
from inkwell.plans.checks import DECLARED_TESTS, freshness_at, quality_report_of
from inkwell.plans.tables import Staged
from tests.hand_case import hand_tables


def frame(spark):
    # Made-up rows with NULLs, repeats, off-list spellings and out-of-range values.
    return spark.createDataFrame(
        [(1, "News", 5, None), (1, "news", -1, 2), (2, None, 101, 2), (None, " News", 50, 3)],
        "id bigint, section string, price bigint, parent bigint")


def test_each_check_kind_fails_on_bad_rows(spark):
    df = frame(spark)
    assert null_rows(df, "id").count() == 1
    assert [r.id for r in repeated_values(df, "id").collect()] == [1]
    assert sorted(r.section for r in unlisted_values(df, "section", ["News"]).collect()) == \
        [" News", "news"]
    parents = spark.createDataFrame([(2,)], "pid bigint")
    assert [r.parent for r in orphan_rows(df, "parent", parents, "pid").collect()] == [3]
    assert sorted(r.price for r in out_of_bounds_rows(df, "price", 0, 100).collect()) == [-1, 101]
    assert repeated_tuples(df.select("parent"), ["parent"]).count() == 1
    nulls = spark.createDataFrame([(None,), (None,)], "k string")
    assert repeated_tuples(nulls, ["k"]).collect()[0].occurrences == 2


def test_clean_rows_pass(spark):
    df = spark.createDataFrame([(1, "News", 5), (2, "News", 100)], "id bigint, section string, price bigint")
    assert null_rows(df, "id").count() == 0
    assert repeated_values(df, "id").count() == 0
    assert unlisted_values(df, "section", ["News"]).count() == 0
    assert out_of_bounds_rows(df, "price", 0, 100).count() == 0


def test_freshness_boundaries(spark):
    newest = dt.datetime(2025, 5, 31, 12, 0, 0)
    df = spark.createDataFrame([(newest,)], "viewed_at timestamp_ntz")
    cases = [(dt.timedelta(hours=2), "pass"), (dt.timedelta(hours=2, seconds=1), "warn"),
             (dt.timedelta(days=1), "warn"), (dt.timedelta(days=1, seconds=1), "error")]
    for delta, status in cases:
        row = freshness_at(df, newest + delta).collect()[0]
        assert row.status == status, delta
    empty = spark.createDataFrame([(None,)], "viewed_at timestamp_ntz")
    row = freshness_at(empty, newest).collect()[0]
    assert row.max_loaded_at is None and row.age_seconds is None and row.status == "error"


def test_hand_case_report_covers_every_declared_test(spark):
    raw = hand_tables(spark)
    outcome, built = build.run_build(spark, raw, os.path.join(
        build.job_folder(spark, "hand_build"), "models"), as_of=dt.date(2024, 4, 1),
        skip_failed=False)
    report = quality_report_of(built)
    rows = report.collect()
    assert len(rows) == len(DECLARED_TESTS) == 102
    failing = {(r.model, r.column_name, r.test) for r in rows if r.status == "fail"}
    assert failing == set()
    assert all(r.failures >= 0 for r in rows)


def test_full_build_on_dirty_tables(spark, sf01):
    outcome = {r.model: r for r in build.full_build(spark, sf01).collect()}
    assert len(outcome) == 16
    staged = Staged.load(spark, sf01)
    assert outcome["stg_pageviews"].row_count == staged.pageviews.count()
    for name, r in outcome.items():
        if r.status == "skipped":
            assert r.row_count is None and r.failed_tests is None


def test_full_build_matches_sql(spark, sf01, odd):
    from inkwell.plans import sql_text
    from tests.oracle import assert_same
    for root in (sf01, odd):
        assert_same(build.full_build(spark, root), root, sql_text("full_build"))


def test_warnings_block_no_model(spark, sf001):
    outcome = {r.model: r for r in build.full_build_with_severity(spark, sf001).collect()}
    errors = {r.model: r for r in build.full_build(spark, sf001).collect()}
    assert outcome["stg_pageviews"].failed_tests == 0
    assert outcome["stg_pageviews"].warned_tests == errors["stg_pageviews"].failed_tests > 0
    assert {name for name, r in errors.items() if r.status == "skipped"}
    assert outcome["fct_article_performance"].status == outcome["dim_readers"].status == "built"
    for name, r in errors.items():
        if r.status == "built":
            assert outcome[name].row_count == r.row_count
