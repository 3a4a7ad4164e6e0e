"""Erasure of readers, compared with the marts that plain SQL builds over tables without them."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from inkwell.plans import erasure, sql_text
from inkwell.plans.erasure import READER_TABLES, ReaderReleases
from inkwell.sources import read_raw

ERASED = "reader_id % 20 = 0"


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {name: spark.read.parquet(os.path.join(odd, f"{name}.parquet")) for name in READER_TABLES}


@pytest.fixture
def releases(spark, odd, tables, tmp_path):
    found = ReaderReleases(spark, str(tmp_path / "publisher"), read_raw(spark, odd, "raw_articles"),
                           read_raw(spark, odd, "raw_ad_campaigns"))
    found.publish(tables)
    return found


@pytest.fixture
def only_tables(monkeypatch):
    """Releases without marts, for tests of how releases follow each other."""
    monkeypatch.setattr(erasure, "model_graph", lambda *args: [])


@pytest.fixture(scope="module")
def requests(tables):
    # Requests may repeat and may name nobody; a missing id erases no rows.
    rows = tables["raw_pageviews"].select("reader_id")
    for name in READER_TABLES:
        rows = rows.union(tables[name].select("reader_id"))
    return rows.where(f"{ERASED} or reader_id is null")


def counts(df):
    return {row.resource: (row.rows_before, row.rows_after) for row in df.collect()}


def test_a_failed_erasure_leaves_the_old_release_and_a_later_one_removes_both(only_tables, releases, requests, monkeypatch):
    release, readers = releases.current(), releases.read("raw_readers").count()
    with monkeypatch.context() as patched:
        patched.setattr(releases.record, "write", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.erase(requests)
    assert releases.current() == release and releases.read("raw_readers").count() == readers
    assert len(releases.superseded()) == 1
    releases.erase(requests)
    assert releases.superseded() == [] and releases.read("raw_readers").count() < readers


def test_releases_of_other_runs_are_named_but_not_removed(only_tables, spark, releases, requests):
    release = releases.current()
    later = ReaderReleases(spark, releases.folder, releases.articles, releases.campaigns)
    later.erase(requests)
    assert later.superseded() == [release]


def test_requests_are_worked_out_once_for_all_tables(only_tables, spark, releases):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    releases.erase(spark.range(500).select(F.col("id").alias("reader_id")).mapInArrow(counted, "reader_id long"))
    assert seen.value == 500
