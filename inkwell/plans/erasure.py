"""Erasure of readers from the stored raw tables and from every mart built on them.

The raw tables that name readers and the marts are stored together as a release,
one folder.  An erasure writes the next release without the readers who asked for
it, and only then removes the earlier one.  A run that fails midway leaves the old
release complete and current.  Requests are best taken together, as readers of
one day are spread over all files and each erasure writes every table anew.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.plans.build import model_graph
from inkwell.plans.clock import REPORT_CLOCK
from inkwell.sources import RawTables
from inkwell.sources.store import VersionedTable, _children, _jvm_fs

READER_TABLES = ("raw_readers", "raw_pageviews", "raw_subscriptions", "raw_newsletter_sends", "raw_paywall_events",
                 "raw_regional_sends")
MARTS = ("fct_article_performance", "dim_readers", "rpt_daily_content_performance", "rpt_reader_acquisition_funnel",
         "rpt_ad_campaign_performance", "rpt_subscription_revenue_daily")
RECORD_SCHEMA = "release string, resource string, row_count bigint"


class ReaderReleases:
    """The releases of one folder; articles and campaigns name no readers and stay where they lie."""

    def __init__(self, spark: SparkSession, folder: str, articles: DataFrame, campaigns: DataFrame,
                 clock: dt.datetime = REPORT_CLOCK):
        self.spark, self.folder, self.clock = spark, folder, clock
        self.articles, self.campaigns = articles, campaigns
        self.record = VersionedTable(spark, os.path.join(folder, "record"))
        self._made: set[str] = set()

    def current(self) -> str | None:
        """The name of the current release; None before the first."""
        return self.record.read().first().release if self.record.exists() else None

    def read(self, resource: str) -> DataFrame:
        """A raw table or mart of the current release."""
        return self.spark.read.parquet(os.path.join(self.folder, self.current(), resource))

    def publish(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Store the ``READER_TABLES`` and the marts built from them as the current release; count the rows of each.

        Earlier releases made through this object are removed, so DataFrames that read them end here.
        """
        release, counts = f"release-{uuid.uuid4().hex[:12]}", []
        self._made.add(release)

        def stored(name: str, rows: DataFrame) -> DataFrame:
            path = os.path.join(self.folder, release, name)
            rows.write.parquet(path)
            kept = self.spark.read.parquet(path)
            counts.append((release, name, kept.count()))
            return kept

        kept = {name: stored(name, tables[name]) for name in READER_TABLES}
        raw = RawTables(articles=self.articles, campaigns=self.campaigns, readers=kept["raw_readers"],
                        pageviews=kept["raw_pageviews"], subscriptions=kept["raw_subscriptions"],
                        sends=kept["raw_newsletter_sends"], paywall=kept["raw_paywall_events"])
        built: dict[str, DataFrame] = {}
        for node in model_graph(self.spark, raw, self.clock.date(), self.clock):
            rows = node.build(built)
            built[node.name] = stored(node.name, rows) if node.name in MARTS else rows
        self.record.write(self.spark.createDataFrame(counts, RECORD_SCHEMA).coalesce(1))
        for earlier in self._made - {release}:
            fs, path = _jvm_fs(self.spark, os.path.join(self.folder, earlier))
            fs.delete(path, True)
        self._made = {release}
        return self.record.read()

    def superseded(self) -> list[str]:
        """Releases of other runs that aren't current.  They may hold erased readers, and their owner must remove them."""
        current = self.current()
        return sorted(name for name in _children(self.spark, self.folder)
                      if name.startswith("release-") and name != current)

    def erase(self, requests: DataFrame) -> DataFrame:
        """Publish the current tables without every row whose ``reader_id`` is in ``requests``.

        Returns ``resource, rows_before, rows_after``.  Rows without a reader stay, and so do repeated rows of others.
        """
        before = self.record.read().select("resource", F.col("row_count").alias("rows_before"))
        tables = {name: self.read(name) for name in READER_TABLES}
        # Every table is checked against the requests, which are worked out once.  No table may hold them, so they are cached.
        requests = requests.select("reader_id").distinct().persist()
        try:
            after = self.publish({name: rows.join(requests, "reader_id", "left_anti").select(rows.columns)
                                  for name, rows in tables.items()})
        finally:
            requests.unpersist()
        return before.join(after.select("resource", F.col("row_count").alias("rows_after")), "resource")
