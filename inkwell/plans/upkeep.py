"""Engagement totals of articles, kept current from changed page views instead of being rebuilt.

Sums follow from the rows that a new version of the page views added and
removed.  Exact readers need to know who else still reads: a second table holds
how many views each reader has of each article, and a reader counts as long as
it has a row there.  A record of the versions that belong together is written
last, so an update that was cut off is simply done again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.sources.buckets import BucketedTable
from inkwell.sources.store import VersionedTable

TOTALS = ["pageviews", "unique_readers", "engaged_seconds", "delivered_ad_impressions"]
VIEW_COLUMNS = ["article_id", "reader_id", "engaged_seconds", "ad_impressions"]
RECORD = "pageviews bigint, readers bigint, totals bigint"


def summed_changes(changes: DataFrame) -> DataFrame:
    """What added and removed views do to each article's sums; its readers are left at 0."""
    times = lambda name: F.sum(F.coalesce(name, F.lit(0)) * F.col("change"))
    return changes.groupBy("article_id").agg(
        F.sum("change").alias("pageviews"), F.lit(0).cast("bigint").alias("unique_readers"),
        times("engaged_seconds").alias("engaged_seconds"), times("ad_impressions").alias("delivered_ad_impressions"))


def only_readers(readers: DataFrame) -> DataFrame:
    """Counts ``article_id, unique_readers`` with all other totals at 0."""
    return readers.select("article_id", *(F.col(name) if name == "unique_readers" else F.lit(0).cast("bigint").alias(name)
                                          for name in TOTALS))


def added_up(*totals: DataFrame) -> DataFrame:
    """Totals and changes to them, added up by article; articles without views are left out."""
    every = totals[0]
    for more in totals[1:]:
        every = every.unionByName(more)
    return every.groupBy("article_id").agg(*(F.sum(name).alias(name) for name in TOTALS)).where("pageviews != 0")


def differing_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Articles of which a total differs: ``article_id`` and each total ``_before`` and ``_after``, 0 if missing."""
    sides = [df.select("article_id", *(F.when(F.lit(side == own), F.col(name)).otherwise(0).alias(f"{name}_{side}")
                                       for name in TOTALS for side in ("before", "after")))
             for own, df in (("before", before), ("after", after))]
    names = [name for name in sides[0].columns if name != "article_id"]
    joined = sides[0].union(sides[1]).groupBy("article_id").agg(*(F.sum(name).alias(name) for name in names))
    differs = F.lit(False)
    for name in TOTALS:
        differs = differs | (F.col(f"{name}_before") != F.col(f"{name}_after"))
    return joined.where(differs)


class EngagementTotals:
    """The stored totals of one page-view table, and how to bring them up to date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.readers = BucketedTable(spark, os.path.join(folder, "readers"), ("article_id", "reader_id"))
        self.totals, self.changed, self.record = (
            VersionedTable(spark, os.path.join(folder, name)) for name in ("totals", "changed_views", "record"))

    def _stored(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.totals.version_path(version))

    def _record(self, pageviews: int) -> None:
        row = (pageviews, self.readers.current_version(), self.totals.current_version())
        self.record.write(self.spark.createDataFrame([row], RECORD))

    def build(self, pageviews: BucketedTable) -> DataFrame:
        """Store the totals of all page views and what later updates need; return the totals."""
        version = pageviews.current_version()
        views = pageviews.read(version=version)
        self.readers.write(views.where("reader_id is not null").groupBy("article_id", "reader_id")
                           .agg(F.count(F.lit(1)).alias("views")))
        readers = self.readers.read().groupBy("article_id").agg(F.count(F.lit(1)).alias("unique_readers"))
        self.totals.write(added_up(summed_changes(views.withColumn("change", F.lit(1))), only_readers(readers)))
        self._record(version)
        return self.totals.read()

    def update(self, pageviews: BucketedTable) -> DataFrame:
        """Bring the stored totals up to the current page views; return what differs, by article."""
        known, version = self.record.read().first(), pageviews.current_version()
        self.changed.write(pageviews.changes(known.pageviews, VIEW_COLUMNS))
        changes = self.changed.read()
        pairs = (changes.where("reader_id is not null").groupBy("article_id", "reader_id")
                 .agg(F.sum("change").alias("views")).where("views != 0"))
        touched = self.readers.touched(pairs)
        self.readers.replace(touched, self.readers.read(touched, known.readers).union(pairs)
                             .groupBy("article_id", "reader_id").agg(F.sum("views").alias("views")).where("views > 0"),
                             base=known.readers)
        # A pair that is new or gone is a reader won or lost; all others cancel out.
        readers = (self.readers.changes(known.readers, ["article_id", "reader_id"]).groupBy("article_id")
                   .agg(F.sum("change").alias("unique_readers")))
        self.totals.write(added_up(self._stored(known.totals), summed_changes(changes), only_readers(readers)))
        self._record(version)
        return differing_totals(self._stored(known.totals), self.totals.read())
