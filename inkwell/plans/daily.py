"""The daily production run, which rebuilds only what changed sources reach.

Each run records the version of every raw table it read and how every model
came out.  The next run compares versions, and rebuilds and tests the models that
read a changed table directly or through other models.  All others keep their
stored results.  The record is written last, so a run that was cut off counts as
not done and the next one catches up.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from inkwell.plans import staging
from inkwell.plans.build import FAILURE_SCHEMA, Node, failed_tests, known_dirty, model_graph
from inkwell.plans.checks import freshness_at
from inkwell.plans.engagement import article_performance
from inkwell.plans.incremental import FACT_KEY, lookback_cutoff, merge_fresh
from inkwell.plans.ingest import DEMO_BATCH_ID, DEMO_CLOCK, ingest_demo_batch, stored_pageviews
from inkwell.sources import RAW_TABLES, RawTables
from inkwell.sources.buckets import BucketedTable
from inkwell.sources.raw import file_version
from inkwell.sources.store import VersionedTable, job_folder

FACT = "fct_article_performance"
RUN_SCHEMA = "run int, resource string, status string, row_count bigint, passed boolean, version string"


def reached(nodes: Iterable[Node], changed: set[str]) -> set[str]:
    """The models that read a changed raw table, directly or through other models."""
    found = set(changed)
    for node in nodes:  # in dependency order
        if node.source in changed or not found.isdisjoint(node.inputs):
            found.add(node.name)
    return found - changed


class DailyRuns:
    """The runs of one production folder: its stored models, freshness, failed tests and record of runs."""

    def __init__(self, spark: SparkSession, folder: str, warn_only: Callable[[Row], bool] = known_dirty):
        self.spark, self.folder, self.warn_only = spark, folder, warn_only
        self.record, self.freshness, self.failures = (
            VersionedTable(spark, os.path.join(folder, name)) for name in ("runs", "freshness", "failed_tests"))

    def table(self, node: Node) -> VersionedTable | BucketedTable:
        """Where a model is stored; the article fact takes upserts."""
        path = os.path.join(self.folder, node.name)
        return BucketedTable(self.spark, path, FACT_KEY) if node.name == FACT else VersionedTable(self.spark, path)

    def _build(self, node: Node, built: dict[str, DataFrame], clock: dt.datetime) -> DataFrame:
        if node.keep == "view":
            return staging.publish_view(node.build(built), node.name)
        table = self.table(node)
        if node.name == FACT and table.exists():
            articles = built["stg_articles"].where(F.col("published_at") >= lookback_cutoff(table.read()))
            return merge_fresh(table, article_performance(articles, built["int_article_engagement"], clock))
        table.write(node.build(built))
        return table.read()

    def run(self, raw: RawTables, versions: dict[str, str], clock: dt.datetime) -> DataFrame:
        """Run once over raw tables of the given ``versions``; return the record of this run.

        It has one row for each raw table and model: ``run, resource, status,
        row_count, passed, version``.  The status of ``raw_pageviews`` is its
        freshness, which stops nothing.  A model is ``built``, ``reused`` or, where
        one that it reads was skipped or failed an error test, ``skipped``.
        """
        number = (self.record.current_version() or 0) + 1
        before = {row.resource: row for row in self.record.read().collect()} if number > 1 else {}
        self.freshness.write(freshness_at(raw.pageviews, clock))
        fresh = self.freshness.read().first().status
        nodes = model_graph(self.spark, raw, clock.date(), clock)
        changed = {name for name, version in versions.items() if name not in before or before[name].version != version}
        again = reached(nodes, changed) | {node.name for node in nodes if node.name not in before}
        rows = [(number, name, fresh if name == "raw_pageviews" else "changed" if name in changed else "unchanged",
                 raw.pageviews.count() if name == "raw_pageviews" else None, None, version)
                for name, version in versions.items()]
        built, passed, failures = {}, set(), []
        for node in nodes:
            if node.name not in again:
                status, count, good = ("skipped" if before[node.name].status == "skipped" else "reused",
                                       before[node.name].row_count, before[node.name].passed)
                if status == "reused":
                    built[node.name] = (self._build(node, built, clock) if node.keep == "view"
                                        else self.table(node).read())
            elif not passed.issuperset(node.inputs):
                status, count, good = "skipped", None, False
            else:
                built[node.name] = result = self._build(node, built, clock)
                found = failed_tests(node.name, built)
                failures += [(*failure, "warn" if self.warn_only(failure) else "error") for failure in found]
                status, count, good = "built", result.count(), all(map(self.warn_only, found))
            if good:
                passed.add(node.name)
            rows.append((number, node.name, status, count, good, None))
        self.failures.write(self.spark.createDataFrame(failures, FAILURE_SCHEMA))
        self.record.write_version(self.spark.createDataFrame(rows, RUN_SCHEMA), number)
        return self.record.read()


def state_aware_daily_run(spark: SparkSession, root: str, clock: dt.datetime = DEMO_CLOCK) -> DataFrame:
    """A full daily run, then a second one after a batch of page views came in: how each resource came out.

    One row per run for the page views, with their freshness, and for each model.
    """
    folder = job_folder(spark, "state_aware_daily_run")
    pageviews = stored_pageviews(spark, root, folder)
    files = {name: file_version(spark, root, name) for name in RAW_TABLES if name != "raw_pageviews"}
    runs, found = DailyRuns(spark, os.path.join(folder, "production")), []
    for number in (1, 2):
        if number == 2:
            ingest_demo_batch(pageviews, DEMO_BATCH_ID, clock)
        raw = RawTables.load(spark, root).replace(pageviews=pageviews.read())
        found.append(runs.run(raw, files | {"raw_pageviews": str(pageviews.current_version())}, clock))
    return found[0].union(found[1]).where("resource not like 'raw_%' or resource = 'raw_pageviews'").select(
        "run", "resource", "status", "row_count")
