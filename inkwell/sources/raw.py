"""Reading the raw tables.

A raw table lives at ``<root>/<name>.parquet`` (a file or a folder of
parts).  Reading applies the declared schema, so Parquet column pruning and
filter pushdown reach the scan and a drifted file fails instead of being
silently re-typed.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from inkwell.sources.schemas import RAW_SCHEMAS
from inkwell.sources.store import _jvm_fs


def raw_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def file_version(spark: SparkSession, root: str, name: str) -> str:
    """A hash that changes whenever the files of a raw table do: their names, sizes or times of writing."""
    fs, path = _jvm_fs(spark, raw_path(root, name))
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toUri().getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()


@dataclass(frozen=True)
class RawTables:
    """The seven raw tables of one load, as lazy DataFrames."""

    articles: DataFrame
    readers: DataFrame
    pageviews: DataFrame
    subscriptions: DataFrame
    campaigns: DataFrame
    sends: DataFrame
    paywall: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            articles=read_raw(spark, root, "raw_articles"),
            readers=read_raw(spark, root, "raw_readers"),
            pageviews=read_raw(spark, root, "raw_pageviews"),
            subscriptions=read_raw(spark, root, "raw_subscriptions"),
            campaigns=read_raw(spark, root, "raw_ad_campaigns"),
            sends=read_raw(spark, root, "raw_newsletter_sends"),
            paywall=read_raw(spark, root, "raw_paywall_events"),
        )

    def replace(self, **changes: DataFrame) -> "RawTables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return RawTables(**values)
