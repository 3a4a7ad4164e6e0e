"""Version history of tables that only keep their current state.

Each extract of such a table is compared with the current versions stored so
far.  Rows that are new or differ become versions valid from the extract's day,
and the versions they replace end that day.  A key missing from an extract keeps
its current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.sources.store import VersionedTable


def with_extract(history: DataFrame, extract: DataFrame, key: str, taken_on: dt.date) -> DataFrame:
    """``history`` brought up to date with an extract that holds one row per ``key``.

    Values are compared exactly, NULL being equal to NULL, so the same extract
    applied again adds nothing.
    """
    day = F.lit(taken_on)
    current = history.where(F.col("valid_to").isNull()).select(extract.columns)
    known = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in extract.columns]
    changed = extract.alias("new").join(current.alias("old"), known, "left_anti")
    replaced = changed.select(key, F.lit(True).alias("_replaced"))
    ended = F.when(F.col("valid_to").isNull() & F.col("_replaced"), day).otherwise(F.col("valid_to"))
    kept = history.join(replaced, key, "left").withColumn("valid_to", ended).select(history.columns)
    return kept.unionByName(first_versions(changed, taken_on))


def first_versions(extract: DataFrame, taken_on: dt.date) -> DataFrame:
    """All rows of an extract as versions valid from its day on."""
    return extract.select("*", F.lit(taken_on).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))


def record_extract(table: VersionedTable, extract: DataFrame, key: str, taken_on: dt.date) -> DataFrame:
    """Bring the stored history up to date; the previous state stays readable until the new one is complete."""
    table.write(with_extract(table.read(), extract, key, taken_on) if table.exists()
                else first_versions(extract, taken_on))
    return table.read()
