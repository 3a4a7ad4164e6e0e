"""Data-quality tests as DataFrame operations.

Every row-level test returns the offending rows (a lazy DataFrame that must
be empty to pass); ``*_failures`` variants return a failure count as a
one-row aggregate so many tests can be unioned into one report.  Counts
use built-in aggregates only (partial aggregation before any shuffle), and
parent lookups are left-anti joins, never collected key lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- offending rows -----------------------------------------------------------------------

def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unlisted_values(df: DataFrame, column: str, accepted: Sequence[object]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (exact match), with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with an equal ``field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def out_of_bounds_rows(df: DataFrame, column: str, low: object = None,
                       high: object = None) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds; NULL passes."""
    return df.where(outside(column, low, high))


def outside(column: str | Column, low: object = None, high: object = None) -> Column:
    """True where the value is below ``low`` or above ``high``; NULL values give false."""
    c = _c(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return F.coalesce(cond, F.lit(False))


def repeated_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each tuple of ``columns`` held by more than one row (NULLs compare equal)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


# ---- failure counts -----------------------------------------------------------------------

def count_rows(df: DataFrame) -> DataFrame:
    """A one-row frame holding the row count of ``df`` as ``failures``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


# ---- freshness ----------------------------------------------------------------------------

WARN_AFTER_SECONDS = 2 * 3600
ERROR_AFTER_SECONDS = 24 * 3600


def freshness_status(max_loaded_at: Column, checked_at: Column,
                     warn_after_seconds: int = WARN_AFTER_SECONDS,
                     error_after_seconds: int = ERROR_AFTER_SECONDS) -> tuple[Column, Column]:
    """Age in whole seconds and 'pass' / 'warn' / 'error' of the newest load time at a clock.

    An unknown newest time (empty or all-NULL source) is an error.  Exactly at
    a limit still passes that limit.
    """
    age = F.timestamp_diff("SECOND", max_loaded_at, checked_at).cast("bigint")
    status = (F.when(age.isNull(), "error")
              .when(age > error_after_seconds, "error")
              .when(age > warn_after_seconds, "warn")
              .otherwise("pass"))
    return age, status
