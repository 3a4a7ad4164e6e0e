"""Retention of readers by signup month and acquisition channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import month_start, safe_divide
from inkwell.plans.tables import Staged
from inkwell.sources.store import store_as


def months_apart(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def cohort_retention(readers: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Readers of each signup cohort who viewed anything k months after they signed up.

    Views are reduced to one row per reader and month first, so a heavy reader
    weighs no more than any other in the join.
    """
    cohorts = (readers.where(F.col("signup_date").isNotNull())
               .select("reader_id", month_start("signup_date").alias("signup_month"), "acquisition_channel"))
    months = (pageviews.where(F.col("reader_id").isNotNull() & F.col("viewed_at").isNotNull())
              .select("reader_id", month_start("viewed_at").alias("view_month")).distinct())
    active = (cohorts.join(months, "reader_id")
              .withColumn("months_since_signup", months_apart(F.col("signup_month"), F.col("view_month")))
              .where("months_since_signup >= 0")
              .groupBy("signup_month", "acquisition_channel", "months_since_signup")
              .agg(F.count(F.lit(1)).alias("active_readers")))
    sizes = (cohorts.groupBy(F.col("signup_month").alias("cohort_month"), F.col("acquisition_channel").alias("channel"))
             .agg(F.count(F.lit(1)).alias("cohort_readers")))
    same_cohort = ((F.col("signup_month") == F.col("cohort_month"))
                   & F.col("acquisition_channel").eqNullSafe(F.col("channel")))
    return active.join(sizes, same_cohort).select(
        "signup_month", "acquisition_channel", "months_since_signup", "cohort_readers", "active_readers",
        safe_divide(F.col("active_readers"), F.col("cohort_readers")).alias("retention_rate"))


def reader_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many readers of each signup month and channel still read in later months."""
    staged = Staged.load(spark, root)
    return store_as(cohort_retention(staged.readers, staged.pageviews), "reader_retention_by_cohort")
