"""Gap-based sessionisation as interval merging.

Each view opens the interval [t, t + gap); a session is a maximal run of
overlapping intervals, so a view ``gap`` or more after the previous one
starts a new session.  Merging runs in two levels so that no single task
sees all views of one reader: intervals that start in the same time slot of
length ``gap`` always overlap, so a plain aggregate makes them one without sorting
them; then the islands of all slots are merged per reader.  Merging
is associative, so the result equals merging all views at once.

Islands that were merged before are few for each reader, at most one for each ``gap`` of time,
so those of several batches are sorted and merged directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTALS = ["pageviews", "engaged_seconds", "seconds_counted"]


def merge_islands(intervals: DataFrame, *partition: str) -> DataFrame:
    """Merge overlapping [session_start, session_end) intervals within ``partition`` in one level.

    It suits islands of earlier merges; views come in too many rows for each reader.
    Every step follows the order of one sort.  The last interval of a session has the running
    totals at its end, from which those at the end of the session before are taken off.
    """
    order = Window.partitionBy(*partition).orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("session_start") >= F.max("session_end").over(before), F.lit(True))
    running = intervals.withColumn("_opens", opens).withColumns({
        "_start": F.max(F.when(F.col("_opens"), F.col("session_start"))).over(upto),
        "_end": F.max("session_end").over(upto),
        "_closes": F.coalesce(F.lead("_opens").over(order), F.lit(True)),
        **{f"_{name}": F.coalesce(F.sum(name).over(upto), F.lit(0)) for name in TOTALS}})
    return running.where("_closes").select(
        *partition, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"),
        *[(F.col(f"_{name}") - F.lag(f"_{name}", 1, 0).over(order)).alias(name) for name in TOTALS])


def view_intervals(views: DataFrame, key: str, ts: str, gap_minutes: int,
                   seconds: str = "engaged_seconds") -> DataFrame:
    """One unit interval [t, t + gap) per view with a known key and time (repeats count)."""
    return (views.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .select(F.col(key), F.col(ts).alias("session_start"),
                    (F.col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
                    .alias("session_end"),
                    F.lit(1).cast("bigint").alias("pageviews"),
                    F.col(seconds).cast("bigint").alias("engaged_seconds"),
                    F.when(F.col(seconds).isNotNull(), 1).otherwise(0).cast("bigint")
                    .alias("seconds_counted")))


def merge_intervals(intervals: DataFrame, *keys: str, gap_minutes: int) -> DataFrame:
    """Merge session intervals (or islands) per ``keys`` in two levels: per time slot, then over all slots.

    None may be shorter than ``gap_minutes``.
    """
    slot = F.window("session_start", f"{gap_minutes} minutes").start.alias("_slot")
    by_slot = intervals.groupBy(*keys, slot).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in TOTALS])
    return merge_islands(by_slot.drop("_slot"), *keys)


def finish_sessions(islands: DataFrame, *keys: str) -> DataFrame:
    """Session rows: engaged seconds NULL when no view of the session had seconds."""
    return islands.select(
        *keys, "session_start", "session_end", F.col("pageviews").cast("bigint"),
        F.when(F.col("seconds_counted") > 0, F.col("engaged_seconds")).cast("bigint")
        .alias("engaged_seconds"))
