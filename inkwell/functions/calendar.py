"""Calendar helpers on wall-clock (time-zone free) timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return _col(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d).cast("date"), "week")


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the hour, kept time-zone free."""
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")
