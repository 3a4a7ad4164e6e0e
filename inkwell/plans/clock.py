"""The reporting clock.

Models that depend on "today" (open subscriptions count as active until
today) take the day as an argument.  The jobs default to the close of the
reporting period they are configured for, so a rerun reproduces the same
report; pass ``as_of`` to report on another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DAY = dt.date(2025, 6, 1)
REPORT_CLOCK = dt.datetime(2025, 6, 1, 0, 0, 0)


def day_literal(day: dt.date | str | None) -> Column:
    """A date literal; the session's current date when ``day`` is None."""
    if day is None:
        return F.current_date()
    text = day if isinstance(day, str) else day.isoformat()
    return F.to_date(F.lit(text))


def clock_literal(clock: dt.datetime | str | None) -> Column:
    """A wall-clock (time-zone free) timestamp literal; the local time when None."""
    if clock is None:
        return F.localtimestamp()
    text = clock if isinstance(clock, str) else clock.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(text))
