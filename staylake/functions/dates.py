"""Business dates and instants from the feeds' ISO-8601 text.

A business date is the calendar date written in the text, in the hotel's own
offset: ``2024-06-02T00:30:00+02:00`` is 2 June in every session time zone.
Instants (for "newest version" comparisons) honour the offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored in place of a cancellation date for reservations never cancelled.
NOT_CANCELLED = dt.date(1900, 1, 1)


def local_date(text: Column) -> Column:
    """Calendar date in the first 10 characters of an ISO timestamp text."""
    return F.try_to_date(F.substring(text, 1, 10))


def instant(text: Column) -> Column:
    """UTC instant of an ISO timestamp text carrying its own offset."""
    return F.try_to_timestamp(text)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def as_date(value) -> Column:
    """Literal date column from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_midnight(day: Column) -> Column:
    """Instant at which ``day`` starts in UTC, whatever the session's time zone."""
    return F.to_timestamp(F.concat(day.cast("string"), F.lit("T00:00:00Z")))


def to_pydate(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def days_in_month(month_first_day: Column) -> Column:
    return F.dayofmonth(F.last_day(month_first_day))
