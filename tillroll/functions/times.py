"""Wall-clock arithmetic on dates and ``timestamp_ntz`` values.

``timestamp_diff``, ``date_trunc`` and ``unix_timestamp`` convert their input using the session time
zone and are off by an hour when daylight saving time starts. These expressions ignore that zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

# Ordered to match Spark's zero-based ``weekday``.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Start date of week 1 in the business calendar.
FIRST_WEEK_START = date(2021, 1, 1)
SECONDS_PER_DAY = 24 * 60 * 60

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in minutes, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole wall-clock seconds since the 1970-01-01 epoch."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the full English name for a weekday number, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), as_column(weekday).cast("int"))


def week_number(day: ColumnOrName, anchor: date = FIRST_WEEK_START) -> Column:
    """Return the week of ``day``. Week 1 starts on ``anchor``; earlier weeks are 0 or negative."""
    return F.floor(F.datediff(date_of(day), F.lit(anchor)) / 7) + 1
