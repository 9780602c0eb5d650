"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``) that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. Subtraction does not, so these helpers are built on it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00:00 in wall-clock time."""
    return seconds_between(F.expr(EPOCH_SQL), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. The inverse of :func:`epoch_seconds`."""
    return F.expr(EPOCH_SQL) + as_column(seconds).cast("interval second")


def period_no(timestamp: ColumnOrName, period_s: int | Column) -> Column:
    """Return the index of the fixed-length period that contains a timestamp, counting from the epoch."""
    return F.floor(epoch_seconds(timestamp) / period_s)


def truncate_to_period(timestamp: ColumnOrName, period_s: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the hour."""
    return from_epoch_seconds(period_no(timestamp, period_s) * period_s)


def in_year(timestamp: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp is in a calendar year, using a range filter to allow Parquet predicate pushdown."""
    year_start, next_year_start = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (as_column(timestamp) >= year_start) & (
        as_column(timestamp) < next_year_start
    )
