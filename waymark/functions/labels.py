"""Column expressions for an activity's manually labelled transportation mode and time interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions.clock import seconds_between

# Modes that are frequent enough to train a model on.
COMMON_MODES = ("walk", "bike", "bus", "car", "taxi", "subway")


def normalized_mode() -> Column:
    """Lowercase the mode for comparison and reporting. Whitespace and accents are preserved."""
    return F.lower("transportation_mode").alias("transportation_mode")


def has_mode() -> Column:
    """Check whether an activity's mode is non-null. An empty string counts as a mode."""
    return F.col("transportation_mode").isNotNull()


def mode_is(mode: str) -> Column:
    """Check whether an activity has the given mode, ignoring case."""
    return F.lower("transportation_mode") == F.lower(F.lit(mode))


def has_start_time() -> Column:
    """Check whether an activity has a start time, which is needed to derive its year and month."""
    return F.col("start_date_time").isNotNull()


def has_positive_duration() -> Column:
    """Check whether an activity ends after it starts; null if either timestamp is null."""
    return F.col("start_date_time") < F.col("end_date_time")


def start_year() -> Column:
    """Return the year an activity starts in. It is attributed to that year even if it ends in the next."""
    return F.year("start_date_time").alias("start_year")


def duration_s() -> Column:
    """Return an activity's duration in seconds; negative if it ends before it starts."""
    return seconds_between("start_date_time", "end_date_time")
