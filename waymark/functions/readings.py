"""Validity checks for GPS readings and metrics between consecutive readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName
from waymark.functions.clock import DAY_S, HOUR_S, seconds_between
from waymark.functions.geo import haversine_km

# Sentinel value that a receiver reports for a missing altitude.
UNKNOWN_ALTITUDE = -777
# An interval of at least this many seconds between points is a recording gap.
GAP_THRESHOLD_S = 300
# A point is late if it is first uploaded more than this many seconds after its event time.
MAX_DELAY_S = DAY_S
# Speeds above this threshold are treated as receiver errors.
MAX_KMH = 300.0


def is_tagged() -> Column:
    """Check whether a point has an ``activity_id``. The referenced activity may not exist."""
    return F.col("activity_id").isNotNull()


def has_timestamp() -> Column:
    """Check whether a point has a non-null timestamp."""
    return F.col("date_time").isNotNull()


def is_late() -> Column:
    """Check whether a staged point's upload delay exceeds ``MAX_DELAY_S``; null if it has no event time."""
    return seconds_between("date_time", "uploaded_at") > MAX_DELAY_S


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def has_finite_position() -> Column:
    """Check whether ``lat`` and ``lon`` are finite, so distances can be computed even if they are out of range."""
    return is_finite("lat") & is_finite("lon")


def has_valid_coordinates() -> Column:
    """Check whether ``lat`` and ``lon`` are both in range."""
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def is_valid_fix() -> Column:
    """Check whether a point has a timestamp and in-range coordinates."""
    return has_timestamp() & has_valid_coordinates()


def has_altitude() -> Column:
    """Check whether a point's altitude is known. Negative altitudes other than the sentinel are valid."""
    return F.col("altitude") != UNKNOWN_ALTITUDE


def step_distance_km() -> Column:
    """Return the distance from ``prev_lat`` and ``prev_lon``; null for the first point."""
    return haversine_km("prev_lat", "prev_lon", "lat", "lon")


def step_s() -> Column:
    """Return the seconds since ``prev_date_time``; null for the first point."""
    return seconds_between("prev_date_time", "date_time")


def step_altitude_gain() -> Column:
    """Return the altitude gain since ``prev_altitude``; 0 for a descent or the first point."""
    return F.greatest(F.col("altitude").cast("long") - F.col("prev_altitude"), F.lit(0))


def speed_kmh(start_prefix: str, end_prefix: str) -> Column:
    """Return the speed between two fixes, given their column prefixes. Elapsed time is clamped to at least 1 second."""
    distance_km = haversine_km(
        f"{start_prefix}lat",
        f"{start_prefix}lon",
        f"{end_prefix}lat",
        f"{end_prefix}lon",
    )
    return (
        distance_km
        * HOUR_S
        / F.greatest(
            seconds_between(f"{start_prefix}date_time", f"{end_prefix}date_time"),
            F.lit(1),
        )
    )


def is_spike(max_kmh: float = MAX_KMH) -> Column:
    """Check whether the speeds to and from a fix exceed ``max_kmh`` while the ``prev_`` to ``next_`` speed does not."""
    exceeds_max_speed = (speed_kmh("prev_", "") > max_kmh) & (
        speed_kmh("", "next_") > max_kmh
    )
    return exceeds_max_speed & (speed_kmh("prev_", "next_") <= max_kmh)
