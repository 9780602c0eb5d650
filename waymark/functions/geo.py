"""Distances, bounding boxes and grid cells on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Default search centre and the half-width of its bounding box, in degrees.
DEFAULT_LAT = 39.916
DEFAULT_LON = 116.397
DEFAULT_TOLERANCE_DEG = 0.001


def haversine_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance between two positions; null if any coordinate is null, and never NaN."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    delta_lat = lat_b - lat_a
    delta_lon = lon_b - lon_a
    half_chord_sq = _haversine(delta_lat) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * _haversine(delta_lon)
    central_angle = 2 * F.asin(F.sqrt(clamp(half_chord_sq, 0.0, 1.0)))
    return F.when((delta_lat + delta_lon).isNotNull(), central_angle * EARTH_RADIUS_KM)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null maps to the lower bound and NaN to the upper bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def in_bounding_box(
    centre_lat: Column | float,
    centre_lon: Column | float,
    tolerance_deg: Column | float,
) -> Column:
    """Check whether ``lat`` and ``lon`` are each within a tolerance of the centre. Does not wrap at the antimeridian."""
    return (F.abs(F.col("lat") - centre_lat) <= tolerance_deg) & (
        F.abs(F.col("lon") - centre_lon) <= tolerance_deg
    )


def cell_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a coordinate."""
    return F.floor(as_column(degrees) * float(cells_per_degree)).cast("int")


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` columns for a row's ``lat`` and ``lon``."""
    return [
        cell_index("lat", cells_per_degree).alias("cell_y"),
        cell_index("lon", cells_per_degree).alias("cell_x"),
    ]


def pack_cell(cell_y: ColumnOrName, cell_x: ColumnOrName) -> Column:
    """Encode a grid cell as a single long that sorts by row, then column."""
    return F.shiftleft(as_column(cell_y).cast("long"), 32) + as_column(cell_x) + 2**31


def unpack_cell(cell: ColumnOrName, prefix: str = "cell") -> list[Column]:
    """Decode a :func:`pack_cell` value into the columns ``<prefix>_y`` and ``<prefix>_x``."""
    cell_y = F.shiftright(cell, 32)
    cell_x = F.pmod(cell, F.lit(2**32)) - 2**31
    return [
        cell_y.cast("int").alias(f"{prefix}_y"),
        cell_x.cast("int").alias(f"{prefix}_x"),
    ]


def to_cartesian_km() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in km.

    A 3D grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    xy_radius_km = F.cos(lat) * EARTH_RADIUS_KM
    return {
        "x": xy_radius_km * F.cos(lon),
        "y": xy_radius_km * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
