"""Motion features for track segments, robust to the GPS receiver's sampling rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import HOUR_S
from waymark.functions.readings import (
    GAP_THRESHOLD_S,
    has_valid_coordinates,
    step_distance_km,
    step_s,
)
from waymark.operators.tracks import group_points_by_activity
from waymark.primitives.ordered import OrderedGroups

MOTION_FEATURES = (
    "slow_kmh",
    "median_kmh",
    "cruise_kmh",
    "top_kmh",
    "stop_share",
    "sampling_s",
)

# Minimum number of GPS points needed to classify an activity's mode reliably.
MIN_FIXES = 5

_SPEED_QUANTILES = {
    "slow_kmh": 0.25,
    "median_kmh": 0.5,
    "cruise_kmh": 0.75,
    "top_kmh": 0.9,
}
_STOPPED_BELOW_KMH = 2.0
_QUANTILE_ACCURACY = 200


def compute_motion_features(
    tracks: OrderedGroups, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``point_count``, ``MOTION_FEATURES`` and any extra aggregates for each group of GPS points.

    The features are quantiles and proportions, which are robust to GPS jumps. Speed is null for steps that span a
    recording gap or last less than one second.
    """
    speed_kmh = F.when(
        step_s().between(1, GAP_THRESHOLD_S - 1), step_distance_km() * HOUR_S / step_s()
    )
    steps_df = tracks.previous("date_time", "lat", "lon").rows.withColumn(
        "kmh", speed_kmh
    )
    speed_quantiles = F.percentile_approx(
        "kmh", list(_SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return steps_df.groupBy(*keys).agg(
        F.count("*").alias("point_count"),
        *(
            speed_quantiles[index].alias(name)
            for index, name in enumerate(_SPEED_QUANTILES)
        ),
        F.avg((F.col("kmh") < _STOPPED_BELOW_KMH).cast("int")).alias("stop_share"),
        F.avg(F.when(F.isnotnull("kmh"), step_s())).alias("sampling_s"),
        *extra_aggs,
    )


def compute_activity_features(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return activities with at least ``MIN_FIXES`` valid points, joined to their motion features on ``activity_id``."""
    features_df = compute_motion_features(
        group_points_by_activity(points).where(has_valid_coordinates()), ["activity_id"]
    )
    eligible_df = features_df.where(F.col("point_count") >= MIN_FIXES)
    return activities.withColumnRenamed("id", "activity_id").join(
        eligible_df, "activity_id"
    )
