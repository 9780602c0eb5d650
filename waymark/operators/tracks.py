"""Build tracks (the time-ordered points of an activity or user) and compute metrics between consecutive points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.readings import (
    has_altitude,
    has_finite_position,
    is_valid_fix,
    is_tagged,
    has_timestamp,
    step_altitude_gain,
    step_distance_km,
)
from waymark.primitives.ordered import OrderedGroups, build_ordered_groups
from waymark.primitives.slicing import SlicingPlan, plan_slices
from waymark.schemas import LINE_KEY

# Several points can have the same timestamp. Ids follow log line order and serve as the tie-breaker.
POINT_ORDER = ("date_time", "id")


def plan_activity_slicing(points: DataFrame) -> SlicingPlan:
    """Eagerly detect oversized activities and return a slicing plan that several operators can reuse."""
    return plan_slices(points.where(is_tagged()), ["activity_id"], POINT_ORDER)


def group_points_by_activity(
    points: DataFrame, slicing: SlicingPlan | None = None
) -> OrderedGroups:
    """Group tagged points that have a timestamp by activity.

    Filter the result rather than the input, so that skew detection reads only the key columns.
    """
    return OrderedGroups.of(
        points.where(is_tagged()), slicing or plan_activity_slicing(points)
    ).where(has_timestamp())


def group_points_by_user(points: DataFrame) -> OrderedGroups:
    """Group points that have a timestamp and valid coordinates by user, whether or not they are tagged."""
    return build_ordered_groups(points, ["user_id"], POINT_ORDER).where(is_valid_fix())


def deduplicate_log_lines(staged_points: DataFrame) -> DataFrame:
    """Deduplicate log lines that a receiver sent more than once. Also supports streaming DataFrames."""
    return staged_points.dropDuplicates(list(LINE_KEY))


def get_track_endpoints(points: DataFrame) -> DataFrame:
    """Return each activity's ``point_count`` and its ``origin`` and ``destination`` fixes (time, id, lat, lon)."""
    fix = F.struct(*POINT_ORDER, "lat", "lon")
    tracks = points.where(is_tagged() & is_valid_fix()).groupBy("activity_id")
    return tracks.agg(
        F.count("*").alias("point_count"),
        F.min(fix).alias("origin"),
        F.max(fix).alias("destination"),
    )


def join_tagged_activities(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Left join points to activities, matching ``activity_id`` to the activity's ``id``.

    Untagged points use their own id as the join key to avoid skew. A plain left join would shuffle all null keys to
    one partition.
    """
    join_condition = (
        F.coalesce("activity_id", "id") == F.col("tagged_id")
    ) & is_tagged()
    return points.join(
        activities.withColumnRenamed("id", "tagged_id"), join_condition, "left"
    ).drop("tagged_id")


def enrich_points(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Add the user's ``has_labels`` flag and the activity's label columns to each point, or nulls if unmatched."""
    reading_cols = ["lat", "lon", "altitude", "date_days", "date_time"]
    label_cols = ["transportation_mode", "start_date_time", "end_date_time"]
    return (
        join_tagged_activities(points, activities.select("id", *label_cols))
        .join(users.withColumnRenamed("id", "user_id"), "user_id", "left")
        .select(
            "id", "activity_id", "user_id", "has_labels", *reading_cols, *label_cols
        )
    )


def labeled_points(points: DataFrame) -> DataFrame:
    """Return tagged points numbered within their activity, with null timestamps first."""
    tracks = build_ordered_groups(
        points.where(is_tagged()), ["activity_id"], POINT_ORDER
    )
    return tracks.numbered("seq_no").rows.select(
        "id", "user_id", "activity_id", "date_time", "seq_no"
    )


def next_point(points: DataFrame) -> DataFrame:
    """Add the timestamp of the activity's next point to each tagged point that has a timestamp."""
    steps = group_points_by_activity(points).following("date_time").rows
    has_next = F.isnotnull("next_date_time").alias("has_next")
    return steps.select(
        "id", "user_id", "activity_id", "date_time", "next_date_time", has_next
    )


def segment_distances(points: DataFrame) -> DataFrame:
    """Compute each tagged point's distance from the previous one, skipping points with no timestamp or position."""
    steps = (
        group_points_by_activity(points)
        .where(has_finite_position())
        .previous("lat", "lon")
        .rows
    )
    return steps.select(
        "id",
        "user_id",
        "activity_id",
        "date_time",
        step_distance_km().alias("segment_km"),
    )


def altitude_steps(points: DataFrame) -> DataFrame:
    """Compute each tagged point's altitude gain since the previous one, skipping points with no time or altitude."""
    steps = (
        group_points_by_activity(points).where(has_altitude()).previous("altitude").rows
    )
    return steps.select(
        "id", "user_id", "activity_id", "altitude", step_altitude_gain().alias("gain")
    )
