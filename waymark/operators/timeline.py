"""Interval operations on activities: ordering, overlap detection and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.clock import seconds_between
from waymark.functions.labels import normalized_mode, has_positive_duration, has_mode
from waymark.functions.readings import GAP_THRESHOLD_S
from waymark.primitives.intervals import (
    join_containing_intervals,
    min_over_covering_intervals,
)
from waymark.primitives.ordered import build_ordered_groups
from waymark.runtime import prepare_for_skew_join

# Sort order of a user's activities, which also sets their precedence when tagging points.
ACTIVITY_ORDER = ("start_date_time", "id")


def activity_timeline(activities: DataFrame, user_id: str | None = None) -> DataFrame:
    """Number each user's activities by start time, nulls first, optionally filtering to a single user."""
    if user_id is not None:
        activities = activities.where(F.col("user_id") == user_id)
    numbered = (
        build_ordered_groups(activities, ["user_id"], ACTIVITY_ORDER)
        .numbered("seq_no")
        .rows
    )
    return numbered.select(
        "id",
        "user_id",
        "seq_no",
        "transportation_mode",
        "start_date_time",
        "end_date_time",
    )


def activity_at_timestamp(probes: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the lowest id of the activities in progress at each probe's time, both overall and for the probe's user.

    Unlike in tagging, the activity's end time is inclusive.
    """
    result = probes
    for output_col, keys in (("activity_id", []), ("own_activity_id", ["user_id"])):
        min_active_ids = min_over_covering_intervals(
            probes,
            activities,
            keys,
            "probe_time",
            "start_date_time",
            "end_date_time",
            "id",
        )
        # This side has up to one row per probe, so avoid a broadcast join even if the probe files are small.
        matches = prepare_for_skew_join(
            min_active_ids.withColumnRenamed("id", output_col)
        ).hint("merge")
        result = result.join(matches, [*keys, "probe_time"], "left")
    return result.select("probe_id", "activity_id", "own_activity_id")


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Return pairs of the same user's activities that overlap in time, excluding those that only share an endpoint.

    Two intervals overlap if and only if the later one starts inside the earlier one, so each pair is found once.
    """
    fields = F.struct(*ACTIVITY_ORDER, "end_date_time", normalized_mode())
    valid_activities = activities.where(has_positive_duration())
    earlier, later = (
        valid_activities.select("user_id", fields.alias(side))
        for side in ("earlier", "later")
    )
    pairs = join_containing_intervals(
        later,
        earlier,
        ["user_id"],
        "later.start_date_time",
        "earlier.start_date_time",
        "earlier.end_date_time",
    )
    overlap_end = F.least("earlier.end_date_time", "later.end_date_time")
    same_mode = F.col("earlier.transportation_mode") == F.col(
        "later.transportation_mode"
    )
    return pairs.where(F.col("earlier") < F.col("later")).select(
        F.least("earlier.id", "later.id").alias("id_a"),
        F.greatest("earlier.id", "later.id").alias("id_b"),
        "user_id",
        seconds_between("later.start_date_time", overlap_end).alias("overlap_s"),
        same_mode.eqNullSafe(True).alias("same_mode"),
    )


def mode_transitions(
    activities: DataFrame, max_wait_s: int = GAP_THRESHOLD_S
) -> DataFrame:
    """Count mode-to-mode transitions with a wait of less than ``max_wait_s``, after deduplicating labels."""
    sort_cols = ["start_date_time", "end_date_time", "transportation_mode"]
    legs = activities.where(has_mode() & has_positive_duration()).select(
        "user_id", *sort_cols[:2], normalized_mode()
    )
    legs_by_user = build_ordered_groups(
        legs.distinct(), ["user_id"], sort_cols, sized_by=legs
    )
    transitions = (
        legs_by_user.previous("transportation_mode", "end_date_time")
        .rows.where(
            seconds_between("prev_end_date_time", "start_date_time") < max_wait_s
        )
        .groupBy(
            F.col("prev_transportation_mode").alias("from_mode"),
            F.col("transportation_mode").alias("to_mode"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    from_mode_total = F.sum("transfer_count").over(Window.partitionBy("from_mode"))
    return transitions.withColumn(
        "from_share", F.col("transfer_count") / from_mode_total
    )
