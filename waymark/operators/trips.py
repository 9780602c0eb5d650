"""Operators on all of a user's points, labelled or not: trips, active day streaks, speed spikes and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.clock import (
    MINUTE_S,
    epoch_seconds,
    from_epoch_seconds,
    period_no,
)
from waymark.functions.readings import (
    GAP_THRESHOLD_S,
    MAX_KMH,
    is_valid_fix,
    is_spike,
    is_tagged,
    has_timestamp,
    speed_kmh,
    step_distance_km,
    step_s,
)
from waymark.operators.tracks import join_tagged_activities, group_points_by_user
from waymark.primitives.sessions import sessionize


def split_trips(points: DataFrame, gap_s: int = GAP_THRESHOLD_S) -> DataFrame:
    """Sessionize each user's fixes into numbered trips at every time gap, and aggregate metrics per trip."""
    steps = group_points_by_user(points).previous("date_time", "lat", "lon").rows
    trips = sessionize(
        steps,
        ["user_id"],
        gap_s,
        point_count=F.lit(1),
        tagged_count=is_tagged().cast("int"),
        distance_km=F.when(step_s() < gap_s, step_distance_km()).otherwise(0.0),
    )
    return trips.withColumnRenamed("session_no", "trip_no")


def build_map_tracks(
    activities: DataFrame, points: DataFrame, gap_s: int = GAP_THRESHOLD_S
) -> DataFrame:
    """Split each user's fixes into polylines at every time gap, ``activity_id`` change and antimeridian crossing.

    Each row has the track's number, activity id, mode, time range and ``positions`` as (longitude, latitude) pairs.
    """
    steps = (
        group_points_by_user(points)
        .with_columns(tag=F.struct("activity_id"))
        .previous("tag", "date_time", "lon")
    )
    crosses_antimeridian = F.abs(F.col("lon") - F.col("prev_lon")) > 180
    continues_track = (
        (F.col("tag") == F.col("prev_tag")) & (step_s() < gap_s) & ~crosses_antimeridian
    )
    fix = F.struct("date_time", "id", F.array("lon", "lat").alias("position"))
    tracks = (
        steps.running_sum(track_no=F.when(continues_track, 0).otherwise(1))
        .rows.groupBy("user_id", "track_no", "activity_id")
        .agg(
            F.min("id").alias("id"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            F.sort_array(F.collect_list(fix))["position"].alias("positions"),
        )
    )
    return join_tagged_activities(
        tracks, activities.select("id", "transportation_mode")
    ).drop("id")


def active_day_streaks(points: DataFrame) -> DataFrame:
    """Summarize each user's streaks of consecutive active days. Ties for the longest streak go to the earliest."""
    active_days = (
        points.where(has_timestamp())
        .select("user_id", F.col("date_time").cast("date").alias("day"))
        .distinct()
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    streaks = (
        active_days.withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("days"), F.min("day").alias("first_day"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        F.min_by("first_day", F.struct(-F.col("days"), "first_day")).alias(
            "longest_start"
        ),
    )


def speed_spikes(points: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Return outlier fixes whose inbound and outbound speeds exceed ``max_kmh``.

    A fix only counts as an outlier if the speed between its two neighbours is plausible.
    """
    fix_cols = ("date_time", "lat", "lon")
    speeds = speed_kmh("prev_", "").alias("in_kmh"), speed_kmh("", "next_").alias(
        "out_kmh"
    )
    spikes = (
        group_points_by_user(points)
        .around(fix_cols, fix_cols)
        .rows.where(is_spike(max_kmh))
    )
    return spikes.select("id", "user_id", "date_time", *speeds)


def resample_tracks(
    points: DataFrame, tick_s: int = MINUTE_S, gap_s: int = GAP_THRESHOLD_S
) -> DataFrame:
    """Resample each user's position every ``tick_s`` seconds, interpolating linearly where no fix falls on a tick.

    Positions are not interpolated across time gaps or the antimeridian. Only the first and last fix between two ticks
    are needed, so fixes are pre-aggregated before the shuffle. Timestamp ties are broken by the lowest id.
    """
    epoch_second = epoch_seconds("date_time").alias("second")
    periods = (
        points.where(is_valid_fix())
        .groupBy("user_id", period_no("date_time", tick_s).alias("period_no"))
        .agg(
            F.min(F.struct(epoch_second, "id", "lat", "lon")).alias("after"),
            F.max(F.struct(epoch_second, F.bitwise_not("id"), "lat", "lon")).alias(
                "last"
            ),
        )
    )
    steps = periods.withColumn(
        "before", F.lag("last").over(Window.partitionBy("user_id").orderBy("period_no"))
    )

    span_s = F.col("after.second") - F.col("before.second")
    can_interpolate = (span_s < gap_s) & (
        F.abs(F.col("after.lon") - F.col("before.lon")) <= 180
    )
    first_tick = F.when(
        can_interpolate, F.floor(F.col("before.second") / tick_s) + 1
    ).otherwise(F.col("period_no"))
    ticks = steps.withColumn("tick", F.explode(F.sequence(first_tick, "period_no")))
    tick_second = F.col("tick") * tick_s
    is_interpolated = tick_second != F.col("after.second")

    def interpolate_coordinate(name: str) -> Column:
        before = F.col(f"before.{name}")
        after = F.col(f"after.{name}")
        interpolated = (
            before + (after - before) * (tick_second - F.col("before.second")) / span_s
        )
        return F.when(is_interpolated, interpolated).otherwise(after).alias(name)

    return ticks.where(can_interpolate | ~is_interpolated).select(
        "user_id",
        from_epoch_seconds(tick_second).alias("minute_mark"),
        interpolate_coordinate("lat"),
        interpolate_coordinate("lon"),
        is_interpolated.alias("is_interpolated"),
    )
