"""Queries over time-ordered trackpoints."""

from pyspark.sql import DataFrame, SparkSession

from waymark.functions.readings import has_altitude
from waymark.operators import (
    cursor,
    gaps,
    movement,
    simplify,
    stays,
    tagging,
    tracks,
    trips,
)
from waymark.schemas import CORE_TABLES, LINE_KEY
from waymark.sources.tables import read_table, read_tables


def assign_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged points and tag each with the activity whose time interval contains it."""
    staged_points = read_table(spark, folder, "staged_points").select(
        *LINE_KEY, "date_time"
    )
    activities = read_table(spark, folder, "activities")
    return tagging.tag_by_interval(
        tracks.deduplicate_log_lines(staged_points), activities, sized_by=staged_points
    )


def assign_activity_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate staged points, tag them using a cursor per log file, and flag stale tags."""
    points = read_table(spark, folder, "staged_points").select(*LINE_KEY, "date_time")
    activities = read_table(spark, folder, "activities")
    return cursor.tag_by_cursor(
        tracks.deduplicate_log_lines(points), activities, sized_by=points
    ).drop("date_time")


def valid_altitude_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points that have a valid altitude."""
    return read_table(spark, folder, "trackpoints").where(has_altitude())


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return tagged points with a sequence number within their activity."""
    return tracks.labeled_points(read_table(spark, folder, "trackpoints"))


def next_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tagged point with the timestamp of the next point in its activity."""
    return tracks.next_point(read_table(spark, folder, "trackpoints"))


def segment_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tagged point with its distance from the previous point."""
    return tracks.segment_distances(read_table(spark, folder, "trackpoints"))


def altitude_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tagged point with its altitude gain since the previous point."""
    return tracks.altitude_steps(read_table(spark, folder, "trackpoints"))


def time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of five minutes or more between consecutive points of an activity."""
    return gaps.time_gaps(read_table(spark, folder, "trackpoints"))


def users_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users who have a gap of five minutes or more within an activity."""
    return gaps.users_with_gaps(read_table(spark, folder, "trackpoints"))


def activity_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points of walking activities that started in 2008."""
    return movement.activity_points(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def altitude_gain_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's total altitude gain across walking activities."""
    return movement.altitude_gain_per_user(*read_tables(spark, folder, *CORE_TABLES))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each activity's duration, point count, distance, altitude gain and recording quality."""
    return movement.activity_summary(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def distance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up distance by mode, year and user, with subtotals and a grand total."""
    return movement.distance_rollup(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def yearly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 users by distance for each mode and year."""
    return movement.yearly_leaderboard(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def fastest_kilometre(spark: SparkSession, folder: str) -> DataFrame:
    """Find each activity's fastest stretch of at least one kilometre."""
    return movement.fastest_stretch(read_table(spark, folder, "trackpoints"))


def split_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's points into trips, splitting at time gaps."""
    return trips.split_trips(read_table(spark, folder, "trackpoints"))


def active_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's longest streak of consecutive days with points."""
    return trips.active_day_streaks(read_table(spark, folder, "trackpoints"))


def speed_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find GPS outliers where the position jumps away from the track and back."""
    return trips.speed_spikes(read_table(spark, folder, "trackpoints"))


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each user's track to one position per whole minute."""
    return trips.resample_tracks(read_table(spark, folder, "trackpoints"))


def stay_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stay points, where a user remained within 200 metres for at least 20 minutes."""
    return stays.stay_points(read_table(spark, folder, "trackpoints"))


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each activity's track with a tolerance of 25 metres."""
    return simplify.simplify_tracks(read_table(spark, folder, "trackpoints"))
