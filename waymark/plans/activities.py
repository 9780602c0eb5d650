"""Queries about users and their labelled activities."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import activity_stats, timeline
from waymark.sources.tables import read_table, read_tables


def scan_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the users table."""
    return read_table(spark, folder, "users")


def labeled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with ``has_labels`` set, whether or not they have activities."""
    return read_table(spark, folder, "users").where("has_labels")


def user_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count activities per user."""
    return activity_stats.user_activity_counts(read_table(spark, folder, "activities"))


def user_mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count activities per user and transportation mode, including each user's total."""
    return activity_stats.user_mode_counts(
        *read_tables(spark, folder, "users", "activities")
    )


def yearly_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity count and total whole hours per year."""
    return activity_stats.yearly_activity_totals(
        read_table(spark, folder, "activities")
    )


def activities_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count activities by start year."""
    return yearly_activity_totals(spark, folder).select("start_year", "activity_count")


def hours_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total whole hours of activities by start year."""
    return yearly_activity_totals(spark, folder).select("start_year", "total_hours")


def top_year_by_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year with the most activities."""
    return activity_stats.top_year(
        read_table(spark, folder, "activities"), "activity_count"
    )


def top_year_by_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year with the most activity hours."""
    return activity_stats.top_year(
        read_table(spark, folder, "activities"), "total_hours"
    )


def monthly_mode_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transportation mode's share of activities per month."""
    return activity_stats.monthly_mode_share(read_table(spark, folder, "activities"))


def mode_time_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return travel time per transportation mode and hour of the week."""
    return activity_stats.mode_time_by_hour(read_table(spark, folder, "activities"))


def activities_for_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user's activities, numbered by start time."""
    return timeline.activity_timeline(read_table(spark, folder, "activities"))


def activity_at_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Look up an activity in progress at each probe's time, both across all users and for the probe's user."""
    return timeline.activity_at_timestamp(
        *read_tables(spark, folder, "time_probes", "activities")
    )


def overlapping_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of the same user's activities that overlap in time, which makes point tagging ambiguous."""
    return timeline.overlapping_activities(read_table(spark, folder, "activities"))


def mode_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count direct transitions from one transportation mode to another."""
    return timeline.mode_transitions(read_table(spark, folder, "activities"))
