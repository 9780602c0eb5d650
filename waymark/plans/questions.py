"""Queries that answer the eleven standard questions."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import activity_stats, audits, gaps, movement, places, report
from waymark.schemas import CORE_TABLES
from waymark.sources.tables import ParquetFolder, read_table, read_tables


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1: Count the users, activities and trackpoints."""
    return audits.table_counts(
        {name: read_table(spark, folder, name) for name in CORE_TABLES}
    )


def avg_activities_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Question 2: Compute the average number of activities per user, excluding users with none."""
    return activity_stats.avg_activities_per_user(
        read_table(spark, folder, "activities")
    )


def top_users_by_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3: Return the top 20 users by activity count."""
    return activity_stats.top_users_by_activities(
        read_table(spark, folder, "activities")
    )


def users_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4: Return the users who have taken a taxi."""
    return activity_stats.users_by_mode(read_table(spark, folder, "activities"))


def mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Question 5: Count the activities per transportation mode."""
    return activity_stats.mode_counts(read_table(spark, folder, "activities"))


def compare_top_years(spark: SparkSession, folder: str) -> DataFrame:
    """Question 6: Check whether the year with the most activities also has the most recorded hours."""
    return activity_stats.compare_top_years(read_table(spark, folder, "activities"))


def distance_travelled(spark: SparkSession, folder: str) -> DataFrame:
    """Question 7, extended to all users: Compute the distance walked in 2008, in kilometres."""
    return movement.distance_travelled(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def top_users_by_altitude_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Question 8: Return the top 20 users by altitude gained on foot."""
    return movement.top_users_by_altitude_gain(
        *read_tables(spark, folder, *CORE_TABLES)
    )


def invalid_activities_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Question 9: Count each user's activities that have a time gap between consecutive trackpoints."""
    return gaps.invalid_activities_per_user(read_table(spark, folder, "trackpoints"))


def users_near_point(spark: SparkSession, folder: str) -> DataFrame:
    """Question 10: Return the users with a trackpoint in the bounding box around the default location."""
    return places.users_near_point(read_table(spark, folder, "trackpoints"))


def top_mode_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Question 11: Return each user's most frequent transportation mode."""
    return activity_stats.top_mode_per_user(
        *read_tables(spark, folder, "users", "activities")
    )


def task_report(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the results of all eleven questions into a single report."""
    return report.task_report(ParquetFolder(spark, folder))
