"""Queries that replay stored tables through a streaming job, with restarts, and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from waymark.runtime import new_scratch_path
from waymark.sources.tables import ParquetFolder, read_table
from waymark.streaming.counts import (
    ActivityCounter,
    HourlyCellCounter,
    PlaceSightingCounter,
)
from waymark.streaming.feeds import replay
from waymark.streaming.ingest import LabelMatcher, LogLoader, PointTagger
from waymark.streaming.odometer import DistanceTracker
from waymark.streaming.sessions import GapAlerter, TripTracker


def stream_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest log files as they are uploaded and aggregate the points per user and date."""
    job = LogLoader(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "trajectory_files")
    return job.daily_totals()


def stream_tag_points(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streaming points and tag them with their stored activity and transportation mode."""
    job = PointTagger(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, folder, "activities"),
    )
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.points.read().drop("uploaded_at")


def stream_late_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join the point and label streams and return each label's point count and time range."""
    job = LabelMatcher(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "staged_points", "activities")
    return job.coverage()


def stream_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each user's activity count and most frequent transportation mode."""
    job = ActivityCounter(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "activities")
    return job.users.read()


def stream_hourly_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count streaming points and distinct users per hour and grid cell, excluding late-arriving points."""
    job = HourlyCellCounter(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.counts.read()


def stream_place_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the first-seen and last-seen times per user and place."""
    job = PlaceSightingCounter(
        spark, new_scratch_path(spark, "stream"), read_table(spark, folder, "places")
    )
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.sightings.read()


def stream_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize streaming points into trips using a five-minute inactivity gap."""
    job = TripTracker(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.trips.read()


def stream_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit and retract alerts for time gaps in streaming logs, and return the active alerts."""
    job = GapAlerter(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.alerts.read()


def stream_user_odometer(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each user's total distance and last known position."""
    job = DistanceTracker(spark, new_scratch_path(spark, "stream"))
    replay(job, ParquetFolder(spark, folder), "staged_points")
    return job.users.read()
