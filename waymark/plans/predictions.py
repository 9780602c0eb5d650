"""Queries that train and apply a model. Examples from every fifth day of the month are held out of training."""

from pyspark.sql import DataFrame, SparkSession

from waymark.models import (
    duration,
    mislabels,
    modes,
    next_cell,
    recommendations,
    segments,
)
from waymark.sources.tables import read_table, read_tables


def predict_transport_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled and predicted transportation mode of each held-out activity."""
    return modes.predict_transport_mode(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def infer_unlabeled_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Infer activities for users who have no labels."""
    return modes.infer_unlabeled_activities(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def flag_mislabeled_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities whose speed is inconsistent with their labeled transportation mode."""
    return mislabels.flag_mislabeled_activities(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def predict_activity_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted duration of each held-out activity."""
    return duration.predict_activity_duration(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def predict_next_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted next grid cell for each held-out cell transition."""
    return next_cell.predict_next_cell(read_table(spark, folder, "trackpoints"))


def cluster_users(spark: SparkSession, folder: str) -> DataFrame:
    """Group users into five clusters by their transportation mode distribution."""
    return segments.cluster_users(read_table(spark, folder, "activities"))


def recommend_places(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unvisited places to each user who has visited at least three places."""
    return recommendations.recommend_places(
        *read_tables(spark, folder, "trackpoints", "places")
    )
