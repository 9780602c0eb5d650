"""Approximate queries that accept a bounded error to reduce compute cost."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import routes, sketches
from waymark.sources.tables import read_table, read_tables


def approx_users_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users in each grid cell, per year and across all years."""
    return sketches.approx_users_per_cell(read_table(spark, folder, "trackpoints"))


def approx_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rolling 30-day active user count for each day."""
    return sketches.approx_rolling_active_users(
        read_table(spark, folder, "trackpoints")
    )


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile speed for each transportation mode."""
    return sketches.approx_speed_quantiles(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def approx_busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: high-resolution grid cells that contain at least 0.1% of all trackpoints."""
    return sketches.approx_busiest_cells(read_table(spark, folder, "trackpoints"))


def approx_similar_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each activity to another with a near-identical route, which may not be its exact nearest neighbour."""
    return routes.similar_routes(read_table(spark, folder, "trackpoints"))
