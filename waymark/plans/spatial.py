"""Spatial queries on grid cells, places and user proximity."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import encounters, grid, place_patterns, places, reachability
from waymark.sources.tables import read_table, read_tables


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heat map of trackpoint and distinct user counts at three grid resolutions."""
    return grid.density_grid(read_table(spark, folder, "trackpoints"))


def home_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid cell where each user most often starts or ends the day."""
    return grid.home_cells(read_table(spark, folder, "trackpoints"))


def origin_destination_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute activity counts and median travel time by origin cell, destination cell and transportation mode."""
    return grid.origin_destination_flows(
        *read_tables(spark, folder, "activities", "trackpoints")
    )


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of high-resolution grid cells that were each visited by at least three users."""
    return grid.hotspot_clusters(read_table(spark, folder, "trackpoints"))


def reachable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grid cells reachable within 30 minutes of the default location."""
    return reachability.reachable_cells(read_table(spark, folder, "trackpoints"))


def place_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user visit to a place."""
    return places.place_visits(*read_tables(spark, folder, "trackpoints", "places"))


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Return the place nearest to each activity's end point."""
    return places.nearest_place(*read_tables(spark, folder, "trackpoints", "places"))


def rank_places_and_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS-style scores for places and users on the bipartite visit graph."""
    return place_patterns.rank_places_and_users(
        *read_tables(spark, folder, "trackpoints", "places")
    )


def frequent_place_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four places visited by a user on the same day."""
    return place_patterns.frequent_place_sets(
        *read_tables(spark, folder, "trackpoints", "places")
    )


def user_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of users recorded within 100 metres and one minute of each other."""
    return encounters.user_encounters(read_table(spark, folder, "trackpoints"))


def companion_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group users by connected component of the encounter graph."""
    return encounters.companion_groups(read_table(spark, folder, "trackpoints"))
