"""Spatial aggregations of points, users and journeys on a latitude-longitude grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import seconds_between
from waymark.functions.geo import cell_index, grid_cell, pack_cell, unpack_cell
from waymark.functions.labels import normalized_mode, has_mode
from waymark.functions.readings import is_valid_fix, has_valid_coordinates
from waymark.operators.tracks import POINT_ORDER, get_track_endpoints
from waymark.primitives.components import connected_components
from waymark.primitives.medians import compute_median_bounds
from waymark.runtime import materialize

# The cell itself and four of its eight neighbours. Adjacency is symmetric, so the other four are redundant.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def density_grid(
    points: DataFrame, resolutions: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Count points and exact distinct users per cell at each resolution, given in cells per degree.

    Points are pre-aggregated to one row per user and finest cell, so only those rows are exploded per resolution.
    """
    cells = [pack_cell(*grid_cell(res)).alias(f"cell_{res}") for res in resolutions]
    user_cell_counts = (
        points.where(has_valid_coordinates()).groupBy("user_id", *cells).count()
    )
    levels = [
        F.struct(F.lit(res).alias("cells_per_degree"), *unpack_cell(f"cell_{res}"))
        for res in resolutions
    ]
    return (
        user_cell_counts.select("user_id", "count", F.inline(F.array(*levels)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("count").alias("point_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def home_cells(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return the cell in which each user's recorded days most often start or end. Ties go to the lowest cell."""
    fix = F.struct(*POINT_ORDER, *grid_cell(cells_per_degree))
    by_user_day = points.where(is_valid_fix()).groupBy(
        "user_id", F.col("date_time").cast("date").alias("day")
    )
    endpoint_counts = (
        by_user_day.agg(F.array(F.min(fix), F.max(fix)).alias("ends"))
        .select("user_id", F.inline("ends"))
        .groupBy("user_id", "cell_y", "cell_x")
        .agg(F.count("*").alias("votes"))
    )
    top_cells = endpoint_counts.groupBy("user_id").agg(
        F.min(F.struct(-F.col("votes"), "cell_y", "cell_x", "votes")).alias("home"),
        F.floor(F.sum("votes") / 2).alias("day_count"),
    )
    return top_cells.select(
        "user_id", "home.cell_y", "home.cell_x", "home.votes", "day_count"
    )


def origin_destination_flows(
    activities: DataFrame, points: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Count activities by mode and by the cells of their first and last fix, with their median travel time."""
    coord_cols = {
        "from_y": "origin.lat",
        "from_x": "origin.lon",
        "to_y": "destination.lat",
        "to_x": "destination.lon",
    }
    keys = ["transportation_mode", *coord_cols]
    labelled = activities.where(has_mode()).select(
        F.col("id").alias("activity_id"), "user_id", normalized_mode()
    )
    journeys = materialize(
        get_track_endpoints(points)
        .where(F.col("point_count") >= 2)
        .join(labelled, "activity_id")
        .withColumns(
            {
                name: cell_index(coord_col, cells_per_degree)
                for name, coord_col in coord_cols.items()
            }
        )
        .select(
            *keys,
            "user_id",
            seconds_between("origin.date_time", "destination.date_time").alias(
                "travel_s"
            ),
        )
    )
    user_counts = journeys.groupBy(keys).agg(
        F.count_distinct("user_id").alias("user_count")
    )
    median_s = (F.col("lower_middle") + F.col("upper_middle")) / 2
    flows = compute_median_bounds(journeys, keys, "travel_s").join(user_counts, keys)
    return flows.select(
        *keys,
        F.col("row_count").alias("activity_count"),
        "user_count",
        median_s.alias("median_s"),
    )


def hotspot_clusters(
    points: DataFrame, cells_per_degree: int = 1000, min_users: int = 3
) -> DataFrame:
    """Cluster cells that have at least ``min_users`` distinct users and share an edge or corner.

    Each cluster is identified by its lowest cell.
    """
    dense_cells = materialize(
        points.where(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count_distinct("user_id").alias("user_count"))
        .where(F.col("user_count") >= min_users)
        .withColumn("node", pack_cell("cell_y", "cell_x"))
    )
    neighbours = F.array(
        *(
            pack_cell(F.col("cell_y") + dy, F.col("cell_x") + dx)
            for dy, dx in _FORWARD_NEIGHBOR_OFFSETS
        )
    )
    candidates = dense_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    )
    edges = candidates.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    return dense_cells.join(connected_components(edges), "node").select(
        "cell_y",
        "cell_x",
        "user_count",
        *unpack_cell("component", prefix="cluster"),
        F.col("component_size").alias("cluster_cells"),
    )
