"""Grid cell transitions and reachability based on median travel times."""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import seconds_between
from waymark.functions.geo import (
    DEFAULT_LAT,
    DEFAULT_LON,
    cell_index,
    grid_cell,
    pack_cell,
    unpack_cell,
)
from waymark.functions.readings import GAP_THRESHOLD_S, step_s
from waymark.operators.tracks import group_points_by_user
from waymark.primitives.medians import compute_median_bounds
from waymark.primitives.ordered import OrderedGroups
from waymark.runtime import MAX_TASK_ROWS, materialize

# A tile of 32 x 32 cells contains at most about a million edges.
_TILE_CELLS = 32


def compute_cell_runs(
    points: DataFrame, cells_per_degree: int = 100, gap_s: int = GAP_THRESHOLD_S
) -> OrderedGroups:
    """Split each user's fixes into runs at every ``cell`` change or time gap, and keep the first fix of each run.

    ``moved_in`` is true if the run follows the previous one without a gap. The ``prev_`` columns describe the previous
    fix. ``next_date_time``, ``next_cell`` and ``next_moved_in`` describe the next run, so rows where
    ``next_moved_in`` is true are cell transitions.
    """
    tracks = group_points_by_user(points).with_columns(
        cell=pack_cell(*grid_cell(cells_per_degree))
    )
    steps = tracks.previous("date_time", "cell", "lat", "lon")
    steps = steps.with_columns(moved_in=(step_s() < gap_s).eqNullSafe(True))
    runs = steps.where(~F.col("moved_in") | (F.col("cell") != F.col("prev_cell")))
    return runs.following("date_time", "cell", "moved_in")


def reachable_cells(
    points: DataFrame,
    lat: float = DEFAULT_LAT,
    lon: float = DEFAULT_LON,
    budget_s: int = 1800,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return the cells reachable from a position within ``budget_s``, using median observed transition times."""
    transitions = compute_cell_runs(points, cells_per_degree).rows.where(
        "next_moved_in"
    )
    durations = transitions.withColumn(
        "move_s", seconds_between("date_time", "next_date_time")
    )
    edges = compute_median_bounds(
        durations, ["cell", "next_cell"], "move_s"
    ).withColumnRenamed("lower_middle", "cost_s")
    origin = pack_cell(
        cell_index(F.lit(lat), cells_per_degree),
        cell_index(F.lit(lon), cells_per_degree),
    )
    return compute_shortest_travel_times(edges, origin, budget_s).select(
        *unpack_cell("cell"), "travel_s"
    )


def compute_shortest_travel_times(
    edges: DataFrame, origin: Column, budget_s: int
) -> DataFrame:
    """Return the minimum ``travel_s`` from ``origin`` to each ``cell`` reachable within ``budget_s``.

    The graph, given as edges (``cell``, ``next_cell``, ``cost_s``), is partitioned into tiles, or treated as a single
    tile if it fits in one task. Each iteration runs Dijkstra in parallel on the tiles whose entry times improved, then
    relaxes the cross-tile edges with a join. The iteration count therefore depends on the number of tile boundaries
    along a path rather than on its number of cells.
    """
    spark = edges.sparkSession
    edges = materialize(
        edges.where(F.col("cost_s") <= budget_s).select("cell", "next_cell", "cost_s")
    )
    is_single_tile = edges.count() <= MAX_TASK_ROWS.get(spark)

    def tile_id(cell_col: str) -> Column:
        indexes = unpack_cell(origin if is_single_tile else cell_col)
        return pack_cell(*(F.floor(index / _TILE_CELLS) for index in indexes))

    def search_tile(
        tile_frontier: pd.DataFrame, tile_edges: pd.DataFrame
    ) -> pd.DataFrame:
        return _dijkstra(tile_frontier, tile_edges, budget_s)

    intra_tile_edges = edges.where(tile_id("cell") == tile_id("next_cell")).withColumn(
        "tile", tile_id("cell")
    )
    cross_tile_edges = edges.where(tile_id("cell") != tile_id("next_cell"))
    best_times = spark.range(1).select(
        origin.alias("cell"), F.col("id").alias("travel_s"), F.lit(True).alias("is_new")
    )
    while not (
        frontier := best_times.where("is_new").withColumn("tile", tile_id("cell"))
    ).isEmpty():
        active_edges = intra_tile_edges.join(
            frontier.select("tile"), "tile", "left_semi"
        )
        tiles = frontier.groupBy("tile").cogroup(active_edges.groupBy("tile"))
        tile_times = materialize(
            tiles.applyInPandas(search_tile, "cell LONG, travel_s LONG")
        )
        relaxed_times = tile_times.join(cross_tile_edges, "cell").select(
            "next_cell", F.col("travel_s") + F.col("cost_s"), F.lit(True)
        )
        known_times = (
            best_times.drop("is_new")
            .union(tile_times)
            .withColumn("is_new", F.lit(False))
        )
        candidates = known_times.union(relaxed_times).where(
            F.col("travel_s") <= budget_s
        )
        best_times = candidates.groupBy("cell").agg(
            F.min(F.struct("travel_s", "is_new")).alias("best")
        )
        best_times = materialize(best_times.select("cell", "best.*"))
    return best_times.drop("is_new")


def _dijkstra(
    sources: pd.DataFrame, edges: pd.DataFrame, budget_s: int
) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for edge in edges.itertuples(index=False):
        adjacency[edge.cell].append(edge)
    queue = sorted(zip(sources["travel_s"].tolist(), sources["cell"].tolist()))
    travel_times = {}
    while queue:
        travel_s, cell = heapq.heappop(queue)
        if cell not in travel_times and travel_s <= budget_s:
            travel_times[cell] = travel_s
            for edge in adjacency[cell]:
                heapq.heappush(queue, (travel_s + edge.cost_s, edge.next_cell))
    return pd.DataFrame(
        {"cell": list(travel_times), "travel_s": list(travel_times.values())}
    )
