"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of points."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import HOUR_S
from waymark.functions.geo import grid_cell, pack_cell, unpack_cell
from waymark.functions.labels import normalized_mode, has_mode
from waymark.functions.readings import (
    GAP_THRESHOLD_S,
    is_valid_fix,
    has_valid_coordinates,
    has_timestamp,
    step_distance_km,
    step_s,
)
from waymark.operators.tracks import group_points_by_activity

# HyperLogLog with 2**13 registers has a standard error of 1.2%, and is nearly exact for small cardinalities.
_HLL_BITS = 13
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Frequent-item sketches are first merged into this many buckets, so no single task merges every partition's sketch.
_MERGE_BUCKETS = 256


def approx_users_per_cell(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Return the exact point count and approximate distinct user count per cell and year.

    Rows with a null ``point_year`` are the rollup across all years.
    """
    keys = ["cell_y", "cell_x", "point_year"]
    fixes = points.where(is_valid_fix()).select(
        "user_id", *grid_cell(cells_per_degree), F.year("date_time")
    )
    yearly_sketches = _build_user_sketches(fixes.toDF("user_id", *keys), keys)
    return _estimate_users(
        yearly_sketches.withColumn(
            "point_year", F.explode(F.array("point_year", F.lit(None)))
        ),
        keys,
    )


def approx_rolling_active_users(points: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the exact point count and approximate distinct user count over a trailing ``window_days`` window.

    There is one row for each date with at least one point, and the window includes that date.
    """
    user_days = points.where(has_timestamp()).select(
        "user_id", F.col("date_time").cast("date").alias("day")
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    daily_sketches = _build_user_sketches(user_days, ["day"]).withColumn(
        "days_later", day_offsets
    )
    windows = daily_sketches.withColumn("point_date", F.date_add("day", "days_later"))
    estimates = _estimate_users(
        windows, ["point_date"], F.min("days_later").alias("days_idle")
    )
    return estimates.where(F.col("days_idle") == 0).drop("days_idle")


def approx_speed_quantiles(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 speed between consecutive fixes per mode, excluding time gaps."""
    modes = activities.where(has_mode()).select(
        F.col("id").alias("activity_id"), normalized_mode()
    )
    steps = (
        group_points_by_activity(points)
        .where(has_valid_coordinates())
        .join(modes)
        .previous("date_time", "lat", "lon")
        .rows
    )
    quantiles = {"p50_kmh": 0.5, "p90_kmh": 0.9, "p99_kmh": 0.99}
    speeds = F.percentile_approx(
        step_distance_km() * HOUR_S / step_s(),
        list(quantiles.values()),
        _QUANTILE_ACCURACY,
    )
    segments = steps.where(step_s().between(1, GAP_THRESHOLD_S - 1))
    return segments.groupBy("transportation_mode").agg(
        F.count("*").alias("segment_count"),
        *(speeds[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_busiest_cells(
    points: DataFrame, cells_per_degree: int = 1000, one_point_in: int = 1000
) -> DataFrame:
    """Find the cells with at least ``1 / one_point_in`` of all points, in a single pass without shuffling by cell.

    The sketch never underestimates, so there are no false negatives. It overestimates by at most
    ``3.5 * total_points / sketch_slots``, which here is less than a quarter of the threshold.
    """
    max_items_tracked = 12 * one_point_in
    cells = points.where(has_valid_coordinates()).select(
        pack_cell(*grid_cell(cells_per_degree)).alias("cell"),
        (F.spark_partition_id() % _MERGE_BUCKETS).alias("lot"),
    )
    partial_sketches = cells.groupBy("lot").agg(
        F.expr(f"approx_top_k_accumulate(cell, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("points"),
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would have no sketch to read.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("points").alias("total_points"),
    )
    top_cells = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1.5 * one_point_in)})")
    )
    return (
        merged_sketch.select(top_cells, "total_points")
        .where(F.col("count") * one_point_in >= F.col("total_points"))
        .select(
            *unpack_cell("item"), F.col("count").alias("approx_points"), "total_points"
        )
    )


def _build_user_sketches(df: DataFrame, keys: list[str]) -> DataFrame:
    # Hash the ids because the HLL sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS)
    return df.groupBy(keys).agg(
        F.count("*").alias("point_count"), user_sketch.alias("users")
    )


def _estimate_users(
    sketches: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
    return sketches.groupBy(keys).agg(
        F.sum("point_count").alias("point_count"), approx_users, *extra_aggs
    )
