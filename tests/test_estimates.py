"""Check that approximate queries stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from waymark.operators import sketches
from waymark.plans import estimates
from waymark.plans.shared_sql import (
    ACTIVITY_WINDOW,
    IS_VALID_FIX,
    HAS_VALID_COORDS,
    cell,
    seconds,
    step_km,
)


def assert_close_user_counts(df, exact_rows):
    exact = {tuple(row[:-1]): row[-1] for row in exact_rows}
    estimated = {row[:-1]: row[-1] for row in collect_sorted_rows(df)}
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_users_per_cell(spark, folder):
    statement = f"""
        SELECT cell_y, cell_x, y, count(*), count(DISTINCT user_id)
        FROM (SELECT *, {cell(100)}, year(date_time) AS y FROM trackpoints WHERE {IS_VALID_FIX})
        GROUP BY cell_y, cell_x, ROLLUP (y)"""
    assert_close_user_counts(
        estimates.approx_users_per_cell(spark, folder),
        connect_duckdb(folder).sql(statement).fetchall(),
    )


def test_rolling_active_users(spark, folder):
    statement = """
        SELECT day, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT date_time::DATE AS day FROM trackpoints)
        JOIN trackpoints ON date_time::DATE BETWEEN day - 29 AND day GROUP BY day"""
    exact = connect_duckdb(folder).sql(statement).fetchall()
    assert_close_user_counts(
        estimates.approx_rolling_active_users(spark, folder), exact
    )


def test_user_sketches_merge_at_high_cardinality(spark):
    points_df = spark.range(300_000).selectExpr(
        "string(id % 100001) AS user_id",
        "0d AS lat",
        "0d AS lon",
        "make_timestamp_ntz(id % 2 + 1, 1, 1, 0, 0, 0) AS date_time",
    )
    exact = [
        (0, 0, 1, 150_000, 100_001),
        (0, 0, 2, 150_000, 100_001),
        (0, 0, None, 300_000, 100_001),
    ]
    assert_close_user_counts(sketches.approx_users_per_cell(points_df), exact)


def test_speed_quantiles(spark, folder):
    statement = f"""
        SELECT lower(transportation_mode), list(km * 3600 / s ORDER BY km / s)
        FROM (SELECT activity_id, {step_km(ACTIVITY_WINDOW)} AS km,
                     {seconds(f"lag(date_time) OVER {ACTIVITY_WINDOW}", "date_time")} AS s
              FROM trackpoints WHERE {IS_VALID_FIX})
        JOIN activities ON id = activity_id WHERE s BETWEEN 1 AND 299 AND transportation_mode NOTNULL GROUP BY 1"""
    speeds_by_mode = dict(connect_duckdb(folder).sql(statement).fetchall())
    rows = collect_sorted_rows(estimates.approx_speed_quantiles(spark, folder))
    assert {row[:2] for row in rows} == {
        (mode, len(speeds)) for mode, speeds in speeds_by_mode.items()
    }
    for mode, count, *quantiles in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                speeds_by_mode[mode][min_rank - 1] - 1e-6
                <= estimate
                <= speeds_by_mode[mode][max_rank - 1] + 1e-6
            )


def assert_heavy_hitters(df, exact_counts):
    total = sum(exact_counts.values())
    estimated = {
        (y, x): estimate
        for y, x, estimate, total_points in collect_sorted_rows(df)
        if total_points == total
    }
    assert estimated.keys() >= {
        cell_key for cell_key, count in exact_counts.items() if count >= 0.001 * total
    }
    for cell_key, estimate in estimated.items():
        assert (
            exact_counts[cell_key] >= 0.0005 * total
            and abs(estimate - exact_counts[cell_key]) <= 0.0005 * total
        )


def test_busiest_cells(spark, folder):
    counts = Counter(
        connect_duckdb(folder)
        .sql(f"SELECT {cell(1000)} FROM trackpoints WHERE {HAS_VALID_COORDS}")
        .fetchall()
    )
    assert_heavy_hitters(estimates.approx_busiest_cells(spark, folder), counts)


def test_busiest_cells_when_cardinality_exceeds_sketch_capacity(spark):
    # 200 cells each hold exactly 0.1% of the points; every remaining point is in a unique cell.
    cell_ids_df = spark.range(500_000, numPartitions=7).selectExpr(
        "if(id % 5 = 0, id % 1000, id + 1000) AS n"
    )
    points_df = cell_ids_df.selectExpr(
        "(n DIV 1000 + 0.5d) / 1000 AS lat", "(n % 1000 + 0.5d) / 1000 AS lon"
    )
    counts = Counter(
        divmod(n % 1000 if n % 5 == 0 else n + 1000, 1000) for n in range(500_000)
    )
    assert_heavy_hitters(sketches.approx_busiest_cells(points_df), counts)


def test_similar_routes_reach_90_percent_recall(spark, folder):
    assert_similar_routes(spark, folder)


def test_similar_routes_reach_90_percent_recall_on_large_dataset(spark, large_folder):
    assert_similar_routes(spark, large_folder)


def assert_similar_routes(spark, folder):
    statement = f"SELECT activity_id, {cell(500)} FROM trackpoints WHERE activity_id NOTNULL AND {HAS_VALID_COORDS}"
    cells_by_activity = defaultdict(set)
    for activity_id, *cell_key in connect_duckdb(folder).sql(statement).fetchall():
        cells_by_activity[activity_id].add(tuple(cell_key))
    routes = {
        activity_id: route
        for activity_id, route in cells_by_activity.items()
        if len(route) >= 5
    }

    def jaccard_similarity(a, b):
        return len(routes[a] & routes[b]) / len(routes[a] | routes[b])

    rows = collect_sorted_rows(estimates.approx_similar_routes(spark, folder))
    activities_by_cell = defaultdict(set)
    for activity_id, route in routes.items():
        for cell_key in route:
            activities_by_cell[cell_key].add(activity_id)
    candidates = {
        a: set().union(*(activities_by_cell[cell_key] for cell_key in route)) - {a}
        for a, route in routes.items()
    }
    ids_with_match = [
        a for a in routes if any(jaccard_similarity(a, b) >= 0.5 for b in candidates[a])
    ]
    assert len({row[0] for row in rows}) == len(rows) >= 0.9 * len(ids_with_match)
    for a, b, similarity in rows:
        assert (
            a != b
            and similarity >= 0.5
            and similarity == pytest.approx(jaccard_similarity(a, b))
        )
