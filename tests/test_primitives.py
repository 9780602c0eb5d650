"""Check that the primitives match naive implementations and split skewed groups across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, timestamp_at, collect_sorted_rows
from waymark.functions.geo import pack_cell, unpack_cell
from waymark.operators.reachability import compute_shortest_travel_times
from waymark.primitives.components import connected_components
from waymark.primitives.intervals import (
    join_containing_intervals,
    min_over_covering_intervals,
)
from waymark.primitives.medians import compute_median_bounds
from waymark.primitives.ordered import build_ordered_groups
from waymark.primitives.slicing import SLICE_COL, plan_slices
from waymark.runtime import MAX_TASK_ROWS, override_conf

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have a null key, and a third share one key and time. Most values are null."""
    rng = random.Random(3)
    rows = []
    for row_id in range(900):
        key, time = [
            (None, rng.choice([None, 1, 2])),
            ("hot", 5),
            (str(row_id % 40), rng.randrange(9)),
        ][row_id % 3]
        rows.append(
            (key, time, row_id, rng.randrange(-9, 9) if rng.random() < 0.04 else None)
        )
    return spark.createDataFrame(rows, "key STRING, time INT, id LONG, value LONG")


def test_slices_only_skewed_groups_even_with_tied_timestamps(skewed):
    slice_sizes_df = (
        plan_slices(skewed, ["key"], ["time", "id"])
        .assign(skewed)
        .groupBy("key", SLICE_COL)
        .count()
    )
    assert max(count for *_, count in collect_sorted_rows(slice_sizes_df)) < 100
    assert_rows_equal(
        slice_sizes_df.where(F.col(SLICE_COL) > 0).select("key").distinct(),
        [(None,), ("hot",)],
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "time"], []])
def test_sliced_windows_match_native_window_functions(skewed, keys):
    groups = build_ordered_groups(skewed, keys, ["time", "id"])
    assert groups.slicing.cuts
    value = F.col("value")
    groups = (
        groups.previous("value")
        .following("value")
        .first("value")
        .max_before(most=value)
    )

    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.first(value, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.first(value, ignorenulls=True).over(window),
        F.max(value).over(preceding_window),
        F.sum(F.zeroifnull(value)).over(window),
        F.row_number().over(window),
    )
    assert_rows_equal(
        groups.running_sum(total=value).numbered("n").rows,
        collect_sorted_rows(expected_df),
    )


def test_salted_join_matches_unsalted_join(spark, skewed):
    df = skewed.fillna("other", ["key"])
    lookup_df = spark.createDataFrame(
        [("hot", "a"), ("other", "b"), ("2", "c"), ("absent", "d")], ["key", "name"]
    )
    joined_df = build_ordered_groups(df, ["key"], ["time", "id"]).join(lookup_df).rows
    assert_rows_equal(joined_df, collect_sorted_rows(df.join(lookup_df, "key")))


def test_handles_thousands_of_slices_and_mismatched_join_key_types(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    with override_conf(spark, {"spark.sql.shuffle.partitions": 4000}):
        groups = build_ordered_groups(df, ["key"], ["id"])
    assert len(groups.slicing.cuts) > 20_000
    hot_key_df = (
        groups.join(spark.createDataFrame([(-1,)], "key INT"))
        .previous("id")
        .numbered("n")
        .rows
    )
    assert_rows_equal(
        hot_key_df,
        [(-1, 3 * n, 3 * n - 3 if n else None, n + 1) for n in range(30_000)],
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(1).sample(range(400), 400)
    star = range(1000, 1200)
    edges = [*zip(chain, chain[1:]), *((star[-1], leaf) for leaf in star), (-5, -5)]
    expected = [
        *((node, 0, 400) for node in chain),
        *((node, 1000, 200) for node in star),
        (-5, -5, 1),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a LONG, b LONG")), expected
    )


@pytest.mark.parametrize("length", [0, 12])
def test_small_graph_is_not_coalesced_into_single_task(spark, monkeypatch, length):
    edges_df = spark.range(length).select(
        F.col("id").alias("a"), ((F.col("id") + 1) % 12).alias("b")
    )
    for method_name in ("coalesce", "mapInPandas"):
        monkeypatch.setattr(
            type(edges_df),
            method_name,
            lambda *_: pytest.fail("The graph was handed to a single task."),
        )
    with override_conf(spark, {MAX_TASK_ROWS.key: MAX_TASK_ROWS.default}):
        assert_rows_equal(
            connected_components(edges_df),
            [(node, 0, length) for node in range(length)],
        )


def test_shortest_path_can_leave_and_reenter_tile(spark):
    rows = [
        (0, 1, 50),
        (0, -100, 5),
        (-100, 200, 0),
        (200, 1, 5),
        (1, 2, 90),
        (2, 3, 1),
        (2, 0, 0),
    ]
    edges_df = spark.createDataFrame(rows, "a INT, b INT, cost_s LONG").select(
        pack_cell("a", "a").alias("cell"),
        pack_cell("b", "b").alias("next_cell"),
        "cost_s",
    )
    travel_times_df = compute_shortest_travel_times(
        edges_df, pack_cell(F.lit(0), F.lit(0)), budget_s=100
    )
    expected = {0: 0, -100: 5, 200: 5, 1: 10, 2: 100}
    assert_rows_equal(
        travel_times_df.select(*unpack_cell("cell"), "travel_s"),
        [(n, n, cost) for n, cost in expected.items()],
    )


def test_interval_joins_handle_durations_from_seconds_to_millennia(spark):
    rng = random.Random(2)
    starts = [rng.randrange(-2_000_000_000, 10**6) for _ in range(60)]
    intervals = [
        (n, start, start + round(10 ** (n / 5.3)) - 2) for n, start in enumerate(starts)
    ]
    probe_times = sorted(
        {
            bound + offset
            for _, *bounds in intervals
            for bound in bounds
            for offset in (-1, 0, 1)
        }
    )
    probes_df = spark.createDataFrame(
        [(timestamp_at(t),) for t in probe_times], "t TIMESTAMP_NTZ"
    )
    intervals_df = spark.createDataFrame(
        [(n, timestamp_at(start), timestamp_at(end)) for n, start, end in intervals],
        "n INT, start TIMESTAMP_NTZ, end TIMESTAMP_NTZ",
    )

    expected_pairs = [
        (timestamp_at(t), n)
        for t in probe_times
        for n, start, end in intervals
        if start <= t < end
    ]
    assert_rows_equal(
        join_containing_intervals(
            probes_df, intervals_df, [], "t", "start", "end"
        ).select("t", "n"),
        expected_pairs,
    )
    expected_min = {
        timestamp_at(t): n
        for t in probe_times
        for n, start, end in reversed(intervals)
        if start <= t <= end
    }
    assert_rows_equal(
        min_over_covering_intervals(
            probes_df, intervals_df, [], "t", "start", "end", "n"
        ),
        expected_min.items(),
    )


def test_median_bounds_match_low_and_high_medians(spark):
    groups = {
        size: random.Random(size).choices(range(6), k=size) for size in range(1, 12)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key INT, value INT"
    )
    expected = [
        (key, key, statistics.median_low(v), statistics.median_high(v))
        for key, v in groups.items()
    ]
    assert_rows_equal(compute_median_bounds(df, ["key"], "value"), expected)
