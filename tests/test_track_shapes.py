"""Test simplification, resampling, stay points and encounters against reference implementations and edge cases."""

import math
import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    connect_duckdb,
    table,
    write_tables,
)
from waymark.operators import encounters, stays
from waymark.operators.encounters import companion_groups, user_encounters
from waymark.operators.simplify import simplify_tracks
from waymark.operators.stays import stay_points
from waymark.plans import spatial, spatial_sql, tracks
from waymark.plans.shared_sql import IS_VALID_FIX
from waymark.runtime import MAX_TASK_ROWS, TILE_ROWS, materialize, override_conf

DEGREES_PER_METER = 1 / 111195


def load_tracks_by_key(folder, key):
    query = f"SELECT {key}, date_time, id, lat, lon FROM trackpoints WHERE {key} NOTNULL AND {IS_VALID_FIX} ORDER BY ALL"
    for key_value, fixes in groupby(
        connect_duckdb(folder).sql(query).fetchall(), key=lambda row: row[0]
    ):
        yield key_value, [fix[1:] for fix in fixes]


def points(spark, fixes):
    rows = [
        (n, 1, user, lat, lon, 0, 0.0, timestamp_at(second))
        for n, (user, second, lat, lon) in enumerate(fixes)
    ]
    return table(spark, "trackpoints", rows)


def distance_to_segment(point, start, end):
    length_sq = math.dist(start, end) ** 2
    fraction = (
        sum((p - s) * (e - s) for p, s, e in zip(point, start, end)) / length_sq
        if length_sq
        else 0
    )
    return math.dist(
        point, [s + min(max(fraction, 0), 1) * (e - s) for s, e in zip(start, end)]
    )


def reference_douglas_peucker(coords, first, last):
    distances = {
        n: distance_to_segment(coords[n], coords[first], coords[last])
        for n in range(first + 1, last)
    }
    max_distance = max(distances.values(), default=0)
    if max_distance <= 25:
        return []
    split = min(
        n for n, distance in distances.items() if distance >= max_distance - 1e-6
    )
    return [
        *reference_douglas_peucker(coords, first, split),
        split,
        *reference_douglas_peucker(coords, split, last),
    ]


def test_simplification_matches_recursive_reference(spark, folder):
    expected = []
    for activity_id, fixes in load_tracks_by_key(folder, "activity_id"):
        coords = [
            (111195 * lon * math.cos(math.radians(fixes[0][2])), 111195 * lat)
            for *_, lat, lon in fixes
        ]
        retained_indices = sorted(
            {0, len(coords) - 1, *reference_douglas_peucker(coords, 0, len(coords) - 1)}
        )
        expected += [
            (fixes[n][1], activity_id, seq_no)
            for seq_no, n in enumerate(retained_indices, start=1)
        ]
    assert_rows_equal(tracks.simplify_tracks(spark, folder), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_simplification_reduces_straight_segments_to_endpoints(spark):
    fixes = [
        ("u", n, min(n, 150) * 0.0001, max(n - 150, 0) * 0.0001) for n in range(300)
    ]
    assert_rows_equal(
        simplify_tracks(points(spark, fixes)), [(0, 1, 1), (150, 1, 2), (299, 1, 3)]
    )


def test_resampling_matches_iterative_reference(spark, folder):
    expected = []
    for user_id, fixes in load_tracks_by_key(folder, "user_id"):
        deduped_fixes = [
            next(same_second)
            for _, same_second in groupby(fixes, key=lambda fix: fix[0])
        ]
        expected += [
            (user_id, time, lat, lon, False)
            for time, _, lat, lon in deduped_fixes
            if time.second == 0
        ]
        for (start_time, _, *start), (end_time, _, *end) in pairwise(deduped_fixes):
            if (end_time - start_time).total_seconds() >= 300 or abs(
                end[1] - start[1]
            ) > 180:
                continue
            for sample_time in (
                start_time.replace(second=0) + timedelta(minutes=n) for n in range(1, 7)
            ):
                if sample_time < end_time:
                    fraction = (sample_time - start_time) / (end_time - start_time)
                    expected.append(
                        (
                            user_id,
                            sample_time,
                            *(s + (e - s) * fraction for s, e in zip(start, end)),
                            True,
                        )
                    )
    assert_rows_equal(tracks.resample_tracks(spark, folder), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_stay_can_span_multiple_slices(spark):
    rng = random.Random(4)
    nearby_fixes = [
        ("u", 10 * n, rng.uniform(-90, 90) * DEGREES_PER_METER, 5.0)
        for n in range(1, 600)
    ]
    fixes = [
        ("u", 0, 0.0, 5.0),
        *nearby_fixes,
        ("u", 6000, 201 * DEGREES_PER_METER, 5.0),
    ]
    assert_rows_equal(
        stay_points(points(spark, fixes)),
        [("u", timestamp_at(0), timestamp_at(5990), 0.0, 5.0, 600)],
    )


def test_encounters_at_thresholds_and_across_antimeridian_and_pole(spark):
    fixes = [
        ("a", 0, 0.0, 179.9996),
        ("b", 60, 0.0, -179.9996),
        ("b", 60, 0.0, -179.9996),
        ("too late", 121, 0.0, -179.9996),
        ("too far", 0, 101 * DEGREES_PER_METER, 179.9996),
        ("b", 90_000, 89.9996, 0.0),
        ("c", 90_001, 89.9996, 180.0),
    ]
    expected = [
        ("a", "b", 2, 1, timestamp_at(0), timestamp_at(0)),
        ("b", "c", 1, 1, timestamp_at(90_000), timestamp_at(90_000)),
    ]
    assert_rows_equal(user_encounters(points(spark, fixes)), expected)
    assert_rows_equal(
        companion_groups(points(spark, fixes)), [(user, "a", 3) for user in "abc"]
    )


def test_companion_groups_handles_dense_cluster_without_enumerating_a_billion_pairs(
    spark,
):
    rng = random.Random(5)
    fixes = [
        (f"{n:05}", rng.randrange(60), rng.uniform(0, 0.0006), rng.uniform(0, 0.0006))
        for n in range(50_000)
    ]
    groups_df = companion_groups(points(spark, fixes))
    assert_rows_equal(
        groups_df.groupBy("group_id", "group_size").count(), [("00000", 50_000, 50_000)]
    )


def test_users_travelling_together_are_grouped_without_materializing_fixes_or_pairs(
    spark, monkeypatch
):
    materialized_counts = []
    monkeypatch.setattr(
        encounters,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    user_steps = [(user, step) for user in range(10) for step in range(100)]
    fixes = [
        (str(user), 30 * step, (90 * user + 40 * step) * DEGREES_PER_METER, 5.0)
        for user, step in user_steps
    ]
    assert_rows_equal(
        companion_groups(points(spark, fixes)),
        [(str(user), "0", 10) for user in range(10)],
    )
    assert sum(materialized_counts) == 0


@pytest.mark.parametrize("name", ["user_encounters", "companion_groups"])
def test_encounters_at_dense_cluster_boundaries_are_not_dropped_or_duplicated(
    spark, tmp_path, name
):
    rng, rows = random.Random(8), []
    for n in range(1500):
        lat, lon = (rng.gauss(0, 500) * DEGREES_PER_METER for _ in range(2))
        fix = (1, str(n // 2), lat, lon, 0, 0.0, timestamp_at(round(rng.gauss(0, 500))))
        rows += [
            (3 * n + copy_index, *fix) for copy_index in range(rng.choice([1, 1, 3]))
        ]
    folder = write_tables(tmp_path, {"trackpoints": rows})
    with override_conf(spark, {TILE_ROWS.key: 50}):
        assert_matches_sql(
            getattr(spatial, name)(spark, folder),
            folder,
            getattr(spatial_sql, name.upper()),
        )


def reference_stay_points(fixes, min_stay_s):
    """Compute the expected stay points for a single user whose fixes lie on the prime meridian."""
    runs = []
    for fix in fixes:
        if (
            not runs
            or fix[1] - runs[-1][-1][1] >= 3600
            or abs(math.radians(fix[2] - runs[-1][0][2])) * 6371 > 0.2
        ):
            runs.append([])
        runs[-1].append(fix)
    stay_runs = [run for run in runs if run[-1][1] - run[0][1] >= min_stay_s]
    return [
        (
            run[0][0],
            timestamp_at(run[0][1]),
            timestamp_at(run[-1][1]),
            *run[0][2:],
            len(run),
        )
        for run in stay_runs
    ]


@pytest.mark.parametrize(
    ("speeds", "most_passes"),
    [([1.4], 1), ([0.001], 2), ([0.01, 1.4, 30, 250, 500], 5)],
)
def test_stay_points_converge_in_few_passes_across_many_blocks(
    spark, monkeypatch, speeds, most_passes
):
    rng, fixes, distance_m = random.Random(1), [], 0.0
    while len(fixes) < 30_000:
        speed = rng.choice(speeds)
        for _ in range(rng.randrange(900)):
            fixes.append(
                (
                    "u",
                    len(fixes),
                    (distance_m := distance_m + speed) * DEGREES_PER_METER,
                    0.0,
                )
            )
    passes = []
    original_chained_entries = stays._chained_entries
    monkeypatch.setattr(
        stays,
        "_chained_entries",
        lambda *args: passes.append(1) or original_chained_entries(*args),
    )
    with override_conf(spark, {MAX_TASK_ROWS.key: 1200}):
        assert_rows_equal(
            stay_points(points(spark, fixes), min_stay_s=5),
            reference_stay_points(fixes, min_stay_s=5),
        )
    assert 1 <= len(passes) <= most_passes


def test_dense_cluster_pairs_are_not_skewed_across_partitions(spark, monkeypatch):
    pairs_per_partition = []

    def materialize_spy(df):
        if "packet_b" in df.columns:
            pairs_per_partition.extend(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return materialize(df)

    monkeypatch.setattr(encounters, "materialize", materialize_spy)
    colocated_df = points(spark, [(str(user), 0, 10.0, 10.0) for user in range(2000)])
    with override_conf(spark, {"spark.sql.shuffle.partitions": 8}):
        assert (
            user_encounters(colocated_df).count()
            == sum(pairs_per_partition)
            == 1_999_000
        )
    assert max(pairs_per_partition) <= sum(pairs_per_partition) / 4
