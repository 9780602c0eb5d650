"""Test queries against hand-computed results on small inputs. Times are offsets from noon on Sunday 1 June 2008."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, timestamp_at, write_tables
from waymark.functions.clock import DAY_S, HOUR_S
from waymark.plans import activities, maintenance, spatial, tracks

KM_PER_DEGREE = 111.19492664455873


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on labels (user, mode, start, end) and fixes (activity_id, user, lat, lon, second). IDs start at 1."""

    def run_query(query, labels=(), fixes=(), **table_overrides):
        tables = {
            "activities": [
                (n, user, mode, timestamp_at(start), timestamp_at(end))
                for n, (user, mode, start, end) in enumerate(labels, 1)
            ],
            "trackpoints": [
                (n, *fix, 0, None, timestamp_at(second))
                for n, (*fix, second) in enumerate(fixes, 1)
            ],
            "places": [
                (1, "", "", 1.0, 0.0, 0.1),
                (2, "", "", 2.0, 0.0, 0.1),
                (3, "", "", 0.0, -179.5, 0.1),
            ],
        }
        return query(spark, write_tables(tmp_path, tables | table_overrides))

    return run_query


def test_fastest_kilometre(run):
    # Each step is 556 m, so any two cover a kilometre. The steps take 100, 30, 20 and 30 seconds.
    fixes = [
        (1, "u", 0.005 * step, 0.0, second)
        for step, second in enumerate([0, 100, 130, 150, 180])
    ]
    assert_rows_equal(
        run(tracks.fastest_kilometre, fixes=[*fixes, (2, "u", 0.0, 0.0, 0)]),
        [(1, 50, timestamp_at(100))],
    )


def test_mode_time_by_hour(run):
    midnight = 12 * HOUR_S
    labels = [
        ("u", "Bus", midnight - 600, midnight + HOUR_S),
        ("v", "bus", midnight, midnight + 5),
        ("u", "car", 9, 9),
    ]
    assert_rows_equal(
        run(activities.mode_time_by_hour, labels),
        [("bus", 7, 23, 600, 1), ("bus", 1, 0, 3605, 2)],
    )


def test_monthly_mode_share(run):
    july, september = 30 * DAY_S, 100 * DAY_S
    labels = [
        ("u", "walk", 0, 1),
        *[("u", "Walk", july, 1)] * 3,
        ("v", "bus", july, 1),
        ("v", "bus", september, 1),
    ]
    expected = [
        (date(2008, 6, 1), "walk", 1, 1, 1.0, None),
        (date(2008, 7, 1), "walk", 3, 1, 0.75, 1.0),
        (date(2008, 7, 1), "bus", 1, 1, 0.25, 0.0),
        (date(2008, 9, 1), "bus", 1, 1, 1.0, None),
    ]
    assert_rows_equal(run(activities.monthly_mode_share, labels), expected)


def test_mode_transitions(run):
    labels = [
        ("u", "walk", 0, 10),
        ("u", "WALK", 0, 10),
        ("u", "bus", 309, 400),
        ("u", "car", 700, 800),
    ]
    labels += [("v", "walk", 0, 10), ("v", "taxi", 5, 20)]
    assert_rows_equal(
        run(activities.mode_transitions, labels),
        [("walk", "bus", 1, 1, 0.5), ("walk", "taxi", 1, 1, 0.5)],
    )


def test_home_cells(run):
    first_day_fixes = [
        (None, "u", lat, 0.0, second)
        for second, lat in enumerate([-0.005, 1.0, 1.0, 1.0, 1.0])
    ]
    assert_rows_equal(
        run(
            spatial.home_cells,
            fixes=[*first_day_fixes, (None, "u", -0.005, 0.0, DAY_S)],
        ),
        [("u", -1, 0, 3, 2)],
    )


def test_nearest_place(run):
    fixes = [(1, "u", 1.0, 0.0, 0), (1, "u", 1.75, 0.0, 9), (2, "u", 0.0, 179.5, 0)]
    assert_rows_equal(
        run(spatial.nearest_place, fixes=fixes),
        [(1, 2, KM_PER_DEGREE / 4), (2, 3, KM_PER_DEGREE)],
    )


def test_place_visits(run):
    fixes = [
        (None, "u", lat, 0.0, second)
        for lat, second in [(1.0, 0), (5.0, 100), (1.05, 299), (1.0, 599)]
    ]
    assert_rows_equal(
        run(spatial.place_visits, fixes=fixes),
        [
            (1, "u", timestamp_at(0), timestamp_at(299), 2),
            (1, "u", timestamp_at(599), timestamp_at(599), 1),
        ],
    )


def test_frequent_place_sets(run):
    fixes = [
        (None, "u", lat, 0.0, day * DAY_S) for day in range(3) for lat in (1.0, 2.0)
    ]
    fixes += [(None, "u", 0.0, -179.5, day * DAY_S) for day in (1, 2, 3)]
    assert_rows_equal(
        run(spatial.frequent_place_sets, fixes=fixes), [([1, 2], 3, 0.75)]
    )


def test_rank_places_and_users(run):
    # User u visits both places and v only the first, so the scores are ratios of Fibonacci numbers.
    fixes = [
        (None, "u", 1.0, 0.0, 0),
        (None, "u", 2.0, 0.0, 1),
        (None, "v", 1.0, 0.0, 0),
    ]
    inverse_phi = (5**0.5 - 1) / 2
    expected_users = [
        ("user", "u", None, inverse_phi),
        ("user", "v", None, 1 - inverse_phi),
    ]
    expected_places = [
        ("place", None, 1, inverse_phi),
        ("place", None, 2, 1 - inverse_phi),
    ]
    assert_rows_equal(
        run(spatial.rank_places_and_users, fixes=fixes),
        expected_users + expected_places,
    )


def test_distance_rollup(run):
    labels = [("u", "walk", 0, 9), ("v", "Walk", 0, 9)]
    km = KM_PER_DEGREE
    expected = [
        ("user", "walk", 2008, "u", 1, km),
        ("user", "walk", 2008, "v", 1, 0.0),
        ("year", "walk", 2008, None, 2, km),
        ("mode", "walk", None, None, 2, km),
        ("all", None, None, None, 2, km),
    ]
    assert_rows_equal(
        run(
            tracks.distance_rollup,
            labels,
            [(1, "u", 0.0, 0.0, 0), (1, "u", 1.0, 0.0, 5)],
        ),
        expected,
    )


def test_yearly_leaderboard(run):
    labels = [(user, "walk", 0, 999) for user in "uvw"]
    fixes = [(activity_id, "any", 0.0, 0.0, 0) for activity_id in (1, 2, 3)]
    fixes += [(1, "u", 1.0, 0.0, 10), (2, "v", 2.0, 0.0, 299), (3, "w", 3.0, 0.0, 300)]
    expected = [
        ("walk", 2008, 1, "v", 1, 2 * KM_PER_DEGREE),
        ("walk", 2008, 2, "u", 1, KM_PER_DEGREE),
    ]
    assert_rows_equal(run(tracks.yearly_leaderboard, labels, fixes), expected)


def test_user_data_quality(run):
    points = [
        (1, 1, "u", 1.0, 1.0, 5, 39600.5, timestamp_at(0)),
        (2, 1, "u", 0.0, 0.0, -777, 39600.6, timestamp_at(10)),
        (3, None, "u", 91.0, 1.0, None, 39600.5, None),
        (4, 7, "u", 1.0, 1.0, -5, None, timestamp_at(1)),
    ]
    profile_df = run(
        maintenance.user_data_quality, [("u", "walk", 0, 10)], trackpoints=points
    )
    assert_rows_equal(profile_df, [("u", 4, 1, 2, 2, 1, 1, 2)])
