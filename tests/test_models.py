"""Check that models beat simple baselines on held-out data, without leaking it into training."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    connect_duckdb,
    collect_sorted_rows,
    table,
)
from waymark.functions.clock import DAY_S
from waymark.functions.labels import COMMON_MODES
from waymark.models import duration, modes, next_cell
from waymark.models.mislabels import flag_mislabeled_activities
from waymark.models.recommendations import recommend_places
from waymark.models.training import is_held_out
from waymark.operators.timeline import overlapping_activities
from waymark.plans import predictions
from waymark.plans.shared_sql import IS_VALID_FIX, seconds
from waymark.plans.spatial_sql import CELL_MOVES, SIGHTINGS
from waymark.sources.tables import read_tables

FIX_COUNT_SQL = (
    f"(SELECT count(*) FROM trackpoints WHERE activity_id = a.id AND {IS_VALID_FIX})"
)


@pytest.fixture
def sample(spark, sample_folder):
    return read_tables(spark, sample_folder, "activities", "trackpoints")


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_transport_mode,
        predictions.infer_unlabeled_activities,
        predictions.flag_mislabeled_activities,
        predictions.predict_activity_duration,
        predictions.predict_next_cell,
        predictions.cluster_users,
        predictions.recommend_places,
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_models_handle_edge_case_and_empty_tables(
    spark, query, awkward_folder, empty_folder
):
    edge_case_df = query(spark, awkward_folder)
    empty_df = query(spark, empty_folder)
    assert all(
        np.isfinite(value)
        for row in collect_sorted_rows(edge_case_df)
        for value in row
        if isinstance(value, float)
    )
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()


def test_mode_prediction_beats_majority_class_baseline(spark, sample_folder):
    rows = collect_sorted_rows(predictions.predict_transport_mode(spark, sample_folder))
    statement = f"""
        SELECT id, lower(transportation_mode) AS mode FROM activities a
        WHERE day(start_date_time) % 5 = 0 AND mode IN {COMMON_MODES} AND {FIX_COUNT_SQL} >= 5 ORDER BY id"""
    assert [row[:2] for row in rows] == connect_duckdb(sample_folder).sql(
        statement
    ).fetchall()
    majority_count = max(Counter(actual for _, actual, _ in rows).values())
    assert sum(
        actual == predicted for _, actual, predicted in rows
    ) >= majority_count + 0.15 * len(rows)


def test_duration_prediction_beats_median_baseline(spark, sample_folder):
    statement = f"""
        SELECT id, {seconds("start_date_time", "end_date_time")} AS s, day(start_date_time) % 5 = 0 FROM activities a
        WHERE transportation_mode NOTNULL AND s > 0 AND {FIX_COUNT_SQL} >= 2 ORDER BY id"""
    activities = connect_duckdb(sample_folder).sql(statement).fetchall()
    rows = collect_sorted_rows(
        predictions.predict_activity_duration(spark, sample_folder)
    )
    assert [row[:2] for row in rows] == [
        (activity_id, duration_s)
        for activity_id, duration_s, held_out in activities
        if held_out
    ]
    train_median = statistics.median(
        duration_s for _, duration_s, held_out in activities if not held_out
    )
    median_error = statistics.median(
        abs(actual - predicted) for _, actual, predicted in rows
    )
    assert median_error <= 0.7 * statistics.median(
        abs(actual - train_median) for _, actual, _ in rows
    )


@pytest.mark.parametrize(
    ("predict", "answer", "changed"),
    [
        (
            modes.predict_transport_mode,
            "transportation_mode",
            "replace(transportation_mode, 'walk', 'subway')",
        ),
        (
            duration.predict_activity_duration,
            "end_date_time",
            "end_date_time + (end_date_time - start_date_time)",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(sample, predict, answer, changed):
    activities_df, points_df = sample
    held_out = is_held_out("start_date_time")
    altered_df = activities_df.withColumn(
        answer, F.when(held_out, F.expr(changed)).otherwise(F.col(answer))
    )
    original_rows = collect_sorted_rows(predict(activities_df, points_df))
    altered_rows = collect_sorted_rows(predict(altered_df, points_df))
    assert original_rows != altered_rows
    assert [(row[0], row[2]) for row in original_rows] == [
        (row[0], row[2]) for row in altered_rows
    ]
    assert_rows_equal(
        predict(activities_df.where(held_out), points_df),
        [(*row[:2], None) for row in original_rows],
    )


def test_flags_injected_label_errors_with_few_false_positives(sample):
    activities_df, points_df = sample
    is_mislabeled = (F.col("transportation_mode") == "subway") & (F.col("id") % 3 == 0)
    eligible_df = (
        points_df.groupBy(F.col("activity_id").alias("id")).count().where("count >= 10")
    )
    mislabeled_ids = {
        row.id
        for row in activities_df.where(is_mislabeled).join(eligible_df, "id").collect()
    }
    noisy_mode = F.when(is_mislabeled, "walk").otherwise(F.col("transportation_mode"))
    flagged = flag_mislabeled_activities(
        activities_df.withColumn("transportation_mode", noisy_mode), points_df
    ).collect()

    true_positives = [row for row in flagged if row.activity_id in mislabeled_ids]
    assert len(true_positives) >= 0.8 * len(mislabeled_ids) > 3
    assert (
        Counter(row.likelier_mode for row in true_positives).most_common(1)[0][0]
        == "subway"
    )
    assert len(flagged) - len(true_positives) <= 0.05 * activities_df.count()


def test_next_cell_prediction_beats_most_frequent_successor_baseline(
    spark, sample_folder
):
    successor_counts = defaultdict(Counter)
    held_out = {}
    for move_id, timestamp, origin, target, _ in (
        connect_duckdb(sample_folder).sql(CELL_MOVES).fetchall()
    ):
        if timestamp.day % 5:
            successor_counts[tuple(origin)][tuple(target)] += 1
        else:
            held_out[move_id] = (tuple(origin), tuple(target))
    rows = collect_sorted_rows(predictions.predict_next_cell(spark, sample_folder))
    assert [row[:3] for row in rows] == sorted(
        (move_id, *target) for move_id, (_, target) in held_out.items()
    )
    assert all(None not in row for row in rows)
    top_successors = {
        origin: counts.most_common(1)[0][0]
        for origin, counts in successor_counts.items()
    }
    baseline_hits = sum(
        top_successors.get(origin) == target for origin, target in held_out.values()
    )
    assert sum(row[1:3] == row[3:] for row in rows) >= 1.5 * baseline_hits


def test_learns_repeated_multi_cell_step_from_training_moves_only(spark):
    # On 1 to 3 June the user moves three cells north. On the held-out 5 June they move south, and far more often.
    trips = [(day * DAY_S, 0.035) for day in range(3)] + [
        (4 * DAY_S + n * 1000, -0.005) for n in range(20)
    ]
    fixes = [
        fix
        for offset_s, lat in trips
        for fix in ((offset_s, 0.005), (offset_s + 60, lat))
    ]
    rows = [
        (n, None, "u", lat, 0.005, 0, 0.0, timestamp_at(offset_s))
        for n, (offset_s, lat) in enumerate(fixes)
    ]
    assert_rows_equal(
        next_cell.predict_next_cell(table(spark, "trackpoints", rows)).drop("id"),
        [(-1, 0, 3, 0)] * 20,
    )


def test_step_model_counts_each_move_once_per_context_type(sample):
    moves_df = next_cell.extract_move_features(sample[1], 100)
    assert next_cell.fit_step_model(moves_df).agg(F.sum("count")).first()[
        0
    ] == moves_df.count() * len(next_cell._CONTEXT_WEIGHTS)


def test_held_out_visits_do_not_leak_into_recommendations(spark):
    places_df = table(
        spark,
        "places",
        [(place_id, "", "", float(place_id), 0.0, 0.1) for place_id in range(12)],
    )

    def get_recommendations(last_place):
        visits = [
            (str(user), step, place)
            for user in range(6)
            for step, place in enumerate([user, user + 1, last_place])
        ]
        rows = [
            (n, None, user, float(place), 0.0, 0, 0.0, timestamp_at(step))
            for n, (user, step, place) in enumerate(visits)
        ]
        return collect_sorted_rows(
            recommend_places(table(spark, "trackpoints", rows), places_df)
        )

    assert (
        get_recommendations(last_place=10) == get_recommendations(last_place=11) != []
    )


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, large_folder
):
    mode_shares_sql = ", ".join(f"avg((mode = '{mode}')::INT)" for mode in COMMON_MODES)
    statement = f"""
        SELECT user_id, count(*), {mode_shares_sql} FROM (SELECT user_id, lower(transportation_mode) AS mode FROM activities)
        WHERE mode IN {COMMON_MODES} GROUP BY user_id ORDER BY user_id"""
    users = connect_duckdb(large_folder).sql(statement).fetchall()
    rows = collect_sorted_rows(predictions.cluster_users(spark, large_folder))
    assert [row[:2] for row in rows] == [user[:2] for user in users]

    features = np.array([user[2:] for user in users])
    clusters = np.array([row[2] for row in rows])
    centroids = np.array(
        [features[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_folder):
    statement = f"""
        SELECT user_id, list(place_id ORDER BY found_at, place_id)
        FROM (SELECT user_id, place_id, min(date_time) AS found_at FROM {SIGHTINGS} GROUP BY ALL) GROUP BY user_id"""
    visited = dict(connect_duckdb(large_folder).sql(statement).fetchall())
    held_out = {
        user: places.pop() for user, places in visited.items() if len(places) >= 3
    }
    recommended = defaultdict(list)
    for user, rank_no, place in collect_sorted_rows(
        predictions.recommend_places(spark, large_folder)
    ):
        assert (
            rank_no == len(recommended[user]) + 1
            and place not in visited[user] + recommended[user]
        )
        recommended[user].append(place)
    assert {user: len(places) for user, places in recommended.items()} == dict.fromkeys(
        held_out, 5
    )

    popular_places = [
        place
        for place, _ in Counter(
            place for places in visited.values() for place in places
        ).most_common()
    ]
    baseline_hits = sum(
        held_out[user]
        in [place for place in popular_places if place not in visited[user]][:5]
        for user in held_out
    )
    assert (
        sum(held_out[user] in recommended[user] for user in held_out)
        >= 2 * baseline_hits
    )
