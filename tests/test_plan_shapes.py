"""Check physical plan properties that matter at scale: join strategy, pushdown, shuffles and scans."""

import re

import pytest

from tests.awkward import BUSY_ACTIVITY
from waymark.operators import tracks as track_operators
from waymark.plans import activities, maintenance, questions, spatial, tracks


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, folder):
        query(spark, folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        questions.task_report,
        activities.activity_at_timestamp,
        activities.overlapping_activities,
        maintenance.user_data_quality,
        tracks.assign_activity,
        tracks.assign_activity_cursor,
        tracks.activity_summary,
        tracks.split_trips,
        spatial.place_visits,
        spatial.nearest_place,
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_plans_use_only_equi_joins_and_no_python_udfs(plan_of, awkward_folder, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|Arrow",
        plan_of(query, awkward_folder),
    )


def test_timestamp_lookup_does_not_broadcast_even_for_small_inputs(
    plan_of, awkward_folder
):
    assert (
        count_plan_nodes(
            plan_of(activities.activity_at_timestamp, awkward_folder),
            "BroadcastExchange",
        )
        == 0
    )


def test_bounding_box_search_pushes_down_range_filters_and_prunes_columns(
    plan_of, sample_folder
):
    plan = plan_of(questions.users_near_point, sample_folder)
    assert "GreaterThanOrEqual(lat," in plan and "LessThanOrEqual(lon," in plan
    assert "ReadSchema: struct<user_id:string,lat:double,lon:double>" in plan


def test_year_filter_is_pushed_down_as_range_predicate(plan_of, sample_folder):
    assert "GreaterThanOrEqual(start_date_time,2008-01-01" in plan_of(
        questions.distance_travelled, sample_folder
    )


@pytest.mark.parametrize(
    "query", [tracks.speed_spikes, tracks.split_trips, tracks.fastest_kilometre]
)
def test_points_are_shuffled_once_without_skewed_groups(plan_of, sample_folder, query):
    assert count_plan_nodes(plan_of(query, sample_folder), "Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [tracks.segment_distances, tracks.assign_activity, questions.distance_travelled],
)
@pytest.mark.usefixtures("as_if_huge")
def test_skewed_groups_are_hash_partitioned_by_slice(plan_of, awkward_folder, query):
    assert re.search(
        r"hashpartitioning\(\w+#\w+, slice_no#", plan_of(query, awkward_folder)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_slice_summaries_scan_only_skewed_groups(plan_of, awkward_folder):
    assert f"EqualTo(activity_id,{BUSY_ACTIVITY})" in plan_of(
        tracks.labeled_points, awkward_folder
    )


@pytest.mark.usefixtures("as_if_huge")
def test_lag_and_lead_over_skewed_groups_share_one_extra_scan(plan_of, awkward_folder):
    assert (
        count_plan_nodes(plan_of(tracks.speed_spikes, awkward_folder), "Scan parquet")
        == 2
    )


def test_task_report_plans_slices_once(spark, sample_folder, monkeypatch):
    calls = []
    original_plan_slices = track_operators.plan_slices
    monkeypatch.setattr(
        track_operators,
        "plan_slices",
        lambda *args: calls.append(1) or original_plan_slices(*args),
    )
    questions.task_report(spark, sample_folder)
    assert len(calls) == 1
