"""Tests for the store, the JDBC export and the repair jobs that rewrite tables in place."""

import math
from datetime import datetime
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    table,
    write_tables,
)
from waymark import runtime
from waymark.jobs import cleaning, repairs
from waymark.plans import maintenance
from waymark.schemas import CORE_TABLES
from waymark.sources.jdbc import Database
from waymark.sources.store import Store
from waymark.sources.tables import ParquetFolder


@pytest.fixture
def filled(spark, store, awkward_folder):
    store.append(
        **{
            name: ParquetFolder(spark, awkward_folder).read(name)
            for name in CORE_TABLES
        }
    )
    return store


@pytest.mark.parametrize("write", [Store.append, Store.replace])
def test_failed_write_leaves_all_tables_unchanged(spark, store, write):
    store.append(users=table(spark, "users", [("kept", True)]))
    failing_col = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("made to fail"))
        .alias("log_no")
    )
    with pytest.raises(Exception, match="made to fail"):
        write(
            store,
            users=table(spark, "users", [("new", True)]),
            finished_logs=spark.range(100).select(failing_col),
        )
    assert_rows_equal(store.read("users"), [("kept", True)])
    assert not store.exists("finished_logs")


@pytest.mark.parametrize(
    ("write", "expected"), [(Store.append, [1, 2, 3]), (Store.replace, [3])]
)
def test_write_is_atomic_and_retryable_after_crash_at_any_catalog_step(
    spark, monkeypatch, write, expected
):
    def make_tables(row_id):
        return {
            "users": table(spark, "users", [(str(row_id),)]),
            "logs": table(spark, "logs", [(row_id,)]),
        }

    def read_ids(store):
        return [
            [int(row[0]) for row in collect_sorted_rows(store.read(name))]
            for name in ("users", "logs")
        ]

    def failing_sql(statement):
        if (
            statement.startswith(("ALTER", "CREATE"))
            and next(step_counter) == crash_step
        ):
            raise ConnectionError
        return original_sql(statement)

    original_sql = spark.sql
    new_tables = {"quarantine": table(spark, "quarantine", [("u",)]), **make_tables(3)}
    for crash_step in count():
        store, step_counter = Store.temporary(spark), count()
        store.append(**make_tables(1))
        store.append(**make_tables(2))
        try:
            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", failing_sql)
                write(store, **new_tables)
            break
        except ConnectionError:
            reopened_store = Store.open(spark, store.database)
        assert read_ids(reopened_store) == [[1, 2]] * 2 and not reopened_store.exists(
            "quarantine"
        )
        write(reopened_store, **new_tables)
        assert (
            read_ids(reopened_store) == [expected] * 2
            and reopened_store.read("quarantine").count() == 1
        )
    assert crash_step >= 6


def test_trackpoint_files_are_range_partitioned_by_user_and_time(
    spark, store, sample_folder
):
    with runtime.override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.append(
            trackpoints=ParquetFolder(spark, sample_folder)
            .read("trackpoints")
            .dropna(subset="date_time")
        )
    sort_key = F.struct("user_id", "date_time", "id")
    ranges = (
        store.read("trackpoints")
        .groupBy(F.input_file_name().alias("file"))
        .agg(F.min(sort_key), F.max(sort_key))
    )
    ranges = sorted(ranges.drop("file").collect())
    assert len(ranges) > 1 and all(
        earlier[1] < later[0] for earlier, later in pairwise(ranges)
    )


def test_reclaim_frees_unused_space_after_reload_and_drop(spark, awkward_folder):
    rows = maintenance.reclaim_store_space(spark, awkward_folder).collect()
    row_counts = {
        name: ParquetFolder(spark, awkward_folder).read(name).count()
        for name in CORE_TABLES
    }
    assert [
        (row.row_count, row.stored_bytes > 0, row.unused_bytes) for row in rows
    ] == [
        *((row_counts[name], True, 0) for name in CORE_TABLES),
        *[(None, False, 0)] * 3,
    ]


def test_reclaim_reports_but_does_not_delete_folders_from_other_runs(spark, store):
    spark.range(1).write.parquet(f"{store.location}/users/batch-of-an-earlier-run")
    assert_rows_equal(spark.read.parquet(*store.reclaim()), [(0,)])


def test_cleaning_preserves_rejected_rows_and_truncates_interpolated_altitude(
    spark, store
):
    readings = [
        (0, 1.0, -10),
        (0, 1.0, 5),
        (10, 9.0, 99),
        (20, 1.0, -777),
        (None, 1.0, 0),
        (25, 0.0, 0),
        (30, 1.0, 0),
    ]
    rows = [
        (n, None, "u", lat, 0.0, altitude, 0.0, timestamp_at(second))
        for n, (second, lat, altitude) in enumerate(readings)
    ]
    cleaning.clean_trackpoints(table(spark, "trackpoints", rows), store)
    assert_rows_equal(
        store.read("trackpoints").select("id", "altitude"), [(0, -10), (3, -3), (6, 0)]
    )
    reject_reasons = {1: "repeat", 2: "spike", 4: "no_time", 5: "bad_position"}
    assert_rows_equal(
        store.read("rejected_points"),
        [(*rows[n], reason) for n, reason in reject_reasons.items()],
    )


def test_store_location_supports_special_characters(spark, tmp_path):
    location = tmp_path / "it's 100% here"
    store = Store.open(spark, "odd_location", str(location))
    for user in ("first", "second"):
        store.replace(users=table(spark, "users", [(user, True)]))
    assert_rows_equal(store.read("users"), [("second", True)])
    assert list(tmp_path.iterdir()) == [location]


def test_replace_and_drop_report_old_files_as_unused_without_deleting_them(
    spark, store
):
    for write, user in [
        (store.append, "a"),
        (store.append, "b"),
        (store.replace, "c"),
        (store.append, "d"),
    ]:
        write(users=table(spark, "users", [(user, True)]))
    assert_rows_equal(store.read("users").select("id"), "cd")
    assert_rows_equal(spark.read.parquet(*store.unused_folders()).select("id"), "ab")
    store.drop()
    assert_rows_equal(spark.read.parquet(*store.unused_folders()).select("id"), "abcd")


def test_open_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="database name"):
        Store.open(spark, "a; b")


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in runtime.new_scratch_path(spark, "rows")


def test_broadcast_if_small_respects_row_limit(spark, capsys):
    with runtime.override_conf(
        spark,
        {runtime.MAX_BROADCAST_ROWS.key: 5, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        for row_count in (5, 6):
            spark.range(100).join(
                runtime.broadcast_if_small(spark.range(row_count)), "id"
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == (row_count == 5)


def test_jdbc_export_overwrites_tables_and_preserves_values(
    spark, tmp_path, awkward_folder
):
    long_id = "𠮷" * 40 + " "
    tables = {
        "users": [("", None), (long_id, True)],
        "activities": [
            (2**62, "", "", timestamp_at(0), None),
            (-(2**62), long_id, None, None, timestamp_at(1)),
            (0, "", "x " * 99),
        ],
        "trackpoints": [
            (1, None, "", math.nan, -math.inf, None, math.inf, timestamp_at(0)),
            (2, 0, "", 1e-300, 0.1, 7, None),
        ],
    }
    source = ParquetFolder(spark, write_tables(tmp_path, tables))
    database = Database.configured(spark)
    database.replace_tables(ParquetFolder(spark, awkward_folder))
    database.replace_tables(source)
    for name in CORE_TABLES:
        assert_rows_equal(database.read(name), collect_sorted_rows(source.read(name)))


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone_cls = spark.sparkContext._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    yield
    time_zone_cls.setDefault(original_zone)


@pytest.mark.usefixtures("jvm_in_new_york")
def test_jdbc_export_preserves_wall_clock_times_across_dst_transitions(spark, tmp_path):
    times = [
        datetime(2008, *month_day, hour, 30)
        for month_day in [(11, 2), (3, 9)]
        for hour in range(9)
    ]
    activities = [
        (activity_id, "u", "walk", time, None) for activity_id, time in enumerate(times)
    ]
    database = Database.configured(spark)
    database.replace_tables(
        ParquetFolder(spark, write_tables(tmp_path, {"activities": activities}))
    )
    assert_rows_equal(database.read("activities"), activities)
    hours_subquery = (
        "(SELECT id, HOUR(start_date_time) AS h FROM activities WHERE id < 9) hours"
    )
    assert_rows_equal(
        spark.read.jdbc(database.url, hours_subquery), enumerate(range(9))
    )


def test_retag_is_idempotent_and_changes_only_activity_id(filled):
    def retag():
        return repairs.retag_trackpoints(
            filled.read("activities"), filled.read("trackpoints"), filled
        )

    original_rows = collect_sorted_rows(filled.read("trackpoints").drop("activity_id"))
    assert not retag().isEmpty()
    assert retag().isEmpty()
    assert_rows_equal(filled.read("trackpoints").drop("activity_id"), original_rows)
