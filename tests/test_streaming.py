"""Micro-batch tests for the streaming jobs: late data, duplicates, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import MALFORMED_LOG_LINES
from tests.support import assert_rows_equal, timestamp_at, table
from waymark.runtime import override_conf
from waymark.schemas import LONG, TEXT, build_schema
from waymark.streaming.counts import ActivityCounter, HourlyCellCounter
from waymark.streaming.feeds import StreamInput
from waymark.streaming.history import build_user_filter
from waymark.streaming.ingest import LabelMatcher, LogLoader
from waymark.streaming.odometer import DistanceTracker
from waymark.streaming.sessions import GapAlerter, TripTracker
from waymark.streaming.sinks import AppendTable, UpsertTable

KM_PER_DEGREE = 111.19492664455873


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes rows to a job's input streams and runs the job until all are processed."""

    def write_and_run(job, **tables):
        sources = [
            StreamInput(spark, str(tmp_path / "inboxes" / name), name)
            for name in tables
        ]
        for source in sources:
            source.deliver(table(spark, source.table, tables[source.table]))
        job.start(
            *(source.stream() for source in sources), availableNow=True
        ).awaitTermination()

    return write_and_run


def make_point(line_no, second, lat=0.0, delay_s=0, user="u"):
    return (
        user,
        "log",
        line_no,
        lat,
        0.0,
        0,
        0.0,
        timestamp_at(second),
        timestamp_at(second + delay_s),
    )


def test_out_of_order_point_merges_two_trips(spark, tmp_path, feed):
    job = TripTracker(spark, str(tmp_path))
    feed(job, staged_points=[make_point(1, 0), make_point(3, 300), make_point(4, 600)])
    assert job.trips.read().count() == 3
    feed(
        job,
        staged_points=[
            make_point(2, 299),
            make_point(3, 300),
            make_point(5, 500, delay_s=86401),
        ],
    )
    assert_rows_equal(
        job.trips.read(),
        [
            ("u", timestamp_at(0), timestamp_at(300), 3),
            ("u", timestamp_at(600), timestamp_at(600), 1),
        ],
    )


def test_out_of_order_points_update_then_retract_gap_alert(spark, tmp_path, feed):
    job = GapAlerter(spark, str(tmp_path))
    feed(job, staged_points=[make_point(1, 0), make_point(4, 659)])
    assert_rows_equal(
        job.alerts.read(), [("u", "log", timestamp_at(0), timestamp_at(659), 10)]
    )
    feed(job, staged_points=[make_point(2, 299)])
    assert_rows_equal(
        job.alerts.read(), [("u", "log", timestamp_at(299), timestamp_at(659), 6)]
    )
    feed(job, staged_points=[make_point(3, 400)])
    assert job.alerts.read().isEmpty()


def test_out_of_order_point_updates_distance_in_event_time_order(spark, tmp_path, feed):
    job = DistanceTracker(spark, str(tmp_path))
    feed(job, staged_points=[make_point(1, 0), make_point(9000, 20, lat=1.0)])
    assert_rows_equal(
        job.users.read(), [("u", 2, KM_PER_DEGREE, timestamp_at(20), 1.0, 0.0)]
    )
    feed(job, staged_points=[make_point(2, 10, lat=-1.0), make_point(1, 0)])
    assert_rows_equal(
        job.users.read(), [("u", 3, 3 * KM_PER_DEGREE, timestamp_at(20), 1.0, 0.0)]
    )


def test_late_points_are_recorded_once_and_clock_skew_does_not_affect_other_users(
    spark, tmp_path, feed
):
    job = HourlyCellCounter(spark, str(tmp_path))
    late_point = make_point(2, 0, delay_s=86401)
    next_year = 365 * 86400
    feed(
        job,
        staged_points=[
            make_point(1, 0, delay_s=86400),
            late_point,
            make_point(1, next_year, delay_s=-next_year, user="fast"),
        ],
    )
    feed(
        job, staged_points=[late_point, make_point(3, 3599), make_point(1, 5, user="v")]
    )
    assert_rows_equal(job.late_points.read(), [late_point])
    assert_rows_equal(
        job.counts.read(),
        [(timestamp_at(0), 0, 0, 3, 2), (timestamp_at(next_year), 0, 0, 1, 1)],
    )


def test_labels_and_points_match_once_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    job = LabelMatcher(spark, str(tmp_path))
    feed(job, staged_points=[make_point(1, 0)], activities=[])
    feed(
        job,
        staged_points=[make_point(2, 5), make_point(1, 0)],
        activities=[(1, "u", None, timestamp_at(0), timestamp_at(10))],
    )
    feed(job, staged_points=[make_point(3, 9), make_point(4, 10)], activities=[])
    assert_rows_equal(
        job.matches.read().select("activity_id", "line_no"), [(1, 1), (1, 2), (1, 3)]
    )


def test_malformed_upload_is_quarantined(spark, tmp_path, feed):
    job = LogLoader(spark, str(tmp_path))
    feed(
        job,
        trajectory_files=[
            ("u", "log", "\n" * 6 + MALFORMED_LOG_LINES[0], timestamp_at(0))
        ],
    )
    assert job.points.read().isEmpty()
    assert_rows_equal(
        job.quarantine.read(), [("u", "trajectory", "log", 7, MALFORMED_LOG_LINES[0])]
    )


@pytest.mark.parametrize("last_written", ["modes", "users"])
def test_counts_exactly_once_when_job_crashes_after_write(
    spark, tmp_path, feed, monkeypatch, last_written
):
    original_append = AppendTable.append

    def append_and_crash(self, batch_id, df):
        original_append(self, batch_id, df)
        if self.folder.endswith(last_written):
            raise ConnectionError

    feed(
        ActivityCounter(spark, str(tmp_path)),
        activities=[(1, "u", "walk"), (2, "v", None)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", append_and_crash)
        feed(ActivityCounter(spark, str(tmp_path)), activities=[(3, "u", "Bus")])
    job = ActivityCounter(spark, str(tmp_path))
    feed(job, activities=[(4, "u", "bus")])
    assert_rows_equal(job.users.read(), [("u", 3, "bus", 2), ("v", 1, None, 0)])


def test_append_table_ignores_failed_and_replayed_batches_and_compacts_files(
    spark, tmp_path
):
    sink = AppendTable(spark, str(tmp_path), build_schema(id=LONG))
    with pytest.raises(Exception, match="made to fail"):
        sink.append(
            0,
            spark.range(9).select(F.raise_error("made to fail").cast(LONG).alias("id")),
        )
    assert sink.read().isEmpty()

    for batch_id in [*range(16), 15, 16, 16]:
        sink.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert_rows_equal(sink.read(), [(n,) for n in range(17)])
    assert_rows_equal(sink.read(before=3), [(0,), (1,), (2,)])
    assert len(sink.read().inputFiles()) == 2


def test_upsert_table_compaction_deduplicates_keys_and_clusters_by_user(
    spark, tmp_path, capsys
):
    sink = UpsertTable(
        spark, str(tmp_path), build_schema(user_id=TEXT), build_schema(total=LONG)
    )

    def make_batch(batch_id):
        """Build a batch that updates every user's total and deletes one user."""
        users_df = spark.range(100 + batch_id, 200, numPartitions=1)
        return users_df.select(
            F.col("id").cast(TEXT).alias("user_id"), F.lit(batch_id).alias("total")
        )

    for batch_id in range(32):
        with override_conf(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": batch_id % 16 < 15}
        ):
            sink.revise(batch_id, make_batch(batch_id - 1), make_batch(batch_id))
    assert_rows_equal(sink.read(), make_batch(31).collect())
    for batch_range, live_count, deleted_count in [("0-16", 85, 0), ("16-32", 69, 16)]:
        compacted_df = spark.read.parquet(f"{tmp_path}/batches-{batch_range}/*")
        assert_rows_equal(
            compacted_df.agg(F.count("*"), F.count_if("is_deleted")),
            [(live_count + deleted_count, deleted_count)],
        )
        may_contain_user = (F.min("user_id") <= "150") & (F.max("user_id") >= "150")
        files = (
            compacted_df.groupBy(F.input_file_name()).agg(may_contain_user).collect()
        )
        assert sorted(file[1] for file in files) == [False, False, False, True]

    batch_df = make_batch(31).where("user_id = '150'")
    sink.read(
        among=batch_df.select("user_id"), since=build_user_filter(batch_df)
    ).explain("formatted")
    assert "EqualTo(user_id,150)" in capsys.readouterr().out
