"""Streaming jobs for sessionization and gap detection.

Spark's session windows emit a session only after the watermark closes it, and cannot retract it. Here an out-of-order
point may extend a stored session or merge two, so each batch merges its points into the affected stored sessions and
writes only the changes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.clock import MINUTE_S, seconds_between
from waymark.functions.readings import GAP_THRESHOLD_S, is_late, has_timestamp
from waymark.primitives.sessions import aggregate_gapless_spans, merge_spans
from waymark.schemas import LOG_KEY, LONG, TEXT, TIME, build_schema
from waymark.streaming.history import (
    UPLOAD_SORT_COLUMNS,
    UPLOADED_LINE_COLUMNS,
    TimeRanges,
    deduplicate_points,
    build_user_filter,
)
from waymark.streaming.job import StreamJob


class TripTracker(StreamJob):
    """Maintains each user's ``trips``, including open ones, from a stream of ``staged_points``. Ignores late points."""

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = GAP_THRESHOLD_S):
        super().__init__(spark, folder)
        self.gap_s = gap_s
        self.points = self.append_table(
            "points", build_schema(**UPLOADED_LINE_COLUMNS), UPLOAD_SORT_COLUMNS
        )
        self.trips = self.upsert_table(
            "trips",
            build_schema(user_id=TEXT, first_time=TIME),
            build_schema(last_time=TIME, point_count=LONG),
            order=["first_time"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_timestamp() & ~is_late()).select(
            self.points.schema.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.points.append(
            batch_id, deduplicate_points(batch_df, self.points.read(before=batch_id))
        )
        new_points_df = self.points.read_batch(batch_id)
        time_filter = TimeRanges.of(new_points_df, "date_time").touch(
            "first_time", "last_time", self.gap_s
        )
        existing_df = self.trips.read(
            before=batch_id, among=new_points_df.select("user_id"), since=time_filter
        )
        new_spans_df = aggregate_gapless_spans(
            new_points_df, ["user_id"], self.gap_s, point_count=F.lit(1)
        )
        self.trips.revise(
            batch_id,
            existing_df,
            merge_spans(existing_df.unionByName(new_spans_df), ["user_id"], self.gap_s),
        )


class GapAlerter(StreamJob):
    """Maintains the active ``alerts`` for gaps in each log, from a stream of ``staged_points``.

    An alert is retracted when late points fill its gap. Duplicates do not affect time spans, so no deduplication
    state is needed.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = GAP_THRESHOLD_S):
        super().__init__(spark, folder)
        self.gap_s = gap_s
        log_key_fields = {"user_id": TEXT, "source_file": TEXT}
        self.stretches = self.upsert_table(
            "stretches",
            build_schema(**log_key_fields, first_time=TIME),
            build_schema(last_time=TIME),
        )
        self.alerts = self.upsert_table(
            "alerts",
            build_schema(**log_key_fields, gap_start=TIME),
            build_schema(gap_end=TIME, gap_minutes=LONG),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_timestamp()).select(*LOG_KEY, "date_time")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        log_keys_df = batch_df.select(*LOG_KEY)
        user_filter = build_user_filter(batch_df)
        existing_df = self.stretches.read(
            before=batch_id, among=log_keys_df, since=user_filter
        )
        new_spans_df = aggregate_gapless_spans(batch_df, LOG_KEY, self.gap_s)
        self.stretches.revise(
            batch_id,
            existing_df,
            merge_spans(existing_df.unionByName(new_spans_df), LOG_KEY, self.gap_s),
        )

        next_span_start = F.lead("first_time").over(
            Window.partitionBy(*LOG_KEY).orderBy("first_time")
        )
        gaps_df = (
            self.stretches.read(
                before=batch_id + 1, among=log_keys_df, since=user_filter
            )
            .select(
                *LOG_KEY,
                F.col("last_time").alias("gap_start"),
                next_span_start.alias("gap_end")
            )
            .where(F.isnotnull("gap_end"))
            .withColumn(
                "gap_minutes",
                F.floor(seconds_between("gap_start", "gap_end") / MINUTE_S),
            )
        )
        self.alerts.revise(
            batch_id,
            self.alerts.read(before=batch_id, among=log_keys_df, since=user_filter),
            gaps_df,
        )
