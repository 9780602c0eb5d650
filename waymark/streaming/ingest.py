"""Streaming jobs that ingest and tag incoming data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.labels import normalized_mode, has_positive_duration
from waymark.functions.readings import has_timestamp
from waymark.operators.tagging import tag_by_interval
from waymark.primitives.intervals import join_containing_intervals
from waymark.schemas import LONG, SCHEMAS, TEXT, TIME, build_schema
from waymark.sources.parsing import ParsedFiles, parse_logs
from waymark.streaming.history import (
    UPLOAD_SORT_COLUMNS,
    UPLOADED_LINE_COLUMNS,
    TimeRanges,
    deduplicate_points,
)
from waymark.streaming.job import StreamJob


class LogLoader(StreamJob):
    """Parses a stream of ``trajectory_files`` into ``points`` and routes malformed files to ``quarantine``."""

    caches_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.points = self.append_table("points", SCHEMAS["parsed_points"])
        self.quarantine = self.append_table("quarantine", SCHEMAS["quarantine"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_logs(stream_df.drop("uploaded_at")).lines

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, ParsedFiles(batch_df).quarantine())
        self.points.append(batch_id, ParsedFiles(batch_df).rows())

    def daily_totals(self) -> DataFrame:
        """Return file counts, point counts and time bounds of the loaded data, per user and event date."""
        grouped = self.points.read().groupBy(
            "user_id", F.col("date_time").cast("date").alias("point_date")
        )
        return grouped.agg(
            F.count_distinct("source_file").alias("file_count"),
            *_build_point_aggregations()
        )


class PointTagger(StreamJob):
    """Deduplicates a stream of ``staged_points``, tags each with its stored activity and appends it to ``points``."""

    def __init__(self, spark: SparkSession, folder: str, activities: DataFrame):
        super().__init__(spark, folder)
        self.activities = activities.withColumn(
            "transportation_mode", normalized_mode()
        )
        tagged_schema = build_schema(
            **UPLOADED_LINE_COLUMNS, activity_id=LONG, transportation_mode=TEXT
        )
        self.points = self.append_table("points", tagged_schema, UPLOAD_SORT_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*UPLOADED_LINE_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_points_df = deduplicate_points(batch_df, self.points.read(before=batch_id))
        tagged_df = tag_by_interval(
            new_points_df,
            _filter_overlapping_activities(self.activities, batch_df),
            ["transportation_mode"],
            sized_by=batch_df,
        )
        self.points.append(batch_id, tagged_df)


class LabelMatcher(StreamJob):
    """Joins a stream of ``staged_points`` with a stream of ``activities``, regardless of arrival order.

    Either side can arrive arbitrarily late, so a stream-stream join would keep all history in its state store and
    could not split a skewed user key. History is stored in Parquet instead. Each batch joins its new points to all
    labels and its new labels to earlier points, so every pair is written to ``matches`` exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        label_schema = build_schema(
            activity_id=LONG, user_id=TEXT, start_date_time=TIME, end_date_time=TIME
        )
        self.labels = self.append_table("labels", label_schema, ["start_date_time"])
        self.points = self.append_table(
            "points", build_schema(**UPLOADED_LINE_COLUMNS), UPLOAD_SORT_COLUMNS
        )
        self.matches = self.append_table(
            "matches", build_schema(activity_id=LONG, **UPLOADED_LINE_COLUMNS)
        )

    def transform(self, points_df: DataFrame, activities: DataFrame) -> DataFrame:
        labels_df = (
            activities.where(has_positive_duration())
            .withColumnRenamed("id", "activity_id")
            .select(self.labels.schema.names)
        )
        return (
            points_df.where(has_timestamp())
            .select(*UPLOADED_LINE_COLUMNS)
            .unionByName(labels_df, allowMissingColumns=True)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.points.read(before=batch_id)
        self.labels.append(batch_id, batch_df.where(F.isnotnull("activity_id")))
        self.points.append(
            batch_id,
            deduplicate_points(batch_df.where(F.isnull("activity_id")), history_df),
        )
        new_labels_df = self.labels.read_batch(batch_id)
        new_points_df = self.points.read_batch(batch_id)
        candidate_labels_df = _filter_overlapping_activities(
            self.labels.read(before=batch_id + 1), new_points_df
        )
        old_points_df = history_df.where(
            TimeRanges.of(new_labels_df, "start_date_time", "end_date_time").touch(
                "date_time"
            )
        )
        self.matches.append(
            batch_id,
            _join_points_to_labels(new_points_df, candidate_labels_df).unionByName(
                _join_points_to_labels(old_points_df, new_labels_df)
            ),
        )

    def coverage(self) -> DataFrame:
        """Return the point count and first and last point times for each label with at least one match."""
        return (
            self.matches.read()
            .groupBy("activity_id", "user_id")
            .agg(*_build_point_aggregations())
        )


def _filter_overlapping_activities(
    activities: DataFrame, points_df: DataFrame
) -> DataFrame:
    return activities.where(
        TimeRanges.of(points_df, "date_time").touch("start_date_time", "end_date_time")
    )


def _join_points_to_labels(points_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    return join_containing_intervals(
        points_df,
        labels_df,
        ["user_id"],
        "date_time",
        "start_date_time",
        "end_date_time",
    )


def _build_point_aggregations() -> list[Column]:
    return [
        F.count("*").alias("point_count"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    ]
