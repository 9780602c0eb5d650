"""Streaming jobs that maintain running counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.clock import HOUR_S, truncate_to_period
from waymark.functions.geo import grid_cell
from waymark.functions.labels import normalized_mode
from waymark.functions.readings import is_late, has_valid_coordinates, has_timestamp
from waymark.operators.activity_stats import most_used_mode
from waymark.operators.places import PlaceGrid
from waymark.schemas import INT, LINE_KEY, LONG, SCHEMAS, TEXT, TIME, build_schema
from waymark.streaming.history import (
    UPLOAD_SORT_COLUMNS,
    TimeRanges,
    deduplicate_points,
    build_user_filter,
)
from waymark.streaming.job import StatefulJob, StreamJob


class ActivityCounter(StatefulJob):
    """Maintains each user's activity count and most used mode in ``users``, from a stream of ``activities``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.modes = self.upsert_table(
            "modes",
            build_schema(user_id=TEXT, transportation_mode=TEXT),
            build_schema(activity_count=LONG, row_count=LONG),
        )
        self.users = self.upsert_table(
            "users",
            build_schema(user_id=TEXT),
            build_schema(activity_count=LONG, top_mode=TEXT, top_mode_count=LONG),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped = stream_df.groupBy("user_id", normalized_mode())
        return grouped.agg(
            F.count("transportation_mode").alias("activity_count"),
            F.count("*").alias("row_count"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.modes.upsert(batch_id, batch_df)
        mode_counts_df = self.modes.read(
            before=batch_id + 1,
            among=batch_df.select("user_id"),
            since=build_user_filter(batch_df),
        )
        user_totals_df = mode_counts_df.groupBy("user_id").agg(
            F.sum("row_count").alias("activity_count"),
            most_used_mode()["transportation_mode"].alias("top_mode"),
            most_used_mode()["activity_count"].alias("top_mode_count"),
        )
        self.users.upsert(batch_id, user_totals_df)


class HourlyCellCounter(StreamJob):
    """Maintains point and exact distinct user counts per hour and grid cell in ``counts``, from ``staged_points``.

    Late points are routed to ``late_points`` instead. Lateness is based on each point's own upload time. With a
    watermark, one receiver whose clock runs ahead could cause all other receivers' points to be treated as late.
    """

    def __init__(self, spark: SparkSession, folder: str, cells_per_degree: int = 100):
        super().__init__(spark, folder)
        self.cells_per_degree = cells_per_degree
        self.points = self.append_table(
            "points", SCHEMAS["staged_points"], UPLOAD_SORT_COLUMNS
        )
        self.late_points = self.append_table("late_points", SCHEMAS["staged_points"])
        self.counts = self.upsert_table(
            "counts",
            build_schema(hour_start=TIME, cell_y=INT, cell_x=INT),
            build_schema(point_count=LONG, user_count=LONG),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_timestamp())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.points.append(
            batch_id, deduplicate_points(batch_df, self.points.read(before=batch_id))
        )
        new_points_df = self.points.read_batch(batch_id)
        self.late_points.append(batch_id, new_points_df.where(is_late()))

        # Distinct counts are not additive, so recompute every hour and cell that received a new point.
        group_keys = self.counts.keys.names
        affected_df = self._in_slots(new_points_df)
        time_filter = TimeRanges.of(affected_df, "date_time").touch(
            "date_time", margin_s=HOUR_S
        )
        counts_df = (
            self._in_slots(self.points.read(before=batch_id + 1).where(time_filter))
            .groupBy(group_keys)
            .agg(
                F.count("*").alias("point_count"),
                F.count_distinct("user_id").alias("user_count"),
            )
        )
        self.counts.upsert(
            batch_id,
            counts_df.join(
                affected_df.select(group_keys).distinct(), group_keys, "left_semi"
            ),
        )

    def _in_slots(self, points_df: DataFrame) -> DataFrame:
        hour_start = truncate_to_period("date_time", HOUR_S).alias("hour_start")
        return points_df.where(~is_late() & has_valid_coordinates()).select(
            "*", hour_start, *grid_cell(self.cells_per_degree)
        )


class PlaceSightingCounter(StatefulJob):
    """Maintains point counts and first/last seen times per place and user in ``sightings``, from ``staged_points``."""

    def __init__(self, spark: SparkSession, folder: str, places: DataFrame):
        super().__init__(spark, folder)
        self.places = places
        self.sightings = self.upsert_table(
            "sightings",
            build_schema(place_id=LONG, user_id=TEXT),
            build_schema(point_count=LONG, first_seen=TIME, last_seen=TIME),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Deduplicate after the join so that only points inside a place are kept in the state store.
        matched_df = (
            PlaceGrid.of(self.places)
            .match(stream_df)
            .select("place_id", *LINE_KEY, "date_time")
        )
        return (
            matched_df.dropDuplicates(["place_id", *LINE_KEY])
            .groupBy("place_id", "user_id")
            .agg(
                F.count("*").alias("point_count"),
                F.min("date_time").alias("first_seen"),
                F.max("date_time").alias("last_seen"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.upsert(batch_id, batch_df)
