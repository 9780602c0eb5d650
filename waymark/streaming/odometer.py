"""Track each user's total distance and last known position from a stream of points.

Distance is computed in each log's line order, so a late point changes the segments before and after it. State is
therefore stored as a set of GPS fixes per block of consecutive lines, which deduplicates them and bounds the state per
key regardless of log length. Each updated block emits its distance and endpoints, which are aggregated per user.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import haversine_km
from waymark.functions.readings import is_valid_fix
from waymark.primitives.ordered import build_ordered_groups
from waymark.schemas import DOUBLE, LOG_KEY, LONG, TEXT, TIME, build_schema
from waymark.streaming.history import build_user_filter
from waymark.streaming.job import StatefulJob

_LINES_PER_BLOCK = 512
_FIX_SCHEMA = build_schema(line_no=LONG, date_time=TIME, lat=DOUBLE, lon=DOUBLE)


class DistanceTracker(StatefulJob):
    """Maintains each user's point count, distance and latest fix in ``users``, from a stream of ``staged_points``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.blocks = self.upsert_table(
            "blocks",
            build_schema(user_id=TEXT, source_file=TEXT, block_no=LONG),
            build_schema(
                point_count=LONG,
                distance_km=DOUBLE,
                head=_FIX_SCHEMA,
                tail=_FIX_SCHEMA,
                latest=_FIX_SCHEMA,
            ),
        )
        self.users = self.upsert_table(
            "users",
            build_schema(user_id=TEXT),
            build_schema(
                point_count=LONG,
                distance_km=DOUBLE,
                last_time=TIME,
                last_lat=DOUBLE,
                last_lon=DOUBLE,
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        block_no = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block_no")
        sorted_fixes = F.sort_array(F.collect_set(F.struct(*_FIX_SCHEMA.names)))
        blocks_df = (
            stream_df.where(is_valid_fix())
            .groupBy(*LOG_KEY, block_no)
            .agg(sorted_fixes.alias("fixes"))
        )
        segment_distances_km = F.transform(
            "fixes", lambda fix, index: _distance_km(F.get("fixes", index - 1), fix)
        )
        first_fix = F.element_at("fixes", 1)
        return blocks_df.withColumns(
            {
                "point_count": F.size("fixes"),
                "distance_km": F.aggregate(
                    segment_distances_km, F.lit(0.0), lambda acc, x: acc + x
                ),
                "head": first_fix,
                "tail": F.element_at("fixes", -1),
                "latest": F.aggregate("fixes", first_fix, _get_later_fix),
            }
        ).drop("fixes")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.blocks.upsert(batch_id, batch_df)
        blocks_df = self.blocks.read(
            before=batch_id + 1,
            among=batch_df.select("user_id"),
            since=build_user_filter(batch_df),
        )
        with_prev_tail_df = (
            build_ordered_groups(blocks_df, LOG_KEY, ["block_no"]).previous("tail").rows
        )
        latest_fix = F.max(
            F.struct(
                "latest.date_time",
                "source_file",
                "latest.line_no",
                "latest.lat",
                "latest.lon",
            )
        )
        user_totals_df = with_prev_tail_df.groupBy("user_id").agg(
            F.sum("point_count").alias("point_count"),
            F.sum(
                F.col("distance_km") + _distance_km(F.col("prev_tail"), F.col("head"))
            ).alias("distance_km"),
            latest_fix["date_time"].alias("last_time"),
            latest_fix["lat"].alias("last_lat"),
            latest_fix["lon"].alias("last_lon"),
        )
        self.users.upsert(batch_id, user_totals_df)


def _distance_km(prev_fix: Column, fix: Column) -> Column:
    return F.zeroifnull(
        haversine_km(prev_fix["lat"], prev_fix["lon"], fix["lat"], fix["lon"])
    )


def _get_later_fix(so_far: Column, fix: Column) -> Column:
    return F.when(fix["date_time"] >= so_far["date_time"], fix).otherwise(so_far)
