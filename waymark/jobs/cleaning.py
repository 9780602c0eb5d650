"""Clean trackpoints for analysis and store the rejected rows with their rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import seconds_between
from waymark.functions.readings import (
    GAP_THRESHOLD_S,
    has_altitude,
    has_valid_coordinates,
    is_spike,
    has_timestamp,
    step_s,
)
from waymark.operators.tracks import group_points_by_user
from waymark.runtime import materialize
from waymark.sources.store import Store


def clean_trackpoints(points_df: DataFrame, store: Store) -> DataFrame:
    """Write valid points to ``trackpoints`` and the rest to ``rejected_points``. Return each point's ``verdict``."""
    classified_df = materialize(classify_points(points_df))
    is_valid = F.col("verdict") == "kept"
    store.replace(
        trackpoints=classified_df.where(is_valid),
        rejected_points=classified_df.where(~is_valid),
    )
    return classified_df.select("id", "user_id", "verdict", "altitude", "is_filled")


def classify_points(points_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: the first match of no_time, bad_position, repeat (same user and second), spike or kept.

    A kept point's missing altitude is interpolated, and ``is_filled`` is set, if the surrounding known altitudes are
    less than ``GAP_THRESHOLD_S`` apart. All steps share one sort: each step nulls out the points it rejects so that
    the next step skips them.
    """
    has_position = has_valid_coordinates() & ((F.col("lat") != 0) | (F.col("lon") != 0))
    reject_reason = F.when(~has_timestamp(), "no_time").when(
        ~has_position.eqNullSafe(True), "bad_position"
    )
    fix_cols = ("date_time", "lat", "lon")
    known_altitude = F.when(
        F.isnull("verdict") & has_altitude(), F.struct("date_time", "altitude")
    )
    tracks = (
        group_points_by_user(points_df)
        .where(reject_reason.isNull())
        .previous("date_time")
        .with_columns(
            reading=F.struct(*fix_cols), verdict=F.when(step_s() == 0, "repeat")
        )
        .with_columns(
            **{name: F.when(F.isnull("verdict"), F.col(name)) for name in fix_cols}
        )
        .around(fix_cols, fix_cols)
        .with_columns(verdict=F.coalesce("verdict", F.when(is_spike(), "spike")))
        .with_columns(known=known_altitude)
        .around(["known"], ["known"])
    )

    time_deltas = {
        "since_s": seconds_between("prev_known.date_time", "date_time"),
        "until_s": seconds_between("date_time", "next_known.date_time"),
    }
    is_filled = (
        F.isnull("verdict")
        & F.isnull("known")
        & (F.col("since_s") + F.col("until_s") < GAP_THRESHOLD_S)
    )
    interpolated_altitude = F.expr(
        "int((prev_known.altitude * until_s + next_known.altitude * since_s) DIV (since_s + until_s))"
    )
    classified_df = tracks.rows.withColumns(time_deltas).withColumns(
        {
            **{name: F.col("reading")[name] for name in fix_cols},
            "altitude": F.when(is_filled, interpolated_altitude).otherwise(
                F.col("altitude")
            ),
            "verdict": F.coalesce("verdict", F.lit("kept")),
            "is_filled": is_filled.eqNullSafe(True),
        }
    )
    invalid_df = points_df.where(reject_reason.isNotNull()).withColumns(
        {"verdict": reject_reason, "is_filled": F.lit(False)}
    )
    return invalid_df.union(classified_df.select(invalid_df.columns))
