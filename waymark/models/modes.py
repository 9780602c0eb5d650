"""Classify transport modes from motion features to predict labels and infer missing ones."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.functions.clock import period_no, seconds_between
from waymark.functions.labels import normalized_mode, has_start_time
from waymark.functions.readings import GAP_THRESHOLD_S, has_valid_coordinates
from waymark.models.motion import (
    MOTION_FEATURES,
    compute_activity_features,
    compute_motion_features,
)
from waymark.models.training import (
    SEED,
    build_feature_vector,
    is_held_out,
    mode_name,
    mode_no,
    prepare_training_set,
)
from waymark.operators.ids import assign_ids
from waymark.operators.tracks import group_points_by_activity, group_points_by_user
from waymark.primitives.ordered import OrderedGroups
from waymark.runtime import materialize
from waymark.schemas import DOUBLE, LONG, SCHEMAS, build_schema
from waymark.sources.tables import create_empty_table

_INFERRED_SCHEMA = StructType(
    [*SCHEMAS["activities"], *build_schema(point_count=LONG, confidence=DOUBLE)]
)


def fit_mode_classifier(
    examples_df: DataFrame, keys: list[str]
) -> RandomForestClassificationModel | None:
    """Fit a random forest that predicts ``mode_no`` from ``features``. Return None if there are no examples."""
    train_df = prepare_training_set(
        examples_df.select(*keys, "features", "mode_no"), keys
    )
    classifier = RandomForestClassifier(
        labelCol="mode_no", numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=SEED
    )
    return None if train_df is None else classifier.fit(train_df)


def predict_transport_mode(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Fit a classifier for the common modes on the training activities and predict modes for the held-out ones."""
    labelled_df = activities.withColumn("mode_no", mode_no()).where(
        has_start_time() & (F.col("mode_no") >= 0)
    )
    examples_df = materialize(
        compute_activity_features(labelled_df, points)
    ).withColumn("features", build_feature_vector(MOTION_FEATURES))
    held_out_df = examples_df.where(is_held_out("start_date_time"))
    model = fit_mode_classifier(
        examples_df.where(~is_held_out("start_date_time")), ["activity_id"]
    )
    predictions_df = (
        held_out_df.withColumn("prediction", F.lit(None))
        if model is None
        else model.transform(held_out_df)
    )
    return predictions_df.select(
        "activity_id",
        normalized_mode().alias("actual_mode"),
        mode_name(F.col("prediction")).alias("predicted_mode"),
    )


def infer_unlabeled_activities(
    activities: DataFrame, points: DataFrame, frame_s: int = 120
) -> DataFrame:
    """Infer activities covering all GPS points of users who have no activities. New ids follow the existing maximum.

    Tracks are split into frames of ``frame_s`` seconds. A classifier trained on frames within labelled activities
    predicts mode probabilities for the unlabelled frames. These are smoothed over adjacent frames, so a bus at a stop
    is not classified as walking. An activity ends when the most likely mode changes or the recording has a gap. Its
    end time is one second after its last point, so the interval contains all its points. A trip with no speed data
    falls back to the most frequent labelled mode, with that mode's prior as its confidence. The result is empty if
    there are no labels.
    """
    labels_df = activities.withColumn("mode_no", mode_no()).where(F.col("mode_no") >= 0)
    labels_df = labels_df.select(
        F.col("id").alias("activity_id"), "mode_no", "start_date_time", "end_date_time"
    )
    within_activity = (F.col("start_date_time") <= F.col("date_time")) & (
        F.col("date_time") < F.col("end_date_time")
    )
    labelled_tracks = (
        group_points_by_activity(points)
        .where(has_valid_coordinates())
        .join(labels_df)
        .where(within_activity)
    )
    examples_df = _build_frame_features(
        labelled_tracks, ["activity_id", "mode_no"], frame_s
    ).where(F.isnotnull("median_kmh"))
    model = fit_mode_classifier(examples_df, ["activity_id", "frame_no"])
    if model is None:
        return create_empty_table(points.sparkSession, _INFERRED_SCHEMA)

    unlabelled_users_df = (
        points.select("user_id")
        .distinct()
        .join(activities.select("user_id").distinct(), "user_id", "anti")
    )
    frames_df = model.transform(
        _build_frame_features(
            group_points_by_user(points).join(unlabelled_users_df), ["user_id"], frame_s
        )
    )
    mode_counts = {
        int(mode_idx): count
        for mode_idx, count in labels_df.groupBy("mode_no").count().collect()
    }
    mode_priors = [
        mode_counts.get(mode_idx, 0) / sum(mode_counts.values())
        for mode_idx in range(model.numClasses)
    ]
    max_id = activities.agg(F.max("id")).first()[0]
    return assign_ids(
        materialize(_merge_frames_into_legs(frames_df, mode_priors)),
        ["user_id", "start_date_time"],
        max_id,
    )


def _build_frame_features(
    tracks: OrderedGroups, keys: list[str], frame_s: int
) -> DataFrame:
    framed_tracks = tracks.with_columns(frame_no=period_no("date_time", frame_s))
    time_bounds = [
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    ]
    frames_df = materialize(
        compute_motion_features(framed_tracks, [*keys, "frame_no"], *time_bounds)
    )
    return frames_df.withColumn("features", build_feature_vector(MOTION_FEATURES))


def _merge_frames_into_legs(
    frames_df: DataFrame, mode_priors: list[float]
) -> DataFrame:
    """Merge consecutive classified frames with the same mode into legs.

    Per-user window partitions are bounded, because a user has at most one frame per time interval.
    """
    user_window = Window.partitionBy("user_id").orderBy("frame_no")
    trip_window = Window.partitionBy("user_id", "trip_no").orderBy("frame_no")
    after_gap = (
        seconds_between(F.lag("last_time").over(user_window), "first_time")
        >= GAP_THRESHOLD_S
    )
    # Frames with no speed, such as one with only a trip's first point, get null probabilities and use their neighbours'.
    probabilities = F.when(F.isnotnull("median_kmh"), vector_to_array("probability"))
    mode_scores = []
    for mode_idx, prior in enumerate(mode_priors):
        frame_prob = F.col("opinion")[mode_idx]
        rolling_avg = F.avg(frame_prob).over(trip_window.rowsBetween(-1, 1))
        smoothed_prob = F.coalesce(
            (frame_prob + 3 * rolling_avg) / 4, rolling_avg, F.lit(prior)
        )
        mode_scores.append(
            F.struct(smoothed_prob.alias("share"), F.lit(mode_idx).alias("mode_no"))
        )
    return (
        frames_df.withColumns({"after_gap": after_gap, "opinion": probabilities})
        .withColumn("trip_no", F.count_if("after_gap").over(user_window))
        .withColumn("best", F.array_max(F.array(*mode_scores)))
        .withColumn(
            "changes_mode",
            F.col("best.mode_no") != F.lag("best.mode_no").over(trip_window),
        )
        .withColumn("leg_no", F.count_if("changes_mode").over(trip_window))
        .groupBy(
            "user_id",
            "trip_no",
            "leg_no",
            mode_name(F.col("best.mode_no")).alias("transportation_mode"),
        )
        .agg(
            F.min("first_time").alias("start_date_time"),
            (F.max("last_time") + F.expr("INTERVAL 1 SECOND")).alias("end_date_time"),
            F.sum("point_count").alias("point_count"),
            F.avg("best.share").alias("confidence"),
        )
        .drop("trip_no", "leg_no")
    )
