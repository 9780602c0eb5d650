"""Predict trip duration using only features available before departure."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import clamp, haversine_km
from waymark.functions.labels import (
    duration_s,
    normalized_mode,
    has_positive_duration,
    has_mode,
)
from waymark.models.training import (
    SEED,
    build_feature_vector,
    is_held_out,
    prepare_training_set,
)
from waymark.operators.tracks import get_track_endpoints
from waymark.runtime import broadcast_if_small, materialize

# Added to distances to avoid log(0) for round trips.
_MIN_KM = 0.01
# Training residuals are clipped to this magnitude, so labels left running for days do not skew the means.
_MAX_ERROR = 0.7


def predict_activity_duration(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Fit a duration model on the training activities and predict durations for the held-out ones.

    The baseline is the straight-line distance at the mode's median pace. A random forest learns a multiplicative
    correction from the pace, distance and start hour. Both work in log space, so errors are relative and predictions
    are positive.
    """
    distance_km = haversine_km(
        "origin.lat", "origin.lon", "destination.lat", "destination.lon"
    )
    valid_df = activities.where(has_mode() & has_positive_duration()).withColumnRenamed(
        "id", "activity_id"
    )
    trips_df = materialize(
        valid_df.join(
            get_track_endpoints(points).where(F.col("point_count") >= 2), "activity_id"
        ).select(
            "activity_id",
            normalized_mode(),
            "start_date_time",
            duration_s().alias("actual_s"),
            F.log(distance_km + _MIN_KM).alias("log_km"),
        )
    )
    train_df = trips_df.where(~is_held_out("start_date_time")).withColumn(
        "log_s", F.log("actual_s")
    )
    held_out_df = trips_df.where(is_held_out("start_date_time"))

    median_pace = F.percentile_approx(F.col("log_s") - F.col("log_km"), 0.5).alias(
        "pace"
    )
    overall_pace = train_df.agg(median_pace).first().pace
    if overall_pace is None:
        return held_out_df.select(
            "activity_id", "actual_s", F.lit(None).cast("double").alias("predicted_s")
        )
    mode_paces_df = broadcast_if_small(
        materialize(train_df.groupBy("transportation_mode").agg(median_pace))
    )

    pace = F.coalesce("pace", F.lit(overall_pace))
    log_baseline = pace + F.col("log_km")

    def with_features(df: DataFrame) -> DataFrame:
        features = [log_baseline, pace, "log_km", F.hour("start_date_time")]
        return df.join(mode_paces_df, "transportation_mode", "left").withColumn(
            "features", build_feature_vector(features)
        )

    regressor = RandomForestRegressor(
        labelCol="error",
        numTrees=20,
        maxDepth=4,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    examples_df = with_features(train_df).withColumn(
        "error", clamp(F.col("log_s") - log_baseline, -_MAX_ERROR, _MAX_ERROR)
    )
    model = regressor.fit(prepare_training_set(examples_df, ["activity_id"]))
    predictions_df = model.transform(with_features(held_out_df))
    return predictions_df.select(
        "activity_id",
        "actual_s",
        F.exp(log_baseline + F.col("prediction")).alias("predicted_s"),
    )
