"""Segment users by their mix of transport modes."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.labels import COMMON_MODES
from waymark.models.training import (
    SEED,
    build_feature_vector,
    mode_no,
    prepare_training_set,
)
from waymark.runtime import materialize


def cluster_users(activities: DataFrame, clusters: int = 5) -> DataFrame:
    """Cluster users with k-means on their shares of the common modes.

    Identical profiles are deduplicated for training and weighted by their count.
    """
    labelled = activities.withColumn("mode_no", mode_no()).where(F.col("mode_no") >= 0)
    shares = [
        F.avg((F.col("mode_no") == index).cast("int")).alias(mode)
        for index, mode in enumerate(COMMON_MODES)
    ]
    profiles = materialize(
        labelled.groupBy("user_id").agg(F.count("*").alias("activity_count"), *shares)
    )
    training = prepare_training_set(
        profiles.groupBy(*COMMON_MODES).count(), COMMON_MODES
    )
    if training is None:
        return profiles.select(
            "user_id", "activity_count", F.lit(0).alias("cluster_no")
        )

    features = build_feature_vector(COMMON_MODES)
    k_means = KMeans(
        k=clusters,
        weightCol="count",
        predictionCol="cluster_no",
        maxIter=100,
        seed=SEED,
    )
    model = k_means.fit(training.withColumn("features", features))
    return model.transform(profiles.withColumn("features", features)).select(
        "user_id", "activity_count", "cluster_no"
    )
