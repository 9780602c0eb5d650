"""Detect transport mode labels that are inconsistent with the recorded speeds.

Each speed feature is modelled as a log-normal distribution per mode. The parameters are estimated from quartiles, so
the fit is robust to the mislabelled activities themselves.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waymark.functions.labels import normalized_mode, has_mode
from waymark.models.motion import compute_activity_features
from waymark.models.training import mode_no
from waymark.runtime import broadcast_if_small, materialize

_SPEED_FEATURES = ("median_kmh", "cruise_kmh", "top_kmh")
# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_STDDEV_RATIO = 1.349
# Lower bound on the standard deviation of a mode's log speeds.
_MIN_SPREAD = 0.2


def flag_mislabeled_activities(
    activities: DataFrame,
    points: DataFrame,
    max_deviation: float = 3.5,
    min_examples: int = 5,
) -> DataFrame:
    """Return activities whose speeds are outliers for their labelled mode, among modes with at least ``min_examples``.

    ``deviation`` is a z-score, negative when too slow. ``usual_kmh`` is the mode's typical cruising speed.
    ``likelier_mode`` is the common mode that best fits the speeds, or null if none is within ``max_deviation``.
    """
    features_df = compute_activity_features(
        activities.where(has_mode()), points
    ).dropna(subset=_SPEED_FEATURES)
    speeds_df = materialize(
        features_df.select(
            "activity_id", "user_id", normalized_mode(), *_SPEED_FEATURES
        )
    )
    profiles_df = materialize(
        fit_mode_profiles(speeds_df).where(F.col("examples") >= min_examples)
    )

    candidate_scores = [
        _score_candidate_mode(profile, max_deviation)
        for profile in profiles_df.where(mode_no() >= 0).collect()
    ]
    best_candidate = F.array_max(
        F.array(*candidate_scores).cast("array<struct<log_odds: double, mode: string>>")
    )
    scored_df = speeds_df.join(
        broadcast_if_small(profiles_df), "transportation_mode"
    ).select(
        "activity_id",
        "user_id",
        "transportation_mode",
        "cruise_kmh",
        F.expm1("centre.cruise_kmh").alias("usual_kmh"),
        _median_deviation(_speed_z_scores(F.col("centre"), F.col("spread"))).alias(
            "deviation"
        ),
        best_candidate["mode"].alias("likelier_mode"),
    )
    return scored_df.where(F.abs("deviation") > max_deviation)


def fit_mode_profiles(speeds_df: DataFrame) -> DataFrame:
    """Return each mode's count of ``examples`` and each log speed's median (``centre``) and stddev (``spread``)."""
    medians, stddevs = [], []
    for feature in _SPEED_FEATURES:
        quartiles = F.percentile_approx(F.log1p(feature), [0.25, 0.5, 0.75])
        medians.append(quartiles[1].alias(feature))
        stddevs.append(
            F.greatest(
                (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO, F.lit(_MIN_SPREAD)
            ).alias(feature)
        )
    return speeds_df.groupBy("transportation_mode").agg(
        F.count("*").alias("examples"),
        F.struct(*medians).alias("centre"),
        F.struct(*stddevs).alias("spread"),
    )


def _speed_z_scores(medians: Column | Row, stddevs: Column | Row) -> list[Column]:
    return [
        (F.log1p(feature) - medians[feature]) / stddevs[feature]
        for feature in _SPEED_FEATURES
    ]


def _median_deviation(z_scores: list[Column]) -> Column:
    """Return the median of the three z-scores, so two must be outliers to flag a label.

    One is not enough, because a long stop skews the median speed and a GPS jump skews the top speed.
    """
    return F.sort_array(F.array(*z_scores))[1]


def _score_candidate_mode(profile: Row, max_deviation: float) -> Column:
    z_scores = _speed_z_scores(profile.centre, profile.spread)
    log_odds = (
        math.log(profile.examples / math.prod(profile.spread))
        - sum(z**2 for z in z_scores) / 2
    )
    return F.when(
        F.abs(_median_deviation(z_scores)) <= max_deviation,
        F.struct(log_odds, F.lit(profile.transportation_mode)),
    )
