"""Recommend places that a user is likely to visit for the first time.

Two places are related if users tend to make their first visits to them consecutively, which needs one pair per
visited place rather than all pairs. A user's candidates are the places related to those they have visited, weighted
by recency. Popular places are the fallback when there are too few candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.places import PlaceGrid
from waymark.primitives.ranking import top_rows, top_rows_per_group
from waymark.runtime import broadcast_if_small, materialize, spread

# Exponential decay factor: the weight of a first visit relative to the next more recent one.
_RECENCY_DECAY = 0.5


def recommend_places(
    points: DataFrame, places: DataFrame, limit: int = 5, min_places: int = 3
) -> DataFrame:
    """Recommend places to each user who has visited at least ``min_places``, holding out their newest place.

    The held-out place serves as ground truth, so the result can also be used to evaluate the model.
    """
    visits = (
        PlaceGrid.of(places)
        .match(points)
        .groupBy("user_id", "place_id")
        .agg(F.min("date_time").alias("found_at"))
    )
    is_eligible = F.count("*").over(Window.partitionBy("user_id")) >= min_places
    first_visits = materialize(
        _add_recency_rank(visits).withColumn("is_served", is_eligible)
    )
    training = first_visits.where(~F.col("is_served") | (F.col("age") > 0))
    affinities = materialize(compute_place_affinity(training))
    return recommend(
        training.where("is_served"),
        affinities,
        _rank_by_popularity(training, places),
        limit,
    )


def compute_place_affinity(first_visits: DataFrame) -> DataFrame:
    """Compute each ``place_id``'s ``affinity`` to every ``related_id`` first visited directly before or after it."""
    user_window = Window.partitionBy("user_id").orderBy("found_at", "place_id")
    neighbours = F.array(
        F.lag("place_id").over(user_window), F.lead("place_id").over(user_window)
    )
    pairs = first_visits.withColumn("neighbours", neighbours).withColumn(
        "related_id", F.explode("neighbours")
    )
    counts = pairs.groupBy("place_id", "related_id").count()
    affinity = F.col("count") / (
        F.sum("count").over(Window.partitionBy("place_id")) + 1
    )
    return counts.select("place_id", "related_id", affinity.alias("affinity")).dropna()


def recommend(
    first_visits: DataFrame, affinities: DataFrame, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return each user's top ``limit`` unvisited places. ``popularity`` ranks all places by ``rank_no``."""
    affinity_scores = (
        _add_recency_rank(spread(first_visits, "user_id"))
        .join(broadcast_if_small(affinities), "place_id")
        .select(
            "user_id",
            "related_id",
            F.col("affinity") * F.pow(_RECENCY_DECAY, F.col("age")),
        )
    )
    # Take (visited count + limit) popular places so that enough remain after excluding the visited ones.
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + limit)).alias("rank_no")
    fallbacks = (
        first_visits.groupBy("user_id")
        .count()
        .select("user_id", ranks)
        .join(popularity, "rank_no")
    )
    scores = (
        fallbacks.select(
            "user_id", "place_id", (1e-9 / F.col("rank_no")).alias("score")
        )
        .union(affinity_scores)
        .union(first_visits.select("user_id", "place_id", F.lit(float("-inf"))))
        .groupBy("user_id", "place_id")
        .agg(F.sum("score").alias("score"))
        .where(F.col("score") >= 0)
    )
    return top_rows_per_group(scores, ["user_id"], "score", "place_id", limit).select(
        "user_id", "rank_no", "place_id"
    )


def _add_recency_rank(first_visits: DataFrame) -> DataFrame:
    """Add ``age``, the per-user recency rank (0 is the latest). Expects at most one row per user and place."""
    latest_first = Window.partitionBy("user_id").orderBy(
        F.desc("found_at"), F.desc("place_id")
    )
    return first_visits.withColumn("age", F.row_number().over(latest_first) - 1)


def _rank_by_popularity(first_visits: DataFrame, places: DataFrame) -> DataFrame:
    counts = (
        places.select("place_id")
        .join(first_visits.groupBy("place_id").count(), "place_id", "left")
        .fillna(0)
    )
    return top_rows(counts, "count", "place_id", limit=None).drop("count")
