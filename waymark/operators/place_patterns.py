"""Place ranking (HITS) and frequent itemset mining over place visits."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.places import place_days
from waymark.runtime import (
    MAX_TASK_ROWS,
    broadcast_if_small,
    materialize,
    prepare_for_skew_join,
    spread,
)

# Iterations between normalizations. Scaling commutes with the weighted sums, and this interval still prevents overflow.
_NORMALIZATION_INTERVAL = 5


def rank_places_and_users(
    points: DataFrame, places: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute HITS scores with places as authorities and users as hubs. The scores of each node kind sum to 1.

    An edge's weight is the number of days on which the user visited the place. Initial user scores are uniform.
    """
    weights = materialize(
        place_days(points, places)
        .groupBy("user_id", "place_id")
        .agg(F.count("*").alias("weight"))
    )
    initial_scores = materialize(
        weights.groupBy("place_id").agg(F.sum("weight").cast("double").alias("score"))
    )
    place_count = initial_scores.count()
    iterate = (
        _iterate_on_matrix
        if place_count**2 <= MAX_TASK_ROWS.get(points.sparkSession)
        else _iterate_by_joins
    )
    place_scores = (
        iterate(weights, initial_scores, steps - 1) if place_count else initial_scores
    )
    user_scores = _normalize_scores(
        _propagate_scores(
            weights, broadcast_if_small(place_scores, place_count), "user_id"
        )
    )
    nodes = user_scores.withColumn("node_kind", F.lit("user")).unionByName(
        place_scores.withColumn("node_kind", F.lit("place")), allowMissingColumns=True
    )
    return nodes.select("node_kind", "user_id", "place_id", "score")


def frequent_place_sets(
    points: DataFrame,
    places: DataFrame,
    max_size: int = 4,
    min_outings: int = 3,
    one_outing_in: int = 200,
) -> DataFrame:
    """Find frequent itemsets of two or more places. Each transaction (outing) is one user's places on one day.

    As in Apriori, only frequent itemsets are extended, by one frequent place at a time. FP-growth is not used because
    it cannot limit itemset size: one popular route through 30 places would produce a billion itemsets.
    """
    visits = materialize(place_days(points, places))
    outing_count = visits.select("user_id", "day").distinct().count()
    is_frequent = F.col("outing_count") >= max(
        min_outings, outing_count / one_outing_in
    )
    frequent_places = (
        visits.groupBy("place_id")
        .agg(F.count("*").alias("outing_count"))
        .where(is_frequent)
    )
    distinct_outings = materialize(
        visits.join(broadcast_if_small(frequent_places), "place_id", "left_semi")
        .groupBy("user_id", "day")
        .agg(F.sort_array(F.collect_list("place_id")).alias("later_ids"))
        .groupBy("later_ids")
        .agg(F.count("*").alias("outing_count"))
    )

    # Each row holds an itemset prefix (place_ids) and the higher place IDs in its outings that can extend it.
    candidates = spread(distinct_outings, "later_ids").withColumn(
        "place_ids", F.array().cast("array<long>")
    )
    itemsets = []
    for size in range(1, max_size + 1):
        candidates = candidates.select(
            "*", F.posexplode("later_ids").alias("index", "place_id")
        ).select(
            F.array_append("place_ids", F.col("place_id")).alias("place_ids"),
            F.slice("later_ids", F.col("index") + 2, F.size("later_ids")).alias(
                "later_ids"
            ),
            "outing_count",
        )
        if size > 1:
            support_counts = candidates.groupBy("place_ids").agg(
                F.sum("outing_count").alias("outing_count")
            )
            itemsets.append(materialize(support_counts.where(is_frequent)))
            candidates = candidates.join(
                itemsets[-1].select("place_ids"), "place_ids", "left_semi"
            )
    return reduce(DataFrame.unionByName, itemsets).withColumn(
        "support", F.col("outing_count") / max(outing_count, 1)
    )


def _iterate_by_joins(weights: DataFrame, scores: DataFrame, steps: int) -> DataFrame:
    """Propagate place scores to users and back, using two joins per iteration."""
    for step in range(steps):
        if step % _NORMALIZATION_INTERVAL == 0:
            scores = _normalize_scores(scores)
        user_scores = _propagate_scores(
            weights, prepare_for_skew_join(scores), "user_id"
        )
        scores = _propagate_scores(
            weights, prepare_for_skew_join(user_scores), "place_id"
        )
    return _normalize_scores(scores)


def _iterate_on_matrix(weights: DataFrame, scores: DataFrame, steps: int) -> DataFrame:
    """Build the place-by-place Gram matrix in one pass over the users, then run power iteration on the driver.

    Only suitable for a small number of places.
    """
    initial = scores.toPandas().set_index("place_id")["score"].sort_index()
    user_weights = weights.groupBy("user_id").agg(
        F.collect_list(F.struct("place_id", "weight")).alias("places")
    )
    partial_sums = user_weights.select("places.place_id", "places.weight").mapInPandas(
        partial(_compute_place_matrix, place_ids=initial.index),
        "entry LONG, total DOUBLE",
    )
    entries = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros((len(initial), len(initial)))
    vector = initial.to_numpy() / initial.sum()
    matrix.flat[entries["entry"].to_numpy()] = entries["total"].to_numpy()
    for _ in range(steps):
        vector = matrix @ vector
        vector /= vector.sum()
    return weights.sparkSession.createDataFrame(
        pa.table({"place_id": initial.index, "score": vector})
    )


def _compute_place_matrix(
    batches: Iterator[pd.DataFrame], place_ids: pd.Index
) -> Iterator[pd.DataFrame]:
    matrix = np.zeros((len(place_ids), len(place_ids)))
    for batch in batches:
        visits = batch.reset_index(drop=True).explode(["place_id", "weight"])
        weights = np.zeros((len(batch), len(place_ids)))
        weights[visits.index, place_ids.get_indexer(visits["place_id"])] = visits[
            "weight"
        ]
        matrix += weights.T @ weights
    nonzero_indices = np.flatnonzero(matrix)
    yield pd.DataFrame(
        {"entry": nonzero_indices, "total": matrix.flat[nonzero_indices]}
    )


def _propagate_scores(
    weights: DataFrame, scores: DataFrame, target_col: str
) -> DataFrame:
    scored_edges = weights.join(scores, scores.columns[0])
    return scored_edges.groupBy(target_col).agg(
        F.sum(F.col("weight") * F.col("score")).alias("score")
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = materialize(scores)
    return scores.withColumn(
        "score", F.col("score") / (scores.agg(F.sum("score")).first()[0] or 1.0)
    )
