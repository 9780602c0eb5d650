"""Find activities with similar routes using MinHash locality-sensitive hashing (LSH).

A route is the set of grid cells containing an activity's points, and similarity is the Jaccard index of two routes.
Only one match per activity is needed, so each MinHash band yields one candidate per route, regardless of bucket size.
This keeps the cost linear even for popular routes. Candidates are verified exactly, so there are no false positives,
but a few matches may be missed. Routes are stored as one row per cell and are never collected into arrays.
"""

import operator
from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import grid_cell, pack_cell
from waymark.functions.readings import has_valid_coordinates, is_tagged
from waymark.runtime import materialize, prepare_for_skew_join

_NUM_MINHASHES = 48
# Number of hashes per band. Narrow bands improve recall for routes with a single match, while wide bands are
# selective enough to find a match among many overlapping routes.
_BAND_WIDTHS = (2, 3, 3, 4, 4, 6) * 8
_BITMAP_WORDS = 2


def similar_routes(
    points: DataFrame,
    cells_per_degree: int = 500,
    min_cells: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Match each activity to a ``similar_id`` with an exact similarity of at least ``min_similarity``.

    Candidate search is approximate, so a few activities that have a match may be omitted.
    """
    valid_points = points.where(is_tagged() & has_valid_coordinates())
    cells = materialize(
        valid_points.select(
            "activity_id", pack_cell(*grid_cell(cells_per_degree)).alias("cell")
        ).distinct()
    )
    signatures = materialize(
        _compute_signatures(cells).where(F.col("route.size") >= min_cells)
    )

    matches = _verified(_generate_candidate_pairs(signatures), cells, min_similarity)
    reversed_pair = F.struct(
        F.col("similar_id").alias("activity_id"),
        F.col("activity_id").alias("similar_id"),
    )
    symmetric_pairs = F.inline(
        F.array(F.struct("activity_id", "similar_id"), reversed_pair)
    )
    return _select_best_matches(matches.select(symmetric_pairs, "similarity"))


def _compute_signatures(cells: DataFrame) -> DataFrame:
    """Compute each activity's ``route`` struct (id, cell count, bitmap of hashed cells) and MinHash ``buckets``."""
    bit_index = F.pmod(F.xxhash64("cell"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap_words = [
        F.bit_or(F.when(F.floor(bit_index / 64) == word, mask).otherwise(0)).alias(
            f"word_{word}"
        )
        for word in range(_BITMAP_WORDS)
    ]
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "cell")) for seed in range(_NUM_MINHASHES)
    ]
    buckets = [
        F.xxhash64(*Random(band).sample(min_hashes, width))
        for band, width in enumerate(_BAND_WIDTHS)
    ]
    route = F.struct("activity_id", F.count("*").alias("size"), *bitmap_words)
    return cells.groupBy("activity_id").agg(
        route.alias("route"), F.array(*buckets).alias("buckets")
    )


def _generate_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pair every route in a bucket with one representative, chosen pseudo-randomly per bucket."""
    members = signatures.select("route", F.explode("buckets").alias("bucket"))
    representatives = members.groupBy("bucket").agg(
        F.min_by("route", F.xxhash64("bucket", "route.activity_id")).alias("other")
    )
    return members.join(prepare_for_skew_join(representatives), "bucket")


def _verified(pairs: DataFrame, cells: DataFrame, min_similarity: float) -> DataFrame:
    """Return the (``route``, ``other``) pairs whose exact Jaccard similarity is at least ``min_similarity``.

    Each bit that differs between two bitmaps implies a cell that only one route contains. This gives an upper bound
    on the similarity, which prunes most pairs before the join.
    """
    size = F.col("route.size")
    other_size = F.col("other.size")
    word_fields = [f"word_{word}" for word in range(_BITMAP_WORDS)]
    hamming_distance = reduce(
        operator.add,
        (
            F.bit_count(F.col("route")[w].bitwiseXOR(F.col("other")[w]))
            for w in word_fields
        ),
    )
    max_intersection = F.least(
        size, other_size, F.floor((size + other_size - hamming_distance) / 2)
    )
    candidates = (
        pairs.where(F.col("route.activity_id") != F.col("other.activity_id"))
        .where(_jaccard(max_intersection, size + other_size) >= min_similarity)
        .select(
            "route.activity_id",
            F.col("other.activity_id").alias("similar_id"),
            (size + other_size).alias("sizes"),
        )
        .distinct()
    )
    shared_cells = candidates.join(cells, "activity_id").join(
        cells.toDF("similar_id", "cell"), ["similar_id", "cell"]
    )
    return (
        shared_cells.groupBy("activity_id", "similar_id", "sizes")
        .agg(_jaccard(F.count("*"), F.col("sizes")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )


def _jaccard(intersection_size: Column, total_size: Column) -> Column:
    return intersection_size / (total_size - intersection_size)


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    best_match = F.min(
        F.struct(-F.col("similarity"), "similar_id", "similarity")
    ).alias("best")
    return (
        pairs.groupBy("activity_id")
        .agg(best_match)
        .select("activity_id", "best.similar_id", "best.similarity")
    )
