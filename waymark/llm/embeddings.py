"""Find near-duplicate vectors with a similarity join based on pigeonhole filtering over subspaces.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. When the dimensions are
split into blocks, at least one block must be within its proportional share of that bound. A random rotation first
balances the variance across blocks. Each block is then range-joined on a grid: a vector is assigned to its home cell
and replicated to every cell within its search radius. Candidate pairs are verified against the original vectors, so
the result is exact.

Every cell assignment shuffles a copy of the vector, so a group's grid is only as fine as task memory requires, and
each task prunes candidates further. Skewed cells are split into tiles. Tasks return link counts and a spanning forest
instead of pairs. The fraction of pairs pruned increases with group size and as t approaches 1.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.links import assign_component_ids
from waymark.llm.subspaces import LINKS_SCHEMA, CELL_ASSIGNMENTS_TYPE, Subspaces
from waymark.runtime import broadcast_if_small, materialize, spread

_CELL_KEYS = ["label", "dims", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low_band", "high_band"]
# Replicas outnumber a cell's home vectors, so each band is sized to hold several cells.
_CELLS_PER_BAND = 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    block_dims: int = 8,
    cell_values: int = 2**20,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they share a label and their double-precision cosine similarity is at least ``min_cosine``.
    Identical vectors are always linked, including in duplicate rows. ``component_id`` is the minimum ID in the
    connected component, and ``kept`` is true if that is the row's own ID. A row has no links if its label is null or
    its vector is null, empty, all zeros, or contains a null or non-finite value. Vectors of different lengths are
    never linked.

    ``cell_values`` is the approximate number of vector elements per cell, excluding replicas. It and ``block_dims``
    affect only how the work is partitioned.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    input_df = embeddings.select("vec_id", "embedding", "label")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = input_df.where(
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        deduplicated_df.withColumns(
            {"node": F.monotonically_increasing_id(), "dims": F.size("embedding")}
        )
    )

    matches_df = materialize(
        _range_join(nodes, Subspaces(min_cosine, block_dims), cell_values)
    )
    edges = matches_df.where(F.col("root") != F.col("node")).select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )
    linked_df = (
        nodes.join(
            matches_df.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("partners"))
        .where(F.col("n_links") > 0)
        .join(assign_component_ids(edges, nodes), "node", "left")
    )
    component_id = F.coalesce("component_id", "first_id", "vec_id")
    return input_df.join(linked_df, ["label", "embedding"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _range_join(nodes: DataFrame, subspaces: Subspaces, cell_values: int) -> DataFrame:
    """Return rows of ``node``, ``partners`` (a partial count of matching rows) and a ``root`` in the same component."""
    depth = F.greatest(F.ceil(F.log2(F.sum("dims") / cell_values)), F.lit(0)).alias(
        "depth"
    )
    grid_depths_df = broadcast_if_small(
        materialize(nodes.groupBy("label", "dims").agg(depth))
    )
    assign_cells_udf = F.arrow_udf(
        lambda vectors, depths: subspaces.stops(vectors, depths), CELL_ASSIGNMENTS_TYPE
    )
    assigned_df = materialize(
        nodes.join(grid_depths_df, ["label", "dims"]).withColumn(
            "stops", assign_cells_udf("embedding", "depth")
        )
    )
    cell_assignments_df = assigned_df.select(
        "label", "dims", F.inline("stops"), "node", "copies", "embedding"
    )
    tiles = spread(
        _tile_skewed_cells(cell_assignments_df, _CELLS_PER_BAND * cell_values),
        *_TILE_KEYS
    ).groupBy(_TILE_KEYS)
    return tiles.applyInArrow(lambda tile: subspaces.link(tile), LINKS_SCHEMA)


def _tile_skewed_cells(
    cell_assignments_df: DataFrame, values_per_band: int
) -> DataFrame:
    """Hash the rows of each skewed cell into bands and replicate each row to every band pair that includes its band."""
    band_counts_df = cell_assignments_df.groupBy(_CELL_KEYS).agg(
        F.ceil(F.sum("dims") / values_per_band).alias("bands")
    )
    skewed_cells_df = broadcast_if_small(
        materialize(band_counts_df.where(F.col("bands") > 1))
    )
    num_bands = F.coalesce("bands", F.lit(1))
    return (
        cell_assignments_df.join(skewed_cells_df, _CELL_KEYS, "left")
        .withColumn("band", F.pmod(F.xxhash64("node"), num_bands))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns(
            {
                "low_band": F.least("band", "other"),
                "high_band": F.greatest("band", "other"),
            }
        )
        .drop("bands", "other")
    )
