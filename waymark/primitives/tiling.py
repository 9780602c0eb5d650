"""Salting for many-to-many joins with skewed keys.

Adaptive query execution (AQE) detects skew by input size, so it misses keys with a small input but quadratic join
cost. This module hashes the rows of each skewed key into salt buckets (bands) on both sides. Each pair of left and
right buckets is a tile with its own salted join key. Any two rows with the same key are joined in exactly one tile.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.runtime import TILE_ROWS, broadcast_if_small, materialize, spread

TILE_COL = "tile_no"


@dataclass(frozen=True)
class TilingPlan:
    """Salting plan for a join. Join keys must not be null.

    ``crowds`` holds the salt bucket counts for each skewed key, or None if no key is skewed.
    """

    keys: Sequence[str]
    crowds: DataFrame | None

    @property
    def tile_keys(self) -> list[str]:
        return [*self.keys, TILE_COL]

    def left(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Assign each left row a salt bucket by hashing ``id_cols``, and replicate it to that bucket's tiles."""
        first_tile = F.pmod(F.xxhash64(*id_cols), F.col("_left_bands")) * F.col(
            "_right_bands"
        )
        return self._repeated(
            df, F.sequence(first_tile, first_tile + F.col("_right_bands") - 1)
        )

    def right(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Assign each right row a salt bucket by hashing ``id_cols``, and replicate it to that bucket's tiles."""
        first_tile = F.pmod(F.xxhash64(*id_cols), F.col("_right_bands"))
        max_tile = F.col("_left_bands") * F.col("_right_bands") - 1
        return self._repeated(
            df, F.sequence(first_tile, max_tile, F.col("_right_bands"))
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """If any key is skewed, repartition the salted rows by tile key, regardless of input size."""
        return df if self.crowds is None else spread(df, *self.tile_keys)

    def _repeated(self, df: DataFrame, tiles: Column) -> DataFrame:
        if self.crowds is None:
            return df.withColumn(TILE_COL, F.lit(0).cast("long"))
        tiles = F.coalesce(tiles, F.lit([0]).cast("array<long>"))
        return df.join(self.crowds, list(self.keys), "left").select(
            *df.columns, F.explode(tiles).alias(TILE_COL)
        )


def plan_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int | None = None,
) -> TilingPlan:
    """Eagerly count rows per key on both sides and plan salt buckets of up to roughly ``rows_per_bucket`` rows.

    The counts only affect load balancing, so either side can be a cheaper DataFrame with a similar key distribution.
    """
    rows_per_bucket = rows_per_bucket or TILE_ROWS.get(left_df.sparkSession)
    keys_df = left_df.select(*keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*keys, F.lit(False))
    )
    row_counts = {
        "_left_bands": F.count_if("_is_left"),
        "_right_bands": F.count_if(~F.col("_is_left")),
    }
    bucket_counts = [
        F.greatest(F.ceil(count / rows_per_bucket), F.lit(1)).alias(name)
        for name, count in row_counts.items()
    ]
    skewed_keys_df = materialize(
        keys_df.groupBy(*keys).agg(*bucket_counts).where(F.greatest(*row_counts) > 1)
    )
    skewed_key_count = skewed_keys_df.count()
    return TilingPlan(
        keys,
        (
            broadcast_if_small(skewed_keys_df, skewed_key_count)
            if skewed_key_count
            else None
        ),
    )
