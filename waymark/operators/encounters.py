"""Find users who were close to each other at about the same time, using a spatiotemporal self-join.

Space and time are partitioned into coarse grid cells (``district``). Fixes are shuffled once, to their own district
and any adjacent higher districts in range, and are compared locally, so candidate pairs are never shuffled or stored.
Each encounter is assigned to exactly one district, which prevents duplicates.

In skewed districts, fixes are instead bucketed into small groups (``packet``), and the neighbour search runs on the
groups' bounding boxes as an equi-join on a grid. Skewed cells and packets are split into tiles to distribute pair
generation across tasks. Neither path compares a user's fixes with each other, which matters for users who log every
second.
"""

import math
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.clock import DAY_S, epoch_seconds, from_epoch_seconds
from waymark.functions.geo import AXES, to_cartesian_km, arc_to_chord_km, haversine_km
from waymark.functions.readings import is_valid_fix
from waymark.primitives.components import connected_components
from waymark.primitives.tiling import TILE_COL, plan_tiles
from waymark.runtime import TILE_ROWS, broadcast_if_small, materialize, spread

_DIMENSIONS = (*AXES, "second")
_SLACK_KM = 1e-6
# Width of a search grid cell in micro-cells (see ``huddle_side``). Powers of two keep the two grids exactly nested.
_HUDDLES_PER_CELL = {"x": 8, "y": 8, "z": 8, "second": 4}
_CELLS_PER_DISTRICT = 2
# Bits per dimension in a district key. Districts with colliding keys are too far apart to receive the same fix.
_DISTRICT_BITS = {"x": 14, "y": 14, "z": 14, "second": 21}
# A district is considered skewed if its fixes would fill more than this many tiles.
_TILES_PER_DISTRICT = 4


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time difference for two fixes to count as an encounter. Both limits are inclusive."""

    km: float
    seconds: int

    def along(self, dimension: str) -> float:
        """Return the maximum separation of two matching fixes along one dimension."""
        return self.seconds if dimension == "second" else self.km + _SLACK_KM

    def huddle_side(self, dimension: str) -> float:
        """Return the side length of a micro-cell: a cell so small that any two fixes in it are within the threshold."""
        return (
            self.seconds + 1
            if dimension == "second"
            else 0.999 * arc_to_chord_km(self.km) / math.sqrt(3)
        )

    def cell(self, value: Column, dimension: str) -> Column:
        """Return the search grid cell index of a coordinate along one dimension."""
        return F.floor(
            value / (self.huddle_side(dimension) * _HUDDLES_PER_CELL[dimension])
        ).alias(dimension)

    def district(self, value: Column, dimension: str) -> Column:
        """Return the district index of a coordinate along one dimension."""
        return F.floor(self.cell(value, dimension) / _CELLS_PER_DISTRICT)


def user_encounters(
    points: DataFrame, max_km: float = 0.1, max_s: int = 60
) -> DataFrame:
    """Summarize encounters per pair of users. An encounter's time is the earlier of its two fixes' timestamps."""
    threshold = ProximityThreshold(max_km, max_s)

    def user_cell_key(user_id: Column, position: Column) -> Column:
        return F.struct(
            user_id.alias("user_id"),
            *(threshold.cell(position[dim], dim) for dim in _DIMENSIONS),
        )

    districts = _Districts.of(points, threshold)
    encounter_s = F.least("fix_a.second", "fix_b.second")
    encounters = districts.meetings(user_cell_key).select(
        "user_a", "user_b", encounter_s, F.lit(1)
    )
    if districts.crowds is not None:
        skewed_pairs = _Packets.of(districts.crowded_fixes(), user_cell_key).meetings(
            threshold, "inner"
        )
        skewed_pairs = skewed_pairs.where(
            F.array_contains("fix_a.districts", _encounter_grid_cell(threshold))
        )
        pair_count = F.col("fix_a.copies") * F.col("fix_b.copies")
        encounters = encounters.union(
            skewed_pairs.select("owner_a", "owner_b", encounter_s, pair_count)
        )
    encounters = encounters.toDF("owner_a", "owner_b", "met_s", "copies")
    daily_totals = encounters.groupBy(
        F.least("owner_a", "owner_b").alias("user_a"),
        F.greatest("owner_a", "owner_b").alias("user_b"),
        F.floor(F.col("met_s") / DAY_S).alias("day_no"),
    ).agg(
        F.sum("copies").alias("point_pairs"),
        F.min("met_s").alias("first_s"),
        F.max("met_s").alias("last_s"),
    )
    return daily_totals.groupBy("user_a", "user_b").agg(
        F.sum("point_pairs").alias("point_pairs"),
        F.count("*").alias("day_count"),
        from_epoch_seconds(F.min("first_s")).alias("first_time"),
        from_epoch_seconds(F.max("last_s")).alias("last_time"),
    )


def companion_groups(
    points: DataFrame, max_km: float = 0.1, max_s: int = 60
) -> DataFrame:
    """Group users into connected components of the encounter graph. A group's ID is its lowest user ID.

    Connectivity does not require every pair. Here each packet is a micro-cell: its users are linked to the lowest
    user ID in it, which represents them in edges to nearby micro-cells. The number of edges for a dense cluster is
    therefore linear in its number of users.
    """
    threshold = ProximityThreshold(max_km, max_s)

    def micro_cell_key(_: Column, position: Column) -> Column:
        return F.struct(
            *(
                F.floor(position[dim] / threshold.huddle_side(dim)).alias(dim)
                for dim in _DIMENSIONS
            )
        )

    districts = _Districts.of(points, threshold)
    path = [F.col(name) for name in ("user_a", "fix_a.owner", "fix_b.owner", "user_b")]
    path_edges = F.array(
        *(F.struct(a.alias("a"), b.alias("b")) for a, b in pairwise(path))
    )
    edges = (
        districts.meetings(micro_cell_key)
        .select(F.inline(path_edges))
        .where(F.col("a") != F.col("b"))
    )
    if districts.crowds is not None:
        cells = _Packets.of(districts.crowded_fixes(), micro_cell_key)
        shared = cells.boxes.where("is_shared").select(
            micro_cell_key(F.col("owner"), F.col("low")).alias("packet"), "owner"
        )
        intra_cell_edges = cells.fixes.join(
            broadcast_if_small(shared), "packet"
        ).select("user_id", "owner")
        inter_cell_edges = cells.meetings(threshold, "left_semi").select(
            "owner_a", "owner_b"
        )
        edges = edges.union(intra_cell_edges).union(inter_cell_edges)
    return connected_components(edges).toDF("user_id", "group_id", "group_size")


@dataclass(frozen=True)
class _Districts:
    """Fixes replicated to every ``district`` that one of their encounters could be assigned to.

    ``crowds`` lists the skewed districts, which have too many fixes to compare in one task. It is None if there are
    no skewed districts.
    """

    reach: ProximityThreshold
    filed: DataFrame
    crowds: DataFrame | None

    @classmethod
    def of(cls, points: DataFrame, threshold: ProximityThreshold) -> "_Districts":
        fixes = points.where(is_valid_fix()).select(
            "user_id", "lat", "lon", epoch_seconds("date_time").alias("second")
        )
        replicated = fixes.withColumns(to_cartesian_km())
        for dim in _DIMENSIONS:
            first = threshold.district(F.col(dim), dim)
            last = threshold.district(F.col(dim) + threshold.along(dim), dim)
            replicated = replicated.withColumn(
                f"{dim}_index", F.explode(F.sequence(first, last))
            )
        indices = {dim: F.col(f"{dim}_index") for dim in _DIMENSIONS}
        replicated = replicated.select(
            _encode_grid_cell(indices).alias("district"), *fixes.columns
        )

        max_fixes = _TILES_PER_DISTRICT * TILE_ROWS.get(points.sparkSession)
        skewed = materialize(
            replicated.groupBy("district")
            .count()
            .where(F.col("count") > max_fixes)
            .drop("count")
        )
        skewed_count = skewed.count()
        return cls(
            threshold,
            replicated,
            broadcast_if_small(skewed, skewed_count) if skewed_count else None,
        )

    def meetings(self, packet_key_fn: Callable[[Column, Column], Column]) -> DataFrame:
        """Return the encounters in non-skewed districts. A fix's ``owner`` is the lowest user ID in its packet."""
        non_skewed = (
            self.filed
            if self.crowds is None
            else self.filed.join(self.crowds, "district", "left_anti")
        )
        district_window = Window.partitionBy("district")
        packet_window = Window.partitionBy(
            "district", packet_key_fn(F.col("user_id"), F.struct(*_DIMENSIONS))
        )
        # Every window and groupBy is keyed by district, so none of them triggers another shuffle.
        visits = (
            spread(non_skewed, "district")
            .withColumn(
                "is_shared",
                F.min("user_id").over(district_window)
                != F.max("user_id").over(district_window),
            )
            .where("is_shared")
            .withColumns(to_cartesian_km())
            .withColumn("owner", F.min("user_id").over(packet_window))
            .groupBy("district", "user_id")
            .agg(
                *_bounding_box_corners(),
                F.collect_list(F.struct("owner", "lat", "lon", *_DIMENSIONS)).alias(
                    "fixes"
                ),
            )
            .groupBy("district")
            .agg(
                F.collect_list(F.struct("user_id", "low", "high", "fixes")).alias(
                    "visits"
                )
            )
        )
        return (
            visits.select(
                "*", F.inline("visits").alias("user_a", "low_a", "high_a", "fixes_a")
            )
            .select(
                "*", F.inline("visits").alias("user_b", "low_b", "high_b", "fixes_b")
            )
            .where(F.col("user_a") < F.col("user_b"))
            .where(
                _boxes_within_threshold(
                    "low_a", "high_a", "low_b", "high_b", self.reach
                )
            )
            .withColumn("fix_a", F.explode("fixes_a"))
            .where(
                _boxes_within_threshold("fix_a", "fix_a", "low_b", "high_b", self.reach)
            )
            .withColumn("fix_b", F.explode("fixes_b"))
            .where(
                _is_encounter(self.reach)
                & (F.col("district") == _encounter_grid_cell(self.reach))
            )
            .select("user_a", "user_b", "fix_a", "fix_b")
        )

    def crowded_fixes(self) -> DataFrame:
        """Deduplicate the fixes in skewed districts, adding each fix's count (``copies``) and skewed ``districts``."""
        counts = (
            self.filed.join(self.crowds, "district", "left_semi")
            .groupBy(self.filed.columns)
            .count()
        )
        by_fix = counts.groupBy(
            "user_id", "lat", "lon", "second", F.col("count").alias("copies")
        )
        return materialize(by_fix.agg(F.collect_list("district").alias("districts")))


@dataclass(frozen=True)
class _Packets:
    """Fixes grouped into packets by the key ``packet_of(user_id, position)``. A packet must not span search grid cells.

    ``boxes`` has one row per packet: its lowest user ID (``owner``), whether it contains other users (``is_shared``),
    and its bounding box corners.
    """

    packet_of: Callable[[Column, Column], Column]
    fixes: DataFrame
    boxes: DataFrame

    @classmethod
    def of(
        cls, fixes: DataFrame, packet_key_fn: Callable[[Column, Column], Column]
    ) -> "_Packets":
        fixes = fixes.withColumns(to_cartesian_km())
        fixes = fixes.withColumn(
            "packet", packet_key_fn(F.col("user_id"), F.struct(*_DIMENSIONS))
        )
        boxes = fixes.groupBy("packet").agg(
            F.min("user_id").alias("owner"),
            (F.min("user_id") != F.max("user_id")).alias("is_shared"),
            *_bounding_box_corners(),
        )
        return cls(packet_key_fn, fixes, materialize(boxes.drop("packet")))

    def meetings(self, threshold: ProximityThreshold, how: str) -> DataFrame:
        """Join the fixes of nearby packets that are within the threshold, using join type ``how``."""
        packet_pairs = materialize(self._nearby(threshold))
        paired_keys = packet_pairs.select(
            F.explode(F.array("packet_a", "packet_b")).alias("packet")
        ).distinct()
        packet_fixes = materialize(
            self.fixes.join(broadcast_if_small(paired_keys), "packet", "left_semi")
            .withColumn(
                "fix", F.struct("lat", "lon", *_DIMENSIONS, "copies", "districts")
            )
            .select(
                self.packet_of(F.col("user_id"), F.col("fix")).alias("packet"), "fix"
            )
        )
        tiling = plan_tiles(packet_fixes, packet_fixes, ["packet"])
        tiled_fixes = tiling.dealt(tiling.right(packet_fixes, "fix"))
        tiled_pairs = tiling.dealt(
            tiling.left(
                packet_pairs.withColumnRenamed("packet_a", "packet"), "packet_b"
            )
        )
        candidates = (
            tiled_pairs.join(
                tiled_fixes.withColumnRenamed("fix", "fix_a"), tiling.tile_keys
            )
            .where(
                _boxes_within_threshold("fix_a", "fix_a", "low_b", "high_b", threshold)
            )
            .select("owner_a", "owner_b", "fix_a", F.col("packet_b").alias("packet"))
        )
        join_cond = (
            (F.col("packet") == F.col("packet_b"))
            & (F.col(TILE_COL) == F.col("tile_b"))
            & _is_encounter(threshold)
        )
        tiled_candidates = tiling.dealt(tiling.left(candidates, "owner_a", "fix_a"))
        return tiled_candidates.join(
            tiled_fixes.toDF("packet_b", "fix_b", "tile_b"), join_cond, how
        )

    def _nearby(self, threshold: ProximityThreshold) -> DataFrame:
        """Return the unique pairs of packets with different owners whose bounding boxes are within the threshold.

        Each pair is generated from its lower cell, so a packet is replicated to only half of its neighbouring cells.
        """
        left, right = (
            self.boxes.select(
                *(
                    F.col(name).alias(f"{name}_{side}")
                    for name in ("owner", "low", "high")
                )
            )
            for side in "ab"
        )
        for dim in _DIMENSIONS:
            first = threshold.cell(F.col("low_a")[dim] - threshold.along(dim), dim)
            last = threshold.cell(F.col("high_a")[dim] + threshold.along(dim), dim)
            left = left.withColumn(dim, F.explode(F.sequence(first, last)))
            right = right.withColumn(dim, threshold.cell(F.col("low_b")[dim], dim))
        source_cell = F.array(
            *(threshold.cell(F.col("low_a")[dim], dim) for dim in _DIMENSIONS)
        )
        left = left.where(F.array(*_DIMENSIONS) >= source_cell).withColumn(
            "is_away", F.array(*_DIMENSIONS) > source_cell
        )

        owner_a = F.col("owner_a")
        owner_b = F.col("owner_b")
        packet_keys = {
            f"packet_{side}": self.packet_of(
                F.col(f"owner_{side}"), F.col(f"low_{side}")
            )
            for side in "ab"
        }
        tiling = plan_tiles(left, right, _DIMENSIONS)
        return (
            tiling.dealt(tiling.left(left, "owner_a", "low_a"))
            .join(
                tiling.dealt(tiling.right(right, "owner_b", "low_b")), tiling.tile_keys
            )
            .where((owner_a < owner_b) | (F.col("is_away") & (owner_a > owner_b)))
            .where(
                _boxes_within_threshold("low_a", "high_a", "low_b", "high_b", threshold)
            )
            .withColumns(packet_keys)
            .select(*packet_keys, owner_a, owner_b, "low_b", "high_b")
        )


def _encode_grid_cell(indices: Mapping[str, Column]) -> Column:
    key = F.lit(0).cast("long")
    for dim, bits in _DISTRICT_BITS.items():
        key = F.shiftleft(key, bits) + F.pmod(indices[dim], F.lit(2**bits))
    return key


def _encounter_grid_cell(threshold: ProximityThreshold) -> Column:
    """Return the key of an encounter's district: the one containing the per-dimension maximum of its two fixes."""
    max_coords = {
        dim: F.greatest(f"fix_a.{dim}", f"fix_b.{dim}") for dim in _DIMENSIONS
    }
    return _encode_grid_cell(
        {dim: threshold.district(value, dim) for dim, value in max_coords.items()}
    )


def _bounding_box_corners() -> list[Column]:
    agg_fns = {"low": F.min, "high": F.max}
    return [
        F.struct(*(fn(dim).alias(dim) for dim in _DIMENSIONS)).alias(corner)
        for corner, fn in agg_fns.items()
    ]


def _is_encounter(threshold: ProximityThreshold) -> Column:
    is_near = (
        haversine_km("fix_a.lat", "fix_a.lon", "fix_b.lat", "fix_b.lon") <= threshold.km
    )
    return (
        _boxes_within_threshold("fix_a", "fix_a", "fix_b", "fix_b", threshold) & is_near
    )


def _boxes_within_threshold(
    low_a: str, high_a: str, low_b: str, high_b: str, threshold: ProximityThreshold
) -> Column:
    def gap_along(dim: str) -> Column:
        return F.greatest(
            F.col(low_a)[dim] - F.col(high_b)[dim],
            F.col(low_b)[dim] - F.col(high_a)[dim],
            F.lit(0),
        )

    chord_sq = reduce(operator.add, (F.pow(gap_along(axis), 2) for axis in AXES))
    return (gap_along("second") <= threshold.seconds) & (
        chord_sq <= threshold.along("x") ** 2
    )
