"""Order-preserving salting: range-partition groups that are too large for one task into consecutive slices.

A fixed-size sample identifies the large groups, and each sampled row of a large group becomes a slice boundary.
Boundaries follow the data distribution rather than fixed time intervals, so a billion points in one second are split
as evenly as a billion points over ten years. They are embedded in the plan as literals, so a row's slice depends only
on its own values and is deterministic across task retries. Sampling affects only load balance, never the result.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from waymark.runtime import MIN_SLICE_ROWS, get_shuffle_partitions

SLICE_COL = "slice_no"

_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLES = 500_000
# A group with this many sampled rows would fill about half of a shuffle partition by itself.
_LARGE_GROUP_SAMPLES = 8
_SEED = 17


class SliceBoundary(NamedTuple):
    """A sampled row used as a boundary: its group hash, first key column value and JSON-encoded sort position."""

    group: int
    first_key: object
    position: str


@dataclass(frozen=True)
class SlicingPlan:
    """The boundaries at which a DataFrame's large groups are split into slices.

    ``cuts`` holds the boundaries in ascending order. If it is empty, no group is split. The number of boundaries is
    bounded by the sample size, so a DataFrame with one row per slice of the large groups can be broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SliceBoundary] = ()

    def is_large(self) -> Column:
        """Test whether a row's group is sliced. The redundant first-key filter enables Parquet predicate pushdown."""
        is_sliced = _hash_group_keys(self.keys).isin(
            sorted({boundary.group for boundary in self.cuts})
        )
        first_keys = {boundary.first_key for boundary in self.cuts}
        return (
            is_sliced
            if None in first_keys
            else F.col(self.keys[0]).isin(sorted(first_keys)) & is_sliced
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice number, which is 0 for unsliced groups and non-decreasing in a large group's sort order.

        The slice number is the count of boundaries at or before the row. It is found by a binary search unrolled into
        one projection per step, which, unlike a loop, stays within whole-stage codegen.
        """
        rows = rows.withColumn(SLICE_COL, F.lit(0))
        if not self.cuts:
            return rows
        rows = rows.withColumn(
            "_position", F.when(self.is_large(), _position(self.keys, self.order))
        )
        position_type = rows.schema["_position"].dataType
        for bit in reversed(range(len(self.cuts).bit_length())):
            stride = 2**bit
            midpoints = _array_literal(
                (boundary.position for boundary in self.cuts[stride - 1 :: 2 * stride]),
                position_type,
            )
            midpoint = F.get(midpoints, F.shiftright(SLICE_COL, bit + 1))
            rows = rows.withColumn(
                SLICE_COL,
                F.col(SLICE_COL)
                + F.when(midpoint <= F.col("_position"), stride).otherwise(0),
            )
        # Catalyst inlines a join key through projections, doubling the expression at each step. The explode stops that.
        return rows.drop("_position").withColumn(
            SLICE_COL, F.explode(F.array(SLICE_COL))
        )

    def repeat(self, groups: DataFrame) -> DataFrame:
        """Replicate each group-level row once per slice, so that the slice number can be part of the join key."""
        hashes = _array_literal(
            (str(boundary.group) for boundary in self.cuts), LongType()
        )
        first_slice = F.array_position(hashes, _hash_group_keys(self.keys)) - 1
        last_slice = (
            len(self.cuts)
            + 1
            - F.array_position(F.reverse(hashes), _hash_group_keys(self.keys))
        )
        slices = F.when(self.is_large(), F.sequence(first_slice, last_slice)).otherwise(
            F.lit([0])
        )
        return groups.withColumn(SLICE_COL, F.explode(slices.cast("array<int>")))


def plan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_slice_rows: int | None = None,
) -> SlicingPlan:
    """Eagerly sample the rows in one pass and choose slice boundaries. ``order`` should be unique within a group."""
    spark = rows.sparkSession
    sample = (
        rows.select(*dict.fromkeys([*keys, *order]))
        .sample(1 / (min_slice_rows or MIN_SLICE_ROWS.get(spark)), _SEED)
        .select(
            _position(keys, order), keys[0] if keys else F.lit(None), F.rand(_SEED + 1)
        )
        .toDF("position", "first_key", "draw")
        .orderBy("draw")
        .limit(
            min(_SAMPLES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SAMPLES)
        )
        .sortWithinPartitions("position")
        .select("position.group", "first_key", F.to_json("position"))
        .collect()
    )
    counts = Counter(row.group for row in sample)
    return SlicingPlan(
        keys,
        order,
        [
            SliceBoundary(*row)
            for row in sample
            if counts[row.group] >= _LARGE_GROUP_SAMPLES
        ],
    )


def _array_literal(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build an array from one JSON literal, parsed once during planning, instead of one expression per element."""
    return F.from_json(
        F.lit(f"[{','.join(json_values)}]"),
        ArrayType(element_type),
        {"mode": "FAILFAST"},
    )


def _hash_group_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(_hash_group_keys(keys).alias("group"), *order)
