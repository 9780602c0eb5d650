"""Shared model utilities: the holdout split and reproducible training sets."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.labels import COMMON_MODES

SEED = 7

_HOLDOUT_INTERVAL_DAYS = 5
_EXAMPLES_PER_PARTITION = 20_000


def is_held_out(time_col: str) -> Column:
    """Return whether an example is in the holdout set. Splits by day to avoid leaking a journey across both sets."""
    return F.dayofmonth(time_col) % _HOLDOUT_INTERVAL_DAYS == 0


def mode_no() -> Column:
    """Return the index of an activity's mode in ``COMMON_MODES``, or -1 if it is not listed."""
    return (
        F.coalesce(
            F.array_position(F.lit(list(COMMON_MODES)), F.lower("transportation_mode")),
            F.lit(0),
        )
        - 1
    )


def mode_name(index: Column) -> Column:
    """Return the mode name for an index. This is the inverse of :func:`mode_no`."""
    return F.get(F.lit(list(COMMON_MODES)), index.cast("int"))


def build_feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(feature).cast("double") for feature in features))
    )


def prepare_training_set(examples: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Repartition and sort the examples by ``keys``, or return None if there are no examples.

    MLlib's random sampling depends on partitioning and row order, so both must be deterministic.
    """
    count = examples.count()
    if not count:
        return None
    return examples.repartition(
        count // _EXAMPLES_PER_PARTITION + 1, *keys
    ).sortWithinPartitions(*keys)
