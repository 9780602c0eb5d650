"""Exact medians computed without buffering a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and its two middle values, ``lower_middle`` and ``upper_middle``.

    The values are computed from a histogram, so the window processes one row per distinct value. This suits columns
    such as whole seconds, whose cardinality is bounded regardless of the row count.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*keys, value_col).count()
    ranked = histogram.withColumns(
        {"rank": F.sum("count").over(window), "total": F.sum("count").over(full_window)}
    )
    midpoint_offset = 2 * F.col("rank") - F.col("total")
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.min(F.when(midpoint_offset >= 0, F.col(value_col))).alias("lower_middle"),
        F.min(F.when(midpoint_offset > 0, F.col(value_col))).alias("upper_middle"),
    )
