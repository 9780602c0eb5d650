"""Gap-based sessionization of points.

A time bucket as long as the gap threshold cannot contain a gap, so points are pre-aggregated before the shuffle into
one span per key and bucket. The window that merges the spans then processes at most one row per bucket (about
100,000 a year for a five-minute threshold), regardless of how many points a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.clock import period_no, seconds_between


def sessionize(
    points: DataFrame, keys: Sequence[str], gap_s: int, **metrics: Column
) -> DataFrame:
    """Return one row per session with the keys, ``session_no``, ``first_time``, ``last_time`` and each metric's sum."""
    return merge_spans(
        aggregate_gapless_spans(points, keys, gap_s, **metrics), keys, gap_s
    )


def aggregate_gapless_spans(
    points: DataFrame, keys: Sequence[str], gap_s: int, **metrics: Column
) -> DataFrame:
    """Aggregate timestamped points into spans from ``first_time`` to ``last_time``, each within a single session."""
    buckets = points.groupBy(*keys, period_no("date_time", gap_s).alias("period_no"))
    return buckets.agg(
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
    ).drop("period_no")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Merge spans that overlap or are less than ``gap_s`` apart into numbered sessions, summing their other columns.

    A session is itself a span, so stored sessions can be merged with the spans of new points.
    """
    metric_cols = [
        name for name in spans.columns if name not in (*keys, "first_time", "last_time")
    ]
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_time = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(prev_max_time, "first_time") >= gap_s, F.lit(True)
    )
    return (
        spans.withColumn("opens_session", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens_session").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
