"""Point-in-interval range joins, implemented as bucketed equi-joins, for intervals of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import epoch_seconds, period_no, seconds_between

# Bucket sizes in seconds, from 10 minutes to centuries. Each is _FAN_OUT times the previous size.
_FAN_OUT = 64
_BUCKET_SIZES_S = [600 * _FAN_OUT**level for level in range(5)]


def join_containing_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each event to every interval with the same keys and ``start <= time_col < end``.

    Each interval is exploded into the time buckets it overlaps, using the smallest bucket size that needs at most a
    few dozen buckets. Each event is looked up once per bucket size in use, so it is compared only with intervals close
    to it in time rather than with every interval for its key.
    """
    length_s = seconds_between(start, end)
    size_cases = [
        F.when(length_s <= bucket_s * _FAN_OUT, bucket_s)
        for bucket_s in _BUCKET_SIZES_S[:-1]
    ]
    sized = intervals.where(length_s > 0).withColumn(
        "period_s", F.coalesce(*size_cases, F.lit(_BUCKET_SIZES_S[-1]))
    )
    bucket_sizes = [
        row.period_s for row in sized.select("period_s").distinct().collect()
    ]

    bucket_s = F.col("period_s")
    buckets = sized.withColumn(
        "period_no",
        F.explode(F.sequence(period_no(start, bucket_s), period_no(end, bucket_s))),
    )
    lookups = events.withColumn(
        "period_s", F.explode(F.lit(bucket_sizes).cast("array<long>"))
    )
    return (
        lookups.withColumn("period_no", period_no(time_col, bucket_s))
        .join(buckets, [*keys, "period_s", "period_no"])
        .where((F.col(start) <= F.col(time_col)) & (F.col(time_col) < F.col(end)))
        .drop("period_s", "period_no")
    )


def min_over_covering_intervals(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
    value_col: str,
) -> DataFrame:
    """Return the minimum ``value_col`` of the intervals with ``start <= time_col <= end``, per key and timestamp.

    Timestamps that no interval covers are omitted. Thousands of intervals may cover one timestamp, so events are never
    joined to intervals directly. Each interval is decomposed exactly into aligned blocks of 1, 2, 4, ... seconds, at
    most two of each size, and each block is pre-aggregated to its minimum. A timestamp falls in one block of each
    size, and a block matches no more distinct timestamps than its length in seconds.
    """
    spans = intervals.where(F.col(start) <= F.col(end)).select(
        *keys,
        value_col,
        epoch_seconds(start).alias("from_s"),
        (epoch_seconds(end) + 1).alias("until_s")
    )
    length_s = F.col("until_s") - F.col("from_s")
    max_length_s = spans.agg(F.max(length_s)).first()[0] or 1

    # Of the blocks fully inside a span, only the first and last can lack the sibling needed to form a parent block.
    first_block = _block_no(F.col("from_s") - 1) + 1
    last_block = _block_no(F.col("until_s")) - 1
    unpaired_blocks = F.array(
        F.when(first_block % 2 != 0, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    levels = F.explode(F.lit(list(range(max_length_s.bit_length()))))
    join_keys = [*keys, "level", "block_no"]
    blocks = (
        spans.withColumn("level", levels)
        .where(first_block <= last_block)
        .withColumn("block_no", F.explode(unpaired_blocks))
        .where(F.col("block_no").isNotNull())
        .groupBy(*join_keys)
        .agg(F.min(value_col).alias(value_col))
    )
    lookups = (
        events.select(*keys, time_col)
        .distinct()
        .withColumn("second", epoch_seconds(time_col))
    )
    lookups = lookups.withColumn("level", levels).withColumn(
        "block_no", _block_no(F.col("second"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast millions of rows.
    return (
        lookups.join(blocks.hint("merge"), join_keys)
        .groupBy(*keys, time_col)
        .agg(F.min(value_col).alias(value_col))
    )


def _block_no(epoch_s: Column) -> Column:
    return F.call_function("shiftright", epoch_s, F.col("level"))
