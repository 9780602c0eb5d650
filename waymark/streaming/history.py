"""Pushdown filters and deduplication that compare a micro-batch with only the relevant historical data."""

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import DAY_S, EPOCH_SQL, epoch_seconds, period_no
from waymark.operators.tracks import deduplicate_log_lines
from waymark.schemas import LINE_KEY, LONG, TEXT, TIME

# A staged point's key columns, event time and upload time.
UPLOADED_LINE_COLUMNS = {
    "user_id": TEXT,
    "source_file": TEXT,
    "line_no": LONG,
    "date_time": TIME,
    "uploaded_at": TIME,
}

# Deduplication filters history by upload time, so tables of uploaded lines are sorted by it.
UPLOAD_SORT_COLUMNS = ("uploaded_at",)

_MAX_RANGES = 16
_MAX_IN_FILTER_USERS = 1000


@dataclass(frozen=True)
class TimeRanges:
    """A small set of time ranges, in epoch seconds, that cover a batch.

    Stored batches are roughly time-ordered, so filtering on these literals lets the Parquet reader skip unrelated
    batches. Using multiple ranges prevents a single year-old record from triggering a scan of the whole year.
    """

    ranges: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, start_col: str, end_col: str | None = None
    ) -> "TimeRanges":
        """Build ranges covering a timestamp column or start/end intervals. Collects one row per day to the driver."""
        grouped_by_day = df.where(F.isnotnull(start_col)).groupBy(
            period_no(start_col, DAY_S)
        )
        daily_bounds = sorted(
            grouped_by_day.agg(
                epoch_seconds(F.min(start_col)),
                epoch_seconds(F.max(end_col or start_col)),
            ).collect()
        )
        if not daily_bounds:
            return cls([])
        starts = [row[1] for row in daily_bounds]
        ends = list(accumulate((row[2] for row in daily_bounds), max))
        indices_by_gap_desc = sorted(
            range(1, len(daily_bounds)),
            key=lambda index: ends[index - 1] - starts[index],
        )
        split_indices = [
            0,
            *sorted(indices_by_gap_desc[: _MAX_RANGES - 1]),
            len(daily_bounds),
        ]
        return cls(
            [
                (starts[start_index], ends[stop_index - 1])
                for start_index, stop_index in pairwise(split_indices)
            ]
        )

    def touch(
        self, start_col: str, end_col: str | None = None, margin_s: int = 0
    ) -> Column:
        """Return a predicate for whether a timestamp or interval overlaps any range, padded by ``margin_s`` seconds."""
        conditions = [
            f"{start_col} <= {_timestamp_sql(end + margin_s)} AND {end_col or start_col} >= {_timestamp_sql(start - margin_s)}"
            for start, end in self.ranges
        ]
        return F.expr(" OR ".join(conditions) or "false")


def build_user_filter(df: DataFrame) -> Column:
    """Build a pushdown filter for a batch's user IDs: an IN list if there are few, otherwise a min/max range.

    Compacted parts are sorted by user, so the Parquet reader can skip most files that hold only other users.
    """
    users_df = df.select("user_id").dropna()
    user_ids = [
        row.user_id
        for row in users_df.distinct().limit(_MAX_IN_FILTER_USERS + 1).collect()
    ]
    if len(user_ids) <= _MAX_IN_FILTER_USERS:
        return F.col("user_id").isin(user_ids)
    return F.col("user_id").between(
        *users_df.agg(F.min("user_id"), F.max("user_id")).first()
    )


def deduplicate_points(points_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Deduplicate staged points within a batch and against history. Duplicates share the original's ``uploaded_at``.

    Duplicates can arrive arbitrarily late, so a streaming ``dropDuplicates`` would keep every key in executor state
    indefinitely. It would also shuffle all duplicates of a point to a single task.
    """
    candidates_df = history_df.where(
        TimeRanges.of(points_df, "uploaded_at").touch("uploaded_at")
    )
    return deduplicate_log_lines(points_df).join(
        candidates_df, list(LINE_KEY), "left_anti"
    )


def _timestamp_sql(epoch_s: int) -> str:
    return f"{EPOCH_SQL} + INTERVAL '{epoch_s}' SECOND"
