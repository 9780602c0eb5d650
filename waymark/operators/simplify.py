"""Simplify tracks with the Douglas-Peucker algorithm (Douglas and Peucker, 1973).

A span is the part of a track between two retained points. It is split recursively at its farthest point until every
point is within the tolerance of the line segment. Spans that fit in one task are simplified in batches with NumPy.

Longer tracks are first split into task-sized spans using a small set of guide points, initially the two endpoints.
Each block of the track splits the long spans using its own points plus the guides, and any of its points involved in
a split become new guides. Once no block adds a guide, the guides alone produce the same splits as the full track.
This converges in a few iterations, whereas splitting once per iteration would need one per recursion level.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.readings import is_valid_fix
from waymark.operators.tracks import group_points_by_activity
from waymark.runtime import MAX_TASK_ROWS, broadcast_if_small, materialize
from waymark.schemas import DOUBLE, LONG, build_schema

_METRES_PER_DEGREE = 111195.0
# Distances within this many metres of the maximum count as ties, which are broken by taking the earliest point.
_TIE_M = 1e-6
_SPAN_KEYS = ["activity_id", "span_no"]
_POINT_SCHEMA = build_schema(
    activity_id=LONG, span_no=LONG, point_no=LONG, id=LONG, x=DOUBLE, y=DOUBLE
)


def simplify_tracks(points: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Return the fixes of each activity's simplified track, numbered by ``seq_no``.

    Distances are measured in a planar projection based on the latitude of the activity's first fix.
    """
    tracks = group_points_by_activity(points).where(is_valid_fix())
    x = _METRES_PER_DEGREE * F.col("lon") * F.cos(F.radians("first_lat"))
    y = _METRES_PER_DEGREE * F.col("lat")
    fixes = tracks.numbered("point_no").first("lat").rows
    spans = fixes.withColumns({"span_no": F.lit(1).cast(LONG), "x": x, "y": y}).select(
        _POINT_SCHEMA.names
    )

    max_rows = MAX_TASK_ROWS.get(points.sparkSession)
    long_tracks = (
        tracks.rows.groupBy("activity_id").count().where(F.col("count") > max_rows)
    )
    if num_long_tracks := long_tracks.count():
        spans = materialize(
            spans.join(
                broadcast_if_small(long_tracks, num_long_tracks), "activity_id", "left"
            )
        )
        split_spans = _split_long_tracks(
            spans.where(F.isnotnull("count")), tolerance_m, max_rows
        )
        spans = (
            spans.where(F.isnull("count"))
            .select(_POINT_SCHEMA.names)
            .union(split_spans)
        )

    sorted_spans = spans.repartition(*_SPAN_KEYS).sortWithinPartitions(
        *_SPAN_KEYS, "point_no"
    )
    simplified = sorted_spans.mapInPandas(
        partial(_simplify_spans, tolerance_m=tolerance_m), _POINT_SCHEMA
    ).drop("span_no", "x", "y")
    # Adjacent spans share an endpoint, so deduplicate if any track was split.
    numbered = tracks.regroup(
        simplified.distinct() if num_long_tracks else simplified, ["point_no"]
    ).numbered("seq_no")
    return numbered.rows.select("id", "activity_id", "seq_no")


def _split_long_tracks(
    projected_points: DataFrame, tolerance_m: float, max_rows: int
) -> DataFrame:
    """Split tracks whose ``count`` exceeds ``max_rows`` into spans of at most ``max_rows`` steps."""

    def apply_to_blocks(
        guides: DataFrame, func: Callable[..., pd.DataFrame]
    ) -> DataFrame:
        block_points = projected_points.withColumns(
            {"block": F.floor(F.col("point_no") / max_rows), "is_guide": F.lit(False)}
        )
        all_block_ids = F.explode(
            F.sequence(F.lit(0), F.floor(F.col("count") / max_rows))
        )
        blocks = block_points.unionByName(
            guides.withColumn("block", all_block_ids).withColumn(
                "is_guide", F.lit(True)
            )
        )
        return blocks.groupBy("activity_id", "block").applyInPandas(
            lambda rows: func(_mark_long_span_splits(rows, tolerance_m, max_rows))[
                [*_POINT_SCHEMA.names, "count"]
            ],
            projected_points.schema,
        )

    guides = materialize(
        projected_points.where(
            (F.col("point_no") == 1) | (F.col("point_no") == F.col("count"))
        )
    )
    while not (
        new_guides := materialize(apply_to_blocks(guides, _select_new_guide_points))
    ).isEmpty():
        guides = guides.union(new_guides)
    return apply_to_blocks(
        guides, partial(_assign_points_to_spans, max_rows=max_rows)
    ).select(_POINT_SCHEMA.names)


def _mark_long_span_splits(
    rows: pd.DataFrame, tolerance_m: float, max_rows: int
) -> pd.DataFrame:
    rows = rows.sort_values(["point_no", "is_guide"]).drop_duplicates(
        "point_no", keep="last"
    )
    is_kept, is_farthest = _douglas_peucker(rows, np.array([0]), tolerance_m, max_rows)
    return rows.assign(is_kept=is_kept, is_farthest=is_farthest)


def _select_new_guide_points(rows: pd.DataFrame) -> pd.DataFrame:
    # Include the farthest point even if it loses the tie-break, because it determines which points are tied.
    return rows[(rows["is_kept"] | rows["is_farthest"]) & ~rows["is_guide"]]


def _assign_points_to_spans(rows: pd.DataFrame, max_rows: int) -> pd.DataFrame:
    """Assign a ``span_no`` to each point in the block, emitting split points for both adjacent spans.

    A span still longer than ``max_rows`` is already within the tolerance, so its interior points are dropped.
    """
    split_points = rows.loc[rows["is_kept"], "point_no"].to_numpy()
    rows = rows.assign(span_no=rows["is_kept"].cumsum())[
        rows["point_no"] // max_rows == rows["block"]
    ]
    in_short_span = (
        np.diff(split_points, append=split_points[-1])[rows["span_no"] - 1] <= max_rows
    )
    endpoints = rows[rows["is_kept"]]
    return pd.concat(
        [
            rows[in_short_span | rows["is_kept"]],
            endpoints.assign(span_no=endpoints["span_no"] - 1),
        ]
    )


def _simplify_spans(
    batches: Iterator[pd.DataFrame], tolerance_m: float
) -> Iterator[pd.DataFrame]:
    """Simplify sorted spans, buffering the last span of each batch because it may continue in the next."""

    def simplify_chunks(chunks: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(chunks, ignore_index=True)
        is_kept, _ = _douglas_peucker(
            rows,
            np.flatnonzero(~rows.duplicated(_SPAN_KEYS)),
            tolerance_m,
            longest_left=1,
        )
        return rows[is_kept]

    buffer = []
    for batch in batches:
        in_last_span = (batch[_SPAN_KEYS] == batch[_SPAN_KEYS].iloc[-1]).all(axis=1)
        continues_span = not buffer or buffer[-1][_SPAN_KEYS].iloc[-1].equals(
            batch[_SPAN_KEYS].iloc[-1]
        )
        if not (continues_span and in_last_span.all()):
            yield simplify_chunks([*buffer, batch[~in_last_span]])
            buffer = []
        buffer.append(batch[in_last_span])
    if buffer:
        yield simplify_chunks(buffer)


def _douglas_peucker(
    rows: pd.DataFrame, span_starts: np.ndarray, tolerance_m: float, longest_left: int
) -> np.ndarray:
    """Run vectorized Douglas-Peucker over consecutive spans, one recursion level at a time.

    Spans of at most ``longest_left`` steps are not split. Returns two boolean masks: the retained points, and the
    farthest point of each span that was split.
    """
    positions = rows["x"].to_numpy() + 1j * rows["y"].to_numpy()
    point_nos = rows["point_no"].to_numpy()
    span_ends = np.append(span_starts[1:], len(rows)) - 1
    is_kept, is_farthest = masks = np.zeros((2, len(rows)), dtype=bool)
    is_kept[span_starts] = is_kept[span_ends] = True
    while (
        is_splittable := (span_ends - span_starts > 1)
        & (point_nos[span_ends] - point_nos[span_starts] > longest_left)
    ).any():
        span_starts = span_starts[is_splittable]
        span_ends = span_ends[is_splittable]
        sizes = span_ends - span_starts - 1
        offsets = np.cumsum(sizes) - sizes
        interior_idx = np.arange(sizes.sum()) + np.repeat(
            span_starts + 1 - offsets, sizes
        )

        relative = positions[interior_idx] - np.repeat(positions[span_starts], sizes)
        chord = np.repeat(positions[span_ends] - positions[span_starts], sizes)
        projection = np.divide(
            relative, chord, out=np.zeros_like(chord), where=chord != 0
        ).real.clip(0, 1)
        distances = np.abs(relative - projection * chord)

        max_distances = np.maximum.reduceat(distances, offsets)
        diff_from_max = np.repeat(max_distances, sizes) - distances
        should_split = max_distances > tolerance_m
        split_idx = np.minimum.reduceat(
            np.where(diff_from_max <= _TIE_M, interior_idx, len(rows)), offsets
        )[should_split]
        is_kept[split_idx] = True
        is_farthest[
            np.minimum.reduceat(
                np.where(diff_from_max == 0, interior_idx, len(rows)), offsets
            )[should_split]
        ] = True
        span_starts = np.append(span_starts[should_split], split_idx)
        span_ends = np.append(split_idx, span_ends[should_split])
    return masks
