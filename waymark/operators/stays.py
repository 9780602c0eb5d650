"""Stay point detection (Li et al., "Mining User Similarity Based on Location History", 2008).

Each user's fixes are segmented into runs. A run's first fix is its anchor, and subsequent fixes belong to the run as
long as they are within the radius of the anchor and do not follow a long pause. A run that reaches the minimum
duration is a stay.

Very long tracks are partitioned into blocks and processed speculatively. Each block maps every candidate entry anchor
to the resulting exit anchor, and these mappings are composed in order to find the actual anchors. The candidates
(``guesses``) are the fixes just before the block, so a track that keeps moving is resolved in one iteration. If a run
started earlier, its anchor is retried in the next iteration and the lookback window grows, so the number of
iterations is at most logarithmic in the track length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.clock import HOUR_S, epoch_seconds, from_epoch_seconds
from waymark.functions.geo import AXES, to_cartesian_km, arc_to_chord_km
from waymark.functions.readings import is_valid_fix, step_s
from waymark.operators.tracks import POINT_ORDER
from waymark.primitives.anchored_runs import AnchoredRuns
from waymark.primitives.ordered import OrderedGroups
from waymark.primitives.slicing import plan_slices
from waymark.runtime import MAX_TASK_ROWS, broadcast_if_small, materialize, spread

_BLOCK = ["user_id", "block_no"]
_FIRST_GUESSES = 256
_MAPS = "user_id STRING, block_no LONG, entries ARRAY<LONG>, exits ARRAY<LONG>"
_ENTRIES = "user_id STRING, block_no LONG, fix_no LONG, was_guessed BOOLEAN"
_PIECES = "user_id STRING, fix_no LONG, second LONG, lat DOUBLE, lon DOUBLE, last_no LONG, last_s LONG"


def stay_points(
    points: DataFrame,
    radius_km: float = 0.2,
    min_stay_s: int = 1200,
    max_pause_s: int = HOUR_S,
) -> DataFrame:
    """Return one row per stay with its arrival and departure times, anchor position and point count."""
    reach_km = arc_to_chord_km(radius_km)
    block_size = max(MAX_TASK_ROWS.get(points.sparkSession) // 4, 1)
    slicing = plan_slices(points, ["user_id"], POINT_ORDER, min_slice_rows=block_size)
    tracks = (
        OrderedGroups.of(points, slicing)
        .where(is_valid_fix())
        .previous("date_time")
        .numbered("fix_no")
    )
    fixes = tracks.rows.select(
        "user_id",
        "fix_no",
        epoch_seconds("date_time").alias("second"),
        "lat",
        "lon",
        F.coalesce(step_s() >= max_pause_s, F.lit(True)).alias("opens"),
    ).withColumns(to_cartesian_km())
    if slicing.cuts:
        sorted_fixes = _partition_into_blocks(materialize(fixes), block_size, reach_km)
    else:
        sorted_fixes = fixes.sortWithinPartitions("user_id", "fix_no")

    fragments = sorted_fixes.mapInArrow(
        partial(_find_stay_fragments, reach_km, min_stay_s), _PIECES
    )
    stays = fragments.groupBy("user_id", "fix_no", "second", "lat", "lon").agg(
        from_epoch_seconds(F.max("last_s")).alias("left_at"),
        (F.max("last_no") - F.col("fix_no") + 1).alias("point_count"),
    )
    arrived_at = from_epoch_seconds("second").alias("arrived_at")
    return stays.select("user_id", arrived_at, "left_at", "lat", "lon", "point_count")


def _partition_into_blocks(
    fixes: DataFrame, block_size: int, reach_km: float
) -> DataFrame:
    """Partition fixes into sorted blocks, prepending a copy of the entry anchor to blocks that continue a track."""
    block_no = F.floor((F.col("fix_no") - 1) / block_size)
    blocks = fixes.withColumn("block_no", block_no)
    long_tracks = (
        blocks.where(F.col("fix_no") > block_size)
        .groupBy("user_id")
        .agg(F.max("block_no").alias("last"))
    )
    long_track_fixes = fixes.join(
        broadcast_if_small(materialize(long_tracks)), "user_id"
    )

    missed_anchors = None
    for iteration in count():
        lookback = _FIRST_GUESSES * 4 ** (iteration // 2)
        candidates = long_track_fixes.withColumns(
            {
                "first": block_no + 1,
                "until": (F.col("fix_no") - 1 + lookback) / block_size,
            }
        )
        if missed_anchors is not None:
            retry_candidates = long_track_fixes.join(
                broadcast_if_small(missed_anchors), ["user_id", "fix_no"]
            )
            candidates = candidates.unionByName(
                retry_candidates.withColumn("until", F.col("first"))
            )
        end_block = F.least(F.floor("until"), "last")
        guesses = candidates.where(F.col("first") <= end_block).withColumn(
            "block_no", F.explode(F.sequence("first", end_block))
        )
        entry_anchors = materialize(
            _chained_entries(
                long_track_fixes.withColumn("block_no", block_no), guesses, reach_km
            )
        )
        new_misses = entry_anchors.where("NOT was_guessed").selectExpr(
            "user_id", "fix_no", "block_no AS first"
        )
        if new_misses.isEmpty():
            break
        missed_anchors = (
            new_misses if missed_anchors is None else missed_anchors.union(new_misses)
        )

    anchor_fixes = fixes.join(
        broadcast_if_small(entry_anchors.drop("was_guessed")), ["user_id", "fix_no"]
    )
    anchored_blocks = blocks.unionByName(anchor_fixes.withColumn("opens", F.lit(True)))
    return anchored_blocks.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK, "fix_no")


def _chained_entries(
    blocks: DataFrame, guesses: DataFrame, reach_km: float
) -> DataFrame:
    """Return the ``fix_no`` of each block's entry anchor.

    A block's result is correct provided that all earlier entry anchors of its track were among the ``guesses``.
    """
    columns = [*_BLOCK, "fix_no", "opens", *AXES]
    rows = blocks.select(*columns, F.lit(False).alias("is_guess")).union(
        guesses.select(*columns, F.lit(True))
    )
    anchor_mappings = (
        spread(rows, *_BLOCK)
        .groupBy(_BLOCK)
        .applyInArrow(lambda block: _compute_exit_anchors(block, reach_km), _MAPS)
    )
    return (
        anchor_mappings.repartition("user_id")
        .sortWithinPartitions(_BLOCK)
        .mapInArrow(_propagate_anchors, _ENTRIES)
    )


def _compute_exit_anchors(rows: pa.Table, reach_km: float) -> pa.Table:
    """Map each candidate entry anchor of a block to its exit anchor.

    Entry 0 is a sentinel for no entry anchor, in which case a new run starts at the block's first fix.
    """
    rows = rows.sort_by("fix_no")
    guesses = rows.filter(rows["is_guess"])
    block = rows.filter(~rows["is_guess"].to_numpy())
    runs = AnchoredRuns(_positions(block), block["opens"].to_numpy(), reach_km)
    entries = np.append(0, guesses["fix_no"].to_numpy())
    run_ends = np.append(
        0, runs.ends(_positions(guesses), np.zeros(len(guesses), np.int64))
    )
    exits = entries.copy()
    exits[run_ends < len(block)] = block["fix_no"].to_numpy()[
        runs.last_anchors(run_ends[run_ends < len(block)])
    ]
    return (
        block.select(_BLOCK)[:1]
        .append_column("entries", [[entries]])
        .append_column("exits", [[exits]])
    )


def _propagate_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve entry anchors in block order, using each block's exit anchor as the next block's entry.

    If an entry anchor was not a candidate, continue with the most likely exit, to be tried in the next iteration.
    That is the entry itself if the block is a single run, as in a long stay, and otherwise the exit for entry 0.
    """
    anchor = 0
    for batch in batches:
        anchors, was_guessed = [], []
        for row_idx, block_no in enumerate(batch["block_no"].to_pylist()):
            entries, exits = (
                batch[name][row_idx].values.to_numpy() for name in ("entries", "exits")
            )
            anchors.append(anchor := anchor if block_no else 0)
            was_guessed.append(anchor in entries)
            if was_guessed[-1] or exits[0] > entries.max() + 1:
                anchor = int(exits[np.argmax(entries == anchor)])
        yield batch.select(_BLOCK).append_column("fix_no", anchors).append_column(
            "was_guessed", was_guessed
        )


def _find_stay_fragments(
    reach_km: float, min_stay_s: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run's anchor and its last fix in the batch, if the run has lasted ``min_stay_s`` by that fix."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        fixes = pa.Table.from_batches([*carryover, batch]).combine_chunks()
        seconds = fixes["second"].to_numpy()
        forces_new_run = np.append(True, fixes["opens"].to_numpy()[1:])
        elapsed_s = np.cumsum(np.where(forces_new_run, 0, np.diff(seconds, prepend=0)))
        min_stay_idx = np.searchsorted(elapsed_s, elapsed_s + min_stay_s)
        anchors, run_ends = np.hstack(
            list(
                AnchoredRuns(_positions(fixes), forces_new_run, reach_km).runs(
                    min_stay_idx
                )
            )
        )
        carryover = fixes.take([anchors.max()]).to_batches()
        first_fixes, last_fixes = (
            fixes.take(indexes[run_ends > min_stay_idx[anchors]])
            for indexes in (anchors, run_ends - 1)
        )
        fragments = first_fixes.select(
            ["user_id", "fix_no", "second", "lat", "lon"]
        ).append_column("last_no", last_fixes["fix_no"])
        yield from fragments.append_column("last_s", last_fixes["second"]).to_batches()


def _positions(fixes: pa.Table) -> np.ndarray:
    return np.stack([fixes[axis].to_numpy() for axis in AXES])
