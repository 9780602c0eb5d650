"""Segment an ordered array of positions into runs that stay within a radius of their first position, the anchor.

The rule is sequential, because the end of one run determines the next anchor. To vectorise it, short runs are
computed for all positions at once and skipped by pointer doubling, and long runs are advanced for all chains together.
The Python loop therefore iterates once per long run in the longest chain, never once per position.
"""

from collections.abc import Iterator

import numpy as np

_SHORT_RUN_LENGTH = 16
_DISTANCE_BATCH_SIZE = 2**19


class AnchoredRuns:
    """Find runs in ``positions``, which has one row per axis. A new run is forced wherever ``is_start`` is true."""

    def __init__(self, positions: np.ndarray, is_start: np.ndarray, radius: float):
        self._positions = positions
        self._reach = radius
        self._count = len(is_start)
        # A step longer than twice the radius always starts a run, as no anchor can be within the radius of both its
        # endpoints. The trailing sentinel terminates all runs at the end of the array.
        is_jump = (np.diff(positions) ** 2).sum(axis=0) > (2.001 * radius) ** 2
        self._opens = np.append(is_start | np.append(False, is_jump), True)

    def ends(self, anchors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each anchor position, return the first index at or after its start that is outside its run."""
        ends = starts.copy()
        pending = np.arange(len(starts))
        width = 4 * _SHORT_RUN_LENGTH
        while len(pending):
            width = max(min(4 * width, _DISTANCE_BATCH_SIZE // len(pending)), 1)
            breaks_run = self._fails(
                anchors[:, pending, None], ends[pending, None] + np.arange(width)
            )
            is_found = breaks_run.any(axis=1)
            ends[pending] += np.where(is_found, breaks_run.argmax(axis=1), width)
            pending = pending[~is_found]
        return ends

    def last_anchors(self, starts: np.ndarray) -> np.ndarray:
        """For each start index, return the anchor of the final run, assuming a run begins at that index."""
        skip_table = self._skips(np.full(self._count, self._count))
        anchors = skip_table[
            np.maximum(starts, np.flatnonzero(self._opens[:-1]).max(initial=0))
        ]
        pending = np.arange(len(starts))
        while len(pending):
            unique_anchors, inverse = np.unique(anchors[pending], return_inverse=True)
            ends = self.ends(self._positions[:, unique_anchors], unique_anchors + 1)[
                inverse
            ]
            pending = pending[ends < self._count]
            anchors[pending] = skip_table[ends[ends < self._count]]
        return anchors

    def runs(self, target_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield unordered batches of run anchors and ends.

        The result includes at least the final run and every run that contains ``target_indices[anchor]``.
        """
        skip_table = self._skips(target_indices)
        anchors = np.flatnonzero(self._opens[:-1])
        visited = np.zeros(self._count, bool)
        while len(
            anchors := np.unique(skip_table[anchors][~visited[skip_table[anchors]]])
        ):
            visited[anchors] = True
            ends = self.ends(self._positions[:, anchors], anchors + 1)
            yield np.stack([anchors, ends])
            anchors = ends[~self._opens[ends]]

    def _skips(self, target_indices: np.ndarray) -> np.ndarray:
        """Map each index to the first anchor in its chain whose run is long, contains its target index or is last."""
        skip_table = np.arange(self._count)
        pending = np.arange(self._count)
        for length in range(1, _SHORT_RUN_LENGTH + 1):
            breaks_run = self._fails(self._positions[:, pending], pending + length)
            ended = pending[breaks_run]
            pending = pending[~breaks_run]
            skip_table[
                ended[
                    ended + length <= np.minimum(target_indices[ended], self._count - 1)
                ]
            ] += length
        while (skip_table[skip_table] != skip_table).any():
            skip_table = skip_table[skip_table]
        return skip_table

    def _fails(self, anchors: np.ndarray, indices: np.ndarray) -> np.ndarray:
        offsets = self._positions.take(indices, axis=1, mode="clip") - anchors
        return self._opens.take(indices, mode="clip") | (
            (offsets * offsets).sum(axis=0) > self._reach**2
        )
