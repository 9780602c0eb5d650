"""Task-side logic of the subspace join: assign vectors to per-block grid cells and link similar pairs within a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waymark.llm.links import build_spanning_forest

CELL_ASSIGNMENTS_TYPE = "array<struct<block: int, cell: long, is_home: boolean>>"
LINKS_SCHEMA = "node long, partners long, root long"

# A single-cell grid is identical in every block, so one cell assignment covers all blocks.
_ALL_BLOCKS = -1
# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE so all tasks compute the same block distances.
_QUANTIZATION_SCALE = 2**14
_SEED = 29
_MAX_BOX_ROWS = 128
_VALUES_PER_CHUNK = 2**18


class _SubspaceBlock(NamedTuple):
    """A slice of coordinates and its share (``budget``) of the squared distance threshold."""

    axes: slice
    budget: float


@dataclass(frozen=True)
class Subspaces:
    """Splits rotated vectors into blocks of ``block_dims`` coordinates.

    Any two vectors with a cosine similarity of at least ``min_cosine`` are within the threshold of at least one block.
    """

    min_cosine: float
    block_dims: int

    def stops(self, embeddings: pa.ListArray, depths: pa.Array) -> pa.ListArray:
        """Return each vector's cell assignments, given a grid of ``2 ** depth`` cells per block."""
        grid_params = np.column_stack(
            [embeddings.value_lengths().to_numpy(), depths.to_numpy()]
        )
        batches = []
        for dims, depth in np.unique(grid_params, axis=0).tolist():
            for rows in _pieces(
                np.flatnonzero((grid_params == (dims, depth)).all(axis=1)),
                dims * 2 ** (depth // 2),
            ):
                points = _rotate_vectors(_to_scaled_vectors(embeddings.take(rows)))
                stddev = _QUANTIZATION_SCALE / math.sqrt(points.shape[1])
                blocks = self._blocks(points.shape[1])
                for block_idx, (axes, max_sq_dist) in (
                    enumerate(blocks) if depth else [(_ALL_BLOCKS, blocks[0])]
                ):
                    point_idx, cell, is_home = _find_neighbor_cells(
                        points[:, axes], max_sq_dist, depth, stddev
                    )
                    block = np.full(len(point_idx), block_idx, np.int32)
                    batches.append(
                        pa.table(
                            {
                                "row": rows[point_idx],
                                "block": block,
                                "cell": cell,
                                "is_home": is_home,
                            }
                        )
                    )
        assignments = pa.concat_tables(batches).sort_by("row")
        offsets = np.searchsorted(
            assignments["row"].to_numpy(), np.arange(len(embeddings) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, assignments.drop("row").to_struct_array().combine_chunks()
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node`` in a tile with its matching row count (``partners``) and component ``root``."""
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        partner_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, is_link in self._verified(tile):
            partner_counts[left] += is_link @ copy_counts[right]
            partner_counts[right] += copy_counts[left] @ is_link
            left_idx, right_idx = np.nonzero(
                is_link & (roots[left, None] != roots[right])
            )
            if len(left_idx):
                merged_roots, new_roots = build_spanning_forest(
                    roots[left[left_idx]], roots[right[right_idx]]
                )
                roots[merged_roots] = new_roots
                roots = roots[roots]
        return pa.table(
            {"node": nodes, "partners": partner_counts, "root": nodes[roots]}
        ).filter(partner_counts > 0)

    def _blocks(self, dims: int) -> list[_SubspaceBlock]:
        """Build the blocks. Thresholds allow for quantization error, which is below ``sqrt(dims)`` units per vector."""
        blocks = []
        for start in range(0, dims, self.block_dims):
            width = min(self.block_dims, dims - start)
            radius = _QUANTIZATION_SCALE * math.sqrt(
                (2 - 2 * self.min_cosine) * width / dims
            ) + 2 * math.sqrt(dims)
            blocks.append(_SubspaceBlock(slice(start, start + width), radius**2))
        return blocks

    def _verified(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield left and right row indices with a mask of the pairs that meet the cosine threshold.

        To avoid duplicates, a pair is only emitted by the first block in which it is a candidate.
        """
        vectors = _to_scaled_vectors(tile["embedding"].combine_chunks())
        points = _rotate_vectors(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        blocks = self._blocks(points.shape[1])
        tile_block = tile["block"][0].as_py()
        for block_idx in (
            range(len(blocks)) if tile_block == _ALL_BLOCKS else [tile_block]
        ):
            for left, right, pair_mask in _find_candidate_pairs(
                tile, points[:, blocks[block_idx].axes].copy(), blocks[block_idx].budget
            ):
                left, right, pair_mask = _drop_unpaired_rows(left, right, pair_mask)
                pair_mask &= (
                    vectors[left]
                    @ vectors[right].T
                    / np.outer(norms[left], norms[right])
                    >= self.min_cosine
                )
                for axes, max_sq_dist in blocks[:block_idx]:
                    left, right, pair_mask = _drop_unpaired_rows(left, right, pair_mask)
                    pair_mask &= ~_within_squared_distance(
                        points[left, axes], points[right, axes], max_sq_dist
                    )
                yield left, right, pair_mask


def _find_candidate_pairs(
    tile: pa.Table, points: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the range join for one block.

    Each pair includes at least one row in its home cell and, if the tile has two bands, one row from each band.
    """
    is_home = tile["is_home"].to_numpy()
    is_low_band = tile["band"].to_numpy() == tile["low_band"][0].as_py()
    has_one_band = tile["low_band"][0] == tile["high_band"][0]
    cross_band_masks = [
        (is_home & is_low_band, ~is_low_band),
        (is_home & ~is_low_band, ~is_home & is_low_band),
    ]
    for home_mask, probe_mask in (
        [(is_home, ~is_home)] if has_one_band else cross_band_masks
    ):
        for left, right in _partition_into_boxes(
            points,
            np.flatnonzero(home_mask),
            np.flatnonzero(probe_mask),
            max_sq_dist,
            has_one_band,
        ):
            is_close = _within_squared_distance(
                points[left], points[right], max_sq_dist
            )
            yield left, right, np.triu(is_close, 1) if left is right else is_close


def _partition_into_boxes(
    points: np.ndarray,
    home_rows: np.ndarray,
    probe_rows: np.ndarray,
    max_sq_dist: float,
    self_join: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect the home rows into small bounding boxes and pair each box with the rows in range of it."""
    if not len(home_rows) or not (len(probe_rows) or self_join):
        return
    home_points = points[home_rows]
    probe_points = points[probe_rows]
    box_min = home_points.min(axis=0)
    box_max = home_points.max(axis=0)
    probe_rows = probe_rows[
        _squared_norms(probe_points - probe_points.clip(box_min, box_max))
        <= max_sq_dist
    ]
    if len(home_rows) > _MAX_BOX_ROWS:
        lower_half, upper_half = np.array_split(
            home_rows[home_points[:, (box_max - box_min).argmax()].argsort()], 2
        )
        upper_probe_rows = (
            np.append(probe_rows, lower_half) if self_join else probe_rows
        )
        yield from _partition_into_boxes(
            points, lower_half, probe_rows, max_sq_dist, self_join
        )
        yield from _partition_into_boxes(
            points, upper_half, upper_probe_rows, max_sq_dist, self_join
        )
        return
    yield from ((home_rows, chunk) for chunk in _pieces(probe_rows, len(home_rows)))
    if self_join:
        yield home_rows, home_rows


def _find_neighbor_cells(
    points: np.ndarray, max_sq_dist: float, depth: int, stddev: float
) -> tuple[np.ndarray, ...]:
    """Return point indices, cell ids and home-cell flags for the cells within ``max_sq_dist`` of each point.

    The grid has ``2 ** depth`` cells. Cells with a lower id than the point's home cell are skipped, because those
    pairs are found from the other point. Bin edges are quantiles of a logistic distribution, which approximates the
    normal distribution that rotated coordinates tend to follow.
    """
    num_points, width = points.shape
    point_idx = np.arange(num_points)
    cell = np.zeros(num_points, np.int64)
    sq_dist = np.zeros(num_points)
    home_cell = np.zeros(num_points, np.int64)
    for axis in range(min(width, depth)):
        num_bins = 2 ** len(range(axis, depth, width))
        bin_edges = (
            stddev
            / 1.7
            * np.log(np.arange(1, num_bins) / np.arange(num_bins - 1, 0, -1))
        )
        home_cell = home_cell * num_bins + np.searchsorted(bin_edges, points[:, axis])
        values = points[point_idx, axis, None]
        bin_sq_dists = (
            sq_dist[:, None]
            + (values - np.clip(values, [-np.inf, *bin_edges], [*bin_edges, np.inf]))
            ** 2
        )
        candidate_idx, bin_idx = np.nonzero(bin_sq_dists <= max_sq_dist)
        point_idx = point_idx[candidate_idx]
        cell = cell[candidate_idx] * num_bins + bin_idx
        sq_dist = bin_sq_dists[candidate_idx, bin_idx]
        keep_mask = cell >= home_cell[point_idx]
        point_idx = point_idx[keep_mask]
        cell = cell[keep_mask]
        sq_dist = sq_dist[keep_mask]
    return point_idx, cell, cell == home_cell[point_idx]


def _to_scaled_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Scale each vector by a power of two to a maximum magnitude just under 1.

    This preserves cosine similarity and prevents overflow when squaring.
    """
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rotate vectors and normalize them to length ``_QUANTIZATION_SCALE``.

    Only integer values are summed, so the result is deterministic across machines.
    """
    quantized = np.rint(vectors * 16 * _QUANTIZATION_SCALE)
    rotation = _build_rotation_matrix(vectors.shape[1])
    return np.rint(
        quantized
        @ rotation
        * (
            _QUANTIZATION_SCALE / np.sqrt(_squared_norms(quantized) * rotation.shape[1])
        )[:, None]
    )


@lru_cache(4)
def _build_rotation_matrix(dims: int) -> np.ndarray:
    """Return Hadamard matrix rows with random signs. The output dimension is ``dims`` rounded up to a power of two."""
    shared_bits = np.bitwise_count(
        np.arange(dims)[:, None] & np.arange(1 << (dims - 1).bit_length())
    )
    return np.random.RandomState(_SEED).choice([-1.0, 1.0], (dims, 1)) * np.where(
        shared_bits % 2, -1, 1
    )


def _within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    return (
        _squared_norms(right) - 2 * left @ right.T
        <= math.floor(max_sq_dist) - _squared_norms(left)[:, None]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _drop_unpaired_rows(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows on either side that are not part of any pair."""
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    return (
        left[left_mask],
        right[right_mask],
        pair_mask[left_mask].compress(right_mask, axis=1),
    )


def _pieces(rows: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    """Split row indices into chunks to limit the size of intermediate matrices."""
    chunk_size = max(_VALUES_PER_CHUNK // values_per_row, 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )
