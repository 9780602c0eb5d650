"""Tests that the subspace similarity join finds exactly the same pairs as a brute-force comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import frame, brute_force_component_ids, read_records
from tests.support import assert_rows_equal
from waymark.llm import queries
from waymark.llm.embeddings import find_near_duplicate_vectors
from waymark.llm.subspaces import Subspaces

SCHEMA = queries.SCHEMAS["embeddings"]


def brute_force_near_duplicates(rows, min_cosine):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_component_ids(
        ids.tolist(), lambda a, b: adjacency[a, b]
    )
    return zip(
        ids.tolist(),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        (ids == component_ids).tolist(),
    )


@pytest.mark.parametrize(
    ("dims", "min_cosine", "cell_rows"),
    [(64, 0.93, 2048), (13, 0.93, 8), (3, 0.999, 4)],
)
def test_matches_brute_force_near_threshold_for_chains_and_dense_cluster(
    spark, dims, min_cosine, cell_rows
):
    rng = np.random.default_rng(dims)
    noise = math.sqrt(1 / min_cosine**2 - 1)
    chains = np.cumsum(
        rng.normal(size=(60, 4, dims)) * np.array([1, noise, noise, noise])[:, None],
        axis=1,
    )
    dense_cluster = rng.normal(size=dims) + 0.6 * noise * rng.normal(size=(120, dims))
    vectors = (
        np.vstack([*chains, dense_cluster, dense_cluster[:4], dense_cluster[:4] * 1e30])
        .astype(np.float32)
        .tolist()
    )
    rows = [
        (1000 - i, vector, i // 40 % 2 if i < 240 else 0)
        for i, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA), min_cosine, cell_values=cell_rows * dims
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, min_cosine))


@pytest.mark.parametrize("cell_rows", [150, 5000])
def test_pairs_are_counted_once_with_multi_box_tiles_and_skewed_cluster(
    spark, cell_rows
):
    rng = np.random.default_rng(7)
    centres = np.vstack(
        [rng.normal(size=(700, 24)).repeat(2, axis=0), np.ones((700, 24))]
    )
    vectors = (
        (centres + 0.27 * rng.normal(size=centres.shape)).astype(np.float32).tolist()
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(
        frame(spark, rows, SCHEMA), cell_values=cell_rows * 24
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows, 0.93))


def test_small_group_is_not_replicated_and_replication_per_cell_decreases_with_depth():
    vectors = pa.array(np.random.default_rng(3).normal(size=(500, 64)).tolist())
    assignments_by_depth = {
        depth: Subspaces(0.93, 8).stops(vectors, pa.array([depth] * len(vectors)))
        for depth in (0, 1, 4, 8)
    }
    replication = {
        depth: len(assignments.flatten()) / len(vectors)
        for depth, assignments in assignments_by_depth.items()
    }
    assert (
        replication[0] == 1
        and 8 > replication[1] / 2 > replication[4] / 2**4 > replication[8] / 2**8
    )


@pytest.mark.usefixtures("as_if_huge")
def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        *((vector, 1) for vector in invalid_vectors),
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], 1),
    ]
    matched_rows = [
        (50, [1.0, 0.0], 1),
        (50, [1.0, 0.0], 1),
        (51, [1.0, -0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    df = frame(
        spark,
        [*((vec_id, *row) for vec_id, row in enumerate(unmatched_rows)), *matched_rows],
        SCHEMA,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(unmatched_rows))]
    expected += [(vec_id, 3, 50, vec_id == 50) for vec_id, *_ in matched_rows]
    assert_rows_equal(
        find_near_duplicate_vectors(
            df.withColumns({"node": F.lit(0), "n_links": F.lit(9)})
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = [tuple(row.values()) for row in read_records(sample_folder, "embeddings")]
    assert_rows_equal(
        queries.embedding_classes(spark, sample_folder),
        brute_force_near_duplicates(rows, 0.93),
    )
