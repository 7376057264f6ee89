"""Tests that task-level kernels match brute-force results on arbitrary small inputs."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambit.kernels.arrays import (
    iter_chunks,
    group_values_by_row,
    to_list_array,
    to_matrix,
)
from ambit.kernels.boxes import WeightedKDTree
from ambit.kernels.covering import search_coreset, find_best_centers
from ambit.kernels.traversal import FarthestFirstTraversal
from tests import brute_force
from tests.support import make_clustered_points

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def lattice_points(max_points):
    """Return a strategy for points with few distinct coordinates, so ties and duplicates are common."""
    point = st.tuples(st.integers(-6, 6), st.sampled_from([0, 1, 3, 40]))
    return st.lists(point, min_size=1, max_size=max_points).map(
        lambda rows: np.array(rows) / 10
    )


@hypothesis_settings
@given(lattice_points(40), st.integers(1, 50))
def test_traversal(points, size):
    assert list(
        itertools.islice(FarthestFirstTraversal(points), size)
    ) == brute_force.farthest_first(points, size)


@hypothesis_settings
@given(
    lattice_points(30),
    st.integers(1, 4),
    st.integers(0, 8),
    st.sampled_from([0, 0.5, 2]),
)
def test_coreset_search(points, k, z, alpha):
    weights = np.arange(len(points)) % 3 + 1
    expected = brute_force.radius_search(
        points, weights, k, z, alpha, start=0.0 if len(points) <= k + z else None
    )

    rows, metrics = search_coreset(points, weights, k, z, alpha)

    assert {"rows": rows, **metrics._asdict()} == vars(expected)


@hypothesis_settings
@given(lattice_points(10), st.integers(1, 3), st.integers(0, 3))
def test_best_centers_are_within_three_times_optimal(points, k, z):
    points = np.unique(points, axis=0)

    rows = find_best_centers(
        points, np.ones(len(points), dtype=np.int64), k, z, cover_ratio=3
    )

    assert len(rows) == len(set(rows)) == min(k, len(points))
    if len(points) > max(k, z):
        assert brute_force.objective(
            points, points[rows], z
        ) <= 3.061 * brute_force.best_objective(points, k, z)


@pytest.mark.parametrize("dimension", [1, 2, 3, 16])
@pytest.mark.parametrize("n", [2, 129, 1500])
def test_kd_tree_queries_are_exact(n, dimension):
    points = make_clustered_points(1, n, dimension)
    queries = np.concatenate(
        [
            make_clustered_points(1, 300, dimension),
            make_clustered_points(2, 300, dimension),
        ]
    )
    weights = np.random.default_rng(0).integers(0, 2**45, (n, 2))
    tree = WeightedKDTree(points, weights)
    distances = brute_force.pairwise_distances(queries, points)

    for radius in (0, 5, 25, 2000):
        assert (
            tree.ball_sums(queries, radius) == (distances <= radius) @ weights
        ).all()
    for exclude_coincident in (False, True):
        masked_distances = np.where(
            exclude_coincident & (distances == 0), np.inf, distances
        )
        rows, min_distances = tree.nearest(queries, exclude_coincident)
        assert (rows == masked_distances.argmin(axis=1)).all() and (
            min_distances == masked_distances.min(axis=1)
        ).all()


def test_nearest_handles_overflow_and_all_coincident_points():
    assert WeightedKDTree(np.array([[1e200], [-1e200]])).nearest(np.zeros((1, 1))) == (
        [0],
        [np.inf],
    )
    assert WeightedKDTree(np.zeros((3, 1))).nearest(np.zeros((1, 1)), apart=True)[
        0
    ] == [3]


def test_arrow_round_trip_of_a_slice():
    matrix = np.arange(12.0).reshape(4, 3)
    assert (
        to_matrix(pa.chunked_array([to_list_array(matrix)]).slice(1, 2)) == matrix[1:3]
    ).all()


def test_iter_chunks_preserves_rows_and_order():
    batches = pa.table({"n": range(10)}).to_batches(3)
    assert [chunk["n"].to_pylist() for chunk in iter_chunks(batches, 4)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_group_values_by_row():
    pairs = [(np.array([2, 0]), np.array([7, 8])), (np.array([2]), np.array([9]))]
    assert list(map(sorted, group_values_by_row(pairs, 4).to_pylist())) == [
        [8],
        [],
        [7, 9],
        [],
    ]
