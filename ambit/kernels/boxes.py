"""Bounding box trees and k-d trees that avoid all-pairs distance comparisons within a task."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np

from ambit.kernels.arrays import distances_from, euclidean_norm

_LEAF_SIZE = 32
# Up to these sizes, a brute-force search is faster than a tree traversal.
_MAX_UNSPLIT_POINTS = 128
_MAX_BRUTE_FORCE_POINTS = 512
# Batch sizes small enough for the working arrays to stay in the CPU cache.
_PAIR_BATCH_SIZE = 4096
_QUERY_BATCH_SIZE = 16_384


def build_kd_splits(
    coords: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build ``depth`` levels of a k-d tree, splitting each node at the median of its widest axis.

    Returns a matrix with one row of slots per leaf, and the axis and threshold of every split.
    Nodes are numbered from 1, with children ``2n`` and ``2n + 1``. Leaves are padded to equal
    size: slot ``s`` holds row ``s % len(coords)``.
    """
    n_leaves = 2**depth
    slots = np.arange(math.ceil(len(coords) / n_leaves) * n_leaves).reshape(1, -1)
    axes = np.zeros(n_leaves, dtype=np.intp)
    thresholds = np.zeros(n_leaves)
    for level in range(depth):
        nodes = slice(2**level, 2 ** (level + 1))
        node_offsets = np.arange(2**level)
        node_coords = coords.T.take(slots % len(coords), axis=1)
        axes[nodes] = np.ptp(node_coords, axis=2).argmax(axis=0)
        values = node_coords[axes[nodes], node_offsets]
        middle = slots.shape[1] // 2
        order = values.argpartition(middle, axis=1)
        thresholds[nodes] = values[node_offsets, order[:, middle]]
        slots = np.take_along_axis(slots, order, axis=1).reshape(-1, middle)
    return slots, axes, thresholds


def assign_leaves(
    coords: np.ndarray, axes: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each row, using the splits from :func:`build_kd_splits`."""
    rows = np.arange(len(coords))
    nodes = np.ones(len(coords), dtype=np.intp)
    for _ in range(len(thresholds).bit_length() - 1):
        nodes = 2 * nodes + (coords[rows, axes[nodes]] >= thresholds[nodes])
    return nodes - len(thresholds)


def box_distance_bounds(
    low: np.ndarray, high: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distances between points and boxes. Inputs have one row per axis.

    Rounding is monotonic, so both bounds hold exactly for the rounded distances to points inside a box.
    """
    below, above = low - points, points - high
    return euclidean_norm(np.maximum(np.maximum(below, above), 0.0)), euclidean_norm(
        np.minimum(below, above)
    )


class BoundingBoxTree:
    """A binary tree that stores a bounding box and weight totals for every leaf and internal node."""

    def __init__(self, low: np.ndarray, high: np.ndarray, totals: np.ndarray):
        self._n_leaves = len(low)
        self._low = np.ascontiguousarray(_aggregate_bottom_up(low, np.minimum).T)
        self._high = np.ascontiguousarray(_aggregate_bottom_up(high, np.maximum).T)
        self._totals = _aggregate_bottom_up(totals, np.add)

    def coarsened(self, n_leaves: int) -> BoundingBoxTree:
        """Return a copy of the tree truncated at the level that has ``n_leaves`` nodes."""
        level = slice(n_leaves, 2 * n_leaves)
        return BoundingBoxTree(
            self._low.T[level], self._high.T[level], self._totals[level]
        )

    def cut_by_balls(
        self, queries: np.ndarray, radius: float, sums: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (query rows, leaves) for leaves that are only partially within ``radius`` of a query.

        The weights of fully contained boxes are added to ``sums`` in place.
        """

        def visit(
            rows: np.ndarray,
            nodes: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            is_contained = max_dist <= radius
            scatter_add(sums, rows[is_contained], self._totals[nodes[is_contained]])
            return (min_dist <= radius) & ~is_contained

        return self._walk(queries, visit)

    def ball_bounds(
        self, queries: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the weight within ``radius``, per query and weight column.

        The lower bound sums fully contained leaves; the upper bound sums all intersecting leaves.
        """
        contained_sums, partial_sums = np.zeros(
            (2, len(queries), self._totals.shape[1]), dtype=np.int64
        )
        for rows, leaves in self.cut_by_balls(queries, radius, contained_sums):
            scatter_add(partial_sums, rows, self._totals[self._n_leaves + leaves])
        return contained_sums, contained_sums + partial_sums

    def maybe_nearest(
        self, queries: np.ndarray, best_dist: np.ndarray
    ) -> Iterator[tuple]:
        """Yield candidate (query rows, leaves) that could match or improve on each query's ``best_dist``."""
        upper_bound = best_dist.copy()

        def visit(
            rows: np.ndarray,
            nodes: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            np.minimum.at(upper_bound, rows, np.where(max_dist > 0, max_dist, np.inf))
            return min_dist <= upper_bound[rows]

        return self._walk(queries, visit)

    def _walk(self, queries: np.ndarray, visit: Callable) -> Iterator[tuple]:
        """Traverse the tree for all queries at once, pruning the (query, node) pairs that ``visit`` rejects."""
        by_axis = np.ascontiguousarray(queries.T)
        stack = [(np.arange(len(queries)), np.ones(len(queries), dtype=np.intp))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > _PAIR_BATCH_SIZE:
                stack.extend(zip(np.array_split(rows, 2), np.array_split(nodes, 2)))
                continue
            low = self._low.take(nodes, axis=1)
            high = self._high.take(nodes, axis=1)
            selected = np.flatnonzero(
                visit(
                    rows,
                    nodes,
                    *box_distance_bounds(low, high, by_axis.take(rows, axis=1)),
                )
            )
            rows, nodes = rows[selected], nodes[selected]
            if len(selected) and nodes[0] >= self._n_leaves:
                yield rows, nodes - self._n_leaves
            elif len(selected):
                stack.append((rows.repeat(2), (2 * nodes[:, None] + (0, 1)).ravel()))


class WeightedKDTree:
    """A k-d tree with a weight matrix, for exact radius and nearest-neighbor queries.

    Requires at least one point.
    """

    def __init__(self, coords: np.ndarray, weights: np.ndarray | None = None):
        self.size = len(coords)
        weights = (
            np.zeros((self.size, 0), dtype=np.int64) if weights is None else weights
        )
        depth = (
            0
            if self.size <= _MAX_UNSPLIT_POINTS
            else math.ceil(math.log2(self.size / _LEAF_SIZE))
        )
        slots, self._axes, self._cuts = build_kd_splits(coords, depth)
        self._rows = slots % self.size
        self._coords = coords.T.take(self._rows, axis=1)
        self._weights = weights.T.take(self._rows, axis=1) * (slots < self.size)
        self._boxes = BoundingBoxTree(
            self._coords.min(2).T, self._coords.max(2).T, self._weights.sum(2).T
        )

    def ball_sums(self, queries: np.ndarray, radius: float) -> np.ndarray:
        """Return the total weight within ``radius`` for each query and weight column."""
        sums = np.zeros((len(queries), len(self._weights)), dtype=np.int64)
        for rows, leaves in self._boxes.cut_by_balls(queries, radius, sums):
            in_radius = self._distances(queries[rows], leaves) <= radius
            scatter_add(
                sums,
                rows,
                np.einsum("wqp,qp->qw", self._weights.take(leaves, axis=1), in_radius),
            )
        return sums

    def nearest(
        self, queries: np.ndarray, apart: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and distance of each query's nearest neighbor. Ties go to the lowest index.

        If ``apart`` is set, rows at distance 0 are excluded. An index of ``size`` means no neighbor was found.
        """
        best_idx = np.full(len(queries), self.size)
        best_dist = np.full(len(queries), np.inf)

        def scan_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
            distances = self._distances(queries[rows], leaves)
            candidates = self._rows[leaves]
            if apart:
                is_coincident = distances == 0
                distances[is_coincident], candidates[is_coincident] = np.inf, self.size
            min_dist = distances.min(axis=1)
            min_idx = np.where(
                distances == min_dist[:, None], candidates, self.size
            ).min(axis=1)
            best_idx[rows[min_dist < best_dist[rows]]] = self.size
            np.minimum.at(best_dist, rows, min_dist)
            is_best = min_dist == best_dist[rows]
            np.minimum.at(best_idx, rows[is_best], min_idx[is_best])

        query_leaves = assign_leaves(queries, self._axes, self._cuts)
        for rows in np.array_split(
            np.arange(len(queries)), len(queries) // _PAIR_BATCH_SIZE + 1
        ):
            scan_leaves(rows, query_leaves[rows])
        for rows, leaves in self._boxes.maybe_nearest(queries, best_dist):
            is_other_leaf = leaves != query_leaves[rows]
            scan_leaves(rows[is_other_leaf], leaves[is_other_leaf])
        return best_idx, best_dist

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        differences = self._coords.take(leaves, axis=1)
        differences -= queries.T[:, :, None]
        return euclidean_norm(differences)


def nearest_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return each query's distance to its nearest neighbor in ``points``, which must be non-empty."""
    if len(points) > _MAX_BRUTE_FORCE_POINTS:
        return WeightedKDTree(points).nearest(queries)[1]
    batches = map(
        np.asfortranarray,
        np.array_split(queries, len(queries) // _QUERY_BATCH_SIZE + 1),
    )
    return np.concatenate(
        [
            functools.reduce(np.minimum, (distances_from(batch, p) for p in points))
            for batch in batches
        ]
    )


def scatter_add(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``sums[rows] += values`` in place, accumulating over duplicate row indices."""
    for column, addends in zip(sums.T, values.T):
        np.add.at(column, rows, addends)


def _aggregate_bottom_up(leaves: np.ndarray, combine: np.ufunc) -> np.ndarray:
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][0::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])
