"""Farthest-first traversal (Gonzalez, 1985) of the points within a single task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from ambit.kernels.arrays import (
    MAX_DISTANCE,
    ROUNDING_SAFETY_FACTOR,
    euclidean_norm,
    to_matrix,
    with_columns,
)


class FarthestFirstTraversal:
    """Yields the row indices of centers: row 0, then repeatedly the row farthest from all previous centers.

    Iteration stops when every row coincides with a center. ``owner`` and ``gap`` hold the rank of each
    row's nearest center so far and the distance to it. Ties go to earlier rows and earlier centers.
    """

    def __init__(self, coords: np.ndarray):
        self._by_axis = np.ascontiguousarray(coords.T)
        self.owner = np.zeros(len(coords), dtype=np.intp)
        self.gap = np.full(len(coords), np.inf)

    def __iter__(self) -> Iterator[int]:
        for rank in range(len(self.gap)):
            center = int(self.gap.argmax())
            if self.gap[center] == 0:
                return
            self._add(center, rank)
            yield center

    def _add(self, center: int, rank: int) -> None:
        # The new center is at least gap[center] from every existing center, so by the triangle
        # inequality, rows within half that distance of their current center cannot be reassigned.
        candidates = np.flatnonzero(
            self.gap
            > min(self.gap[center], MAX_DISTANCE) / (2 * ROUNDING_SAFETY_FACTOR)
        )
        differences = self._by_axis.take(candidates, axis=1)
        differences -= self._by_axis[:, center, None]
        distances = euclidean_norm(differences)
        is_closer = distances < self.gap[candidates]
        self.owner[candidates[is_closer]], self.gap[candidates[is_closer]] = (
            rank,
            distances[is_closer],
        )


def covering_radii(coords: np.ndarray, n_centers: int) -> np.ndarray:
    """Return the covering radius after selecting each of the first ``n_centers`` centers."""
    traversal = FarthestFirstTraversal(coords)
    radii = [traversal.gap.max() for _ in itertools.islice(traversal, n_centers)]
    return np.array(radii)


def summarize(points: pa.Table, sizes: Sequence[int]) -> pa.Table:
    """Build a weighted coreset of ``points`` for each of ``sizes``, which must be ascending.

    Each center keeps its columns and gains ``size`` and ``pick_rank``. Its ``weight`` becomes the
    total weight of the rows assigned to it, and its ``radius`` is expanded to enclose their radii.
    """
    points = points.sort_by("point_id")
    weights = points["weight"].to_numpy()
    radii = points["radius"].to_numpy()
    traversal = FarthestFirstTraversal(to_matrix(points["vec"]))
    center_iter = iter(traversal)
    centers = []
    coresets = []
    for size in sizes:
        centers.extend(itertools.islice(center_iter, size - len(centers)))
        center_weights = np.zeros(len(centers), dtype=np.int64)
        center_radii = np.zeros(len(centers))
        np.add.at(center_weights, traversal.owner, weights)
        np.maximum.at(center_radii, traversal.owner, traversal.gap + radii)
        coresets.append(
            with_columns(
                points.take(centers),
                weight=center_weights,
                radius=center_radii,
                size=np.full(len(centers), size, dtype=np.int64),
                pick_rank=np.arange(len(centers), dtype=np.int32),
            )
        )
    return pa.concat_tables(coresets)
