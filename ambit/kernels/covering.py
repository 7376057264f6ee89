"""Greedy covering (Charikar, Khuller, Mount and Narasimhan, 2001) of a coreset within a single task."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ambit.kernels.arrays import MAX_DISTANCE, ROUNDING_SAFETY_FACTOR, distances_from
from ambit.kernels.boxes import WeightedKDTree, nearest_distances


class RadiusGuess(NamedTuple):
    """A candidate radius. ``alpha`` increases the ``ball`` and ``cover`` radii to allow for coreset error."""

    radius: float
    alpha: float = 0.0
    number: int = 1

    @property
    def ball(self) -> float:
        """The selection radius: candidate centers are scored by the uncovered weight within it."""
        return (1 + 2 * self.alpha) * self.radius

    @property
    def cover(self) -> float:
        """The cover radius: a center covers all points within it."""
        return (3 + 4 * self.alpha) * self.radius


class RadiusSearchStats(NamedTuple):
    """Summary statistics for a radius search."""

    initial_radius: float
    final_radius: float
    guesses: int
    uncovered_weight: int


def iter_doubling_guesses(
    initial_radius: float, fallback_radius: float, alpha: float
) -> Iterator[RadiusGuess]:
    """Yield guesses that double indefinitely from ``initial_radius``, using ``fallback_radius`` after 0."""
    radius = initial_radius
    for attempt in itertools.count(1):
        yield RadiusGuess(radius, alpha, attempt)
        radius = 2 * radius or fallback_radius or sys.float_info.min


def is_provably_infeasible(
    coords: np.ndarray,
    weights: np.ndarray,
    radii: np.ndarray,
    k: int,
    z: int,
    cover_radius: float,
) -> bool:
    """Return whether a cheap check proves that any ``k`` centers leave more than weight ``z`` uncovered.

    Each row represents weight within its radius. The check looks for a set of rows so far apart that
    no center can cover two, and whose total weight excluding the ``k`` heaviest still exceeds ``z``.
    """
    remaining_weights = weights.copy()
    excess_weight = 0
    for n_selected in itertools.count():
        row = remaining_weights.argmax()
        if excess_weight > z or remaining_weights[row] == 0:
            return excess_weight > z
        excess_weight += int(remaining_weights[row]) if n_selected >= k else 0
        distances = np.minimum(distances_from(coords, coords[row]), MAX_DISTANCE)
        remaining_weights[
            distances
            <= (2 * cover_radius + radii + radii[row]) * ROUNDING_SAFETY_FACTOR
        ] = 0


def find_unique_row_indices(coords: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct row, in ascending order."""
    order = np.lexsort(coords.T)
    is_first = np.ones(len(coords), dtype=bool)
    is_first[1:] = (coords[order[1:]] != coords[order[:-1]]).any(axis=1)
    return np.sort(order[is_first])


def half_min_pairwise_distance(coords: np.ndarray) -> float:
    """Return half the minimum pairwise distance, or 0 if there are duplicates or fewer than two rows."""
    if len(coords) < 2 or len(find_unique_row_indices(coords)) < len(coords):
        return 0.0
    return float(WeightedKDTree(coords).nearest(coords, apart=True)[1].min()) / 2


def cover_greedily(
    coords: np.ndarray,
    weights: np.ndarray,
    k: int,
    ball_radius: float,
    cover_radius: float,
) -> tuple[list[int], int]:
    """Greedily select up to ``k`` centers and return their row indices and the uncovered weight."""

    def sum_ball_weights(candidates: np.ndarray, point_mask: np.ndarray) -> np.ndarray:
        tree = WeightedKDTree(coords[point_mask], weights[point_mask, None])
        return tree.ball_sums(coords[candidates], ball_radius)[:, 0]

    uncovered, centers = weights > 0, []
    gains = sum_ball_weights(np.arange(len(coords)), uncovered)
    while True:
        centers.append(int(gains.argmax()))
        distances = distances_from(coords, coords[centers[-1]])
        newly_covered = uncovered & (distances <= cover_radius)
        uncovered &= ~newly_covered
        if len(centers) == k or not uncovered.any():
            return centers, int(weights[uncovered].sum())
        # Balls fully inside the cover radius now have zero gain; balls fully outside are unaffected.
        gains[(distances + ball_radius) * ROUNDING_SAFETY_FACTOR < cover_radius] = 0
        on_boundary = (gains > 0) & (
            distances <= (cover_radius + ball_radius) * ROUNDING_SAFETY_FACTOR
        )
        if on_boundary.any():
            gains[on_boundary] -= sum_ball_weights(on_boundary, newly_covered)


def search_coreset(
    coords: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float
) -> tuple[list[int], RadiusSearchStats]:
    """Return the centers and search stats for the first guess that leaves at most weight ``z`` uncovered."""
    prefix_size = k + z + 1
    initial_radius = (
        half_min_pairwise_distance(coords[:prefix_size])
        if len(coords) >= prefix_size
        else 0.0
    )
    fallback_radius = initial_radius or half_min_pairwise_distance(
        coords[find_unique_row_indices(coords)[:prefix_size]]
    )
    for guess in iter_doubling_guesses(initial_radius, fallback_radius, alpha):
        if is_provably_infeasible(
            coords, weights, np.zeros(len(coords)), k, z, guess.cover
        ):
            continue
        centers, uncovered_weight = cover_greedily(
            coords, weights, k, guess.ball, guess.cover
        )
        if uncovered_weight <= z:
            return centers, RadiusSearchStats(
                initial_radius, guess.radius, guess.number, uncovered_weight
            )


def find_best_centers(
    coords: np.ndarray, weights: np.ndarray, k: int, z: int, cover_ratio: float
) -> list[int]:
    """Return the row indices of exactly ``k`` distinct centers (or all, if fewer), allowing outlier weight ``z``.

    Runs greedy covering with a progressively refined ball radius and keeps the best centers, until
    their objective is within 2% of ``cover_ratio`` times a radius that failed. With a ratio of 3, only
    radii smaller than the optimal objective can fail.
    """
    heaviest = np.argsort(-weights, kind="stable")[:k].tolist()
    if weights.sum() - weights[heaviest].sum() <= z:
        return heaviest
    best = _pad_centers(coords, weights, heaviest[:1], k, z)
    lower_bound = 0.0
    while (
        upper_bound := min(best[0], MAX_DISTANCE) / cover_ratio
    ) > 1.02 * lower_bound:
        ball_radius = (
            math.sqrt(lower_bound) * math.sqrt(upper_bound)
            if lower_bound
            else upper_bound / 1.25
        )
        centers, uncovered_weight = cover_greedily(
            coords, weights, k, ball_radius, cover_ratio * ball_radius
        )
        best = min(best, _pad_centers(coords, weights, centers, k, z))
        if uncovered_weight > z:
            lower_bound = ball_radius * ROUNDING_SAFETY_FACTOR
    return best[1]


def _pad_centers(
    coords: np.ndarray, weights: np.ndarray, centers: list[int], k: int, z: int
) -> tuple[float, list[int]]:
    """Add the farthest non-outlier row until there are ``k`` centers; return (objective, centers)."""
    centers = list(centers)
    distances = nearest_distances(coords, coords[centers])
    while True:
        farthest_first = np.argsort(-distances)
        farthest_inlier = int(
            farthest_first[
                np.searchsorted(weights[farthest_first].cumsum(), z, side="right")
            ]
        )
        if len(centers) == k:
            return float(distances[farthest_inlier]), centers
        centers.append(farthest_inlier)
        distances = np.minimum(
            distances, distances_from(coords, coords[farthest_inlier])
        )
