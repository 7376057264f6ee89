"""Centroid initialization for the mean-based models, using a bounded sample."""

from __future__ import annotations

import math

import numpy as np

from ambit.kernels.arrays import distances_from

_SCORE_BATCH_SIZE = 2**17
_MAX_COST = 1e300


def find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, n: int = 1
) -> np.ndarray:
    """Return the row indices of the ``n`` nearest points to each query, nearest first.

    Points are ranked with a matrix product. This is fast in high dimensions, but rounding may
    misorder nearly equal distances, so exact operators do not use it.
    """
    origin = np.median(points, axis=0)
    points, neighbors = points - origin, []
    with np.errstate(over="ignore", invalid="ignore"):
        half_sq_norms = (points * points).sum(axis=1) / 2
        for batch in np.array_split(
            queries - origin, len(queries) * len(points) // _SCORE_BATCH_SIZE + 1
        ):
            scores = batch @ points.T
            scores = np.fmin(
                np.subtract(half_sq_norms, scores, out=scores), np.inf, out=scores
            )
            neighbors.append(
                scores.argmin(axis=1)[:, None]
                if n == 1
                else scores.argsort(axis=1)[:, :n]
            )
    return np.concatenate(neighbors)


def init_centroids(sample: np.ndarray, k: int, n_outliers: int = 0) -> np.ndarray:
    """Select up to ``k`` initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    At each step, the ``n_outliers`` farthest rows are excluded from both sampling and the total cost.
    """
    sample, rng = np.asfortranarray(sample), np.random.default_rng(0)
    n_inliers = len(sample) - n_outliers
    n_trials = 2 + int(math.log(k))

    def compute_costs(row: int) -> np.ndarray:
        return np.minimum(distances_from(sample, sample[row]) ** 2, _MAX_COST)

    def trim_outliers(costs: np.ndarray) -> np.ndarray:
        return (
            costs * (costs <= np.partition(costs, n_inliers - 1)[n_inliers - 1])
            if n_outliers
            else costs
        )

    seeds = [int(distances_from(sample, np.median(sample, axis=0)).argmin())]
    costs = compute_costs(seeds[0])
    while len(seeds) < k and (sampling_weights := trim_outliers(costs)).any():
        candidates = rng.choice(
            len(sample), n_trials, p=sampling_weights / sampling_weights.sum()
        )
        candidate_costs = {
            row: np.minimum(costs, compute_costs(row)) for row in candidates
        }
        seeds.append(
            min(
                candidate_costs,
                key=lambda row: trim_outliers(candidate_costs[row]).sum(),
            )
        )
        costs = candidate_costs[seeds[-1]]
    return sample[seeds]


def refine_centroids(
    sample: np.ndarray, centroids: np.ndarray, n_steps: int, n_outliers: int = 0
) -> np.ndarray:
    """Run ``n_steps`` iterations of Lloyd's algorithm, ignoring the ``n_outliers`` farthest rows in each."""
    centroids = np.array(centroids, order="C")
    for _ in range(n_steps):
        labels = find_nearest_neighbors(sample, centroids)[:, 0]
        inliers = distances_from(
            sample - centroids[labels], np.zeros(centroids.shape[1])
        ).argsort()[: len(sample) - n_outliers]
        sizes = np.bincount(labels[inliers], minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(labels[inliers], values, len(centroids))
                for values in sample[inliers].T
            ]
        )
        update_mask = (sizes > 0) & np.isfinite(sums).all(axis=1)
        centroids[update_mask] = sums[update_mask] / sizes[update_mask, None]
    return centroids
