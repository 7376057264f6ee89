"""k-means with outlier removal (Chawla and Gionis, 2013), the average-case counterpart of k-center."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, validate_clustering_params
from ambit.functions.geometry import aggregate_elementwise
from ambit.kernels.arrays import distance_matrix, to_list_array, to_matrix
from ambit.kernels.means import refine_centroids, init_centroids
from ambit.limits import collect_sample
from ambit.operators.clustering.coresets import farthest_first
from ambit.operators.clustering.evaluation import with_outlier_flag
from ambit.operators.spatial.nearest import with_nearest_broadcast
from ambit.scratch import cached


class KMeansResult(NamedTuple):
    """Centroid matrix (one row per centroid) and the sum of squared distances, excluding outliers."""

    coords: np.ndarray
    cost: float = 0.0

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the row index (``center_rank``) of each point's nearest centroid and the ``distance`` to it."""
        ranks = np.arange(len(self.coords), dtype=np.int32)
        return with_nearest_broadcast(
            points,
            pa.table({"center_rank": ranks, "vec": to_list_array(self.coords)}),
            "center_rank",
        )


def fit_kmeans(
    points: DataFrame,
    k: int,
    z: int = 0,
    tolerance: float = 0.005,
    start_rows: int | None = None,
) -> KMeansResult:
    """Fit at most ``k`` centroids, excluding the ``z`` farthest points as outliers.

    A sample of ``start_rows`` rows (by default 20 per centroid and at least 4,000) is used only for
    initialization. Lloyd's algorithm then runs on the full table, shuffling one row per task and
    centroid. It runs at least once and stops when the relative cost reduction from another iteration
    would be at most ``tolerance``.
    """
    validate_clustering_params(k, z)
    sample_size = max(4000, 20 * k) if start_rows is None else start_rows
    require_at_least(1, start_rows=sample_size)
    with cached(points):
        n_points = points.count()
        if n_points == 0:
            return KMeansResult(np.zeros((0, 1)))
        sample = to_matrix(
            collect_sample(
                points.select("point_id", "vec"), ["point_id"], sample_size, n_points
            )["vec"]
        )
        sample_z = min(z * len(sample) // n_points, len(sample) - 1)
        initial_centroids = refine_centroids(
            sample, init_centroids(sample, k, sample_z), n_steps=10, n_outliers=sample_z
        )
        return _run_lloyd_iterations(points, initial_centroids, z, tolerance)


def fit_trimmed_kmeans(
    points: DataFrame,
    k: int,
    z: int,
    tolerance: float = 0.005,
    start_rows: int | None = None,
) -> KMeansResult:
    """Run :func:`fit_kmeans`, ensuring the cost never exceeds that of the farthest-first centers.

    Sampling can miss a small, distant cluster, whereas farthest-first traversal cannot. If the
    farthest-first centers have a lower cost, the model is refitted with them as the initial centroids.
    """
    with cached(points):
        model = fit_kmeans(points, k, z, tolerance, start_rows)
        if model.cost == 0:
            return model
        baseline_centers = to_matrix(
            farthest_first(points, k).select("vec").toArrow()["vec"]
        )
        baseline_cost, _, _ = _lloyd_step(points, baseline_centers, z)
        return (
            model
            if model.cost <= baseline_cost
            else _run_lloyd_iterations(points, baseline_centers, z, tolerance)
        )


def _run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray, z: int, tolerance: float
) -> KMeansResult:
    _, _, centroids = _lloyd_step(points, centroids, z)
    best = KMeansResult(centroids, math.inf)
    while True:
        cost, cost_reduction, new_centroids = _lloyd_step(points, centroids, z)
        if not cost < best.cost:
            return best
        best = KMeansResult(centroids, cost)
        centroids = new_centroids
        if cost_reduction <= tolerance * cost:
            return best


def _lloyd_step(
    points: DataFrame, centroids: np.ndarray, z: int
) -> tuple[float, float, np.ndarray]:
    """Run one Lloyd iteration and return the current cost, the guaranteed cost reduction and the new centroids."""
    assigned = with_outlier_flag(
        KMeansResult(centroids).assign(points.select("point_id", "vec")), z
    )
    cluster_stats = (
        assigned.where("NOT is_outlier")
        .groupBy("center_rank")
        .agg(
            F.count("*").alias("size"),
            F.expr("sum(distance * distance) AS cost"),
            *(
                aggregate_elementwise(aggregate, "vec", centroids.shape[1]).alias(
                    aggregate
                )
                for aggregate in ("avg", "min", "max")
            ),
            aggregate_elementwise(
                "max_by", "vec", centroids.shape[1], by="distance"
            ).alias("farthest"),
        )
        .toArrow()
        .sort_by("center_rank")
    )
    if cluster_stats.num_rows == 0:
        return 0.0, 0.0, centroids
    ranks = cluster_stats["center_rank"].to_numpy()
    farthest_points = to_matrix(cluster_stats["farthest"])
    # Clip to the value range, since floating-point error can make the mean of identical values differ from them.
    means = np.clip(
        *(to_matrix(cluster_stats[aggregate]) for aggregate in ("avg", "min", "max"))
    )
    sizes = np.zeros(len(centroids))
    new_centroids = centroids.copy()
    sizes[ranks], new_centroids[ranks] = cluster_stats["size"].to_numpy(), means
    cost_reduction = sizes @ ((new_centroids - centroids) ** 2).sum(axis=1)
    farthest_costs = ((farthest_points - means) ** 2).sum(axis=1)
    cost_reduction += _relocate_centroid(
        new_centroids,
        sizes,
        farthest_points[farthest_costs.argmax()],
        farthest_costs.max(),
    )
    return (
        float(cluster_stats["cost"].to_numpy().sum()),
        float(cost_reduction),
        new_centroids,
    )


def _relocate_centroid(
    centroids: np.ndarray,
    sizes: np.ndarray,
    farthest_point: np.ndarray,
    farthest_cost: float,
) -> float:
    """Merge two clusters and move the freed centroid to ``farthest_point`` if that lowers the cost.

    Updates ``centroids`` in place and returns the cost reduction. Standard Lloyd iterations would move
    a centroid toward such a point very slowly.
    """
    merge_costs = (
        distance_matrix(centroids, centroids) ** 2
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes).clip(1)
    )
    np.fill_diagonal(merge_costs, np.inf)
    pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
    cost_reduction = farthest_cost - merge_costs.min()
    if not cost_reduction > 0:
        return 0.0
    centroids[pair] = (
        sizes[pair] @ centroids[pair] / max(sizes[pair].sum(), 1),
        farthest_point,
    )
    return cost_reduction
