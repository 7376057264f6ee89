"""Tests that a Python worker holds a bounded number of points in memory during a traversal."""

from unittest import mock

from ambit.kernels.traversal import summarize
from ambit.models.kmeans import fit_trimmed_kmeans
from ambit.operators.clustering import coresets
from tests import brute_force
from tests.support import (
    point_table,
    collect_sorted,
    session_settings,
    make_clustered_points,
)


def limit_traversal_points(max_points):
    """A block in which a traversal fails, also inside a task, if it is handed more points at once."""

    def summarize_with_limit(points, sizes):
        if points.num_rows > max_points:
            raise MemoryError(f"{points.num_rows} points at once")
        return summarize(points, sizes)

    return mock.patch.object(coresets, "summarize", summarize_with_limit)


def test_farthest_first_uses_bounded_memory_per_partition(spark):
    points = make_clustered_points(1, 5000)

    with session_settings(
        spark, {"spark.ambit.task_rows": "16000"}
    ), limit_traversal_points(1100):
        centers_df = coresets.farthest_first(point_table(spark, points).coalesce(1), 3)

    assert collect_sorted(centers_df, "center_rank", "point_id") == list(
        enumerate(brute_force.farthest_first(points, 3))
    )
    assert sum(weight for (weight,) in collect_sorted(centers_df, "weight")) == 5000


def test_trimmed_kmeans_uses_bounded_memory_per_partition(spark):
    points_df = point_table(spark, [*[0, 2, 100, 104] * 999, 9000]).coalesce(1)

    with session_settings(
        spark, {"spark.ambit.task_rows": "16000"}
    ), limit_traversal_points(1100):
        model = fit_trimmed_kmeans(points_df, k=2, z=1)

    assert sorted(model.coords.ravel()) == [1.0, 102.0] and model.cost == 9990.0
