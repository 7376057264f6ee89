"""Tests for distance joins, below and above their size thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.clustering.evaluation import assign_nearest_center
from ambit.operators.spatial.balls import (
    isolated_points,
    with_approx_ball_weight,
    with_ball_weights,
)
from ambit.operators.spatial.nearest import nearest_neighbor_spacing
from ambit.operators.spatial.nets import radius_cover
from ambit.operators.spatial.points import (
    infer_dimension,
    filter_valid_points,
    with_bucket,
)
from ambit.operators.spatial.probing import approx_nearest, lists_per_level
from ambit.operators.spatial.regions import connected_regions
from tests import brute_force
from tests.support import (
    TINY_LIMITS,
    center_table,
    point_table,
    collect_sorted,
    session_settings,
    table,
    make_clustered_points,
)


def collect_column(df, column):
    return np.array([value for _, value in collect_sorted(df, "point_id", column)])


def test_filter_valid_points_keeps_only_finite_vectors_of_expected_dimension(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [None, 2.0],
        [np.nan, 2.0],
        [1.0, np.inf],
        [-np.inf, 2.0],
        [1.0] * 3,
    ]
    points_df = table(spark, enumerate(vectors), "point_id bigint, vec array<double>")

    assert collect_sorted(filter_valid_points(points_df), "point_id") == [(0,)]
    assert collect_sorted(filter_valid_points(points_df, 3), "point_id") == [(8,)]
    assert infer_dimension(points_df.where("point_id IN (2, 3, 8)")) == 1


def test_negative_ids_map_to_non_negative_buckets(spark):
    points_df = point_table(spark, [0, 0, 0], ids=[-5, -4, 6])
    assert collect_sorted(with_bucket(points_df, 4), "point_id", "bucket") == [
        (-5, 3),
        (-4, 0),
        (6, 2),
    ]
    with pytest.raises(ValueError):
        with_bucket(points_df, 0)


@pytest.mark.parametrize(
    ("n_centers", "dimension"), [(5, 1), (20, 2), (300, 2), (90, 16)]
)
def test_nearest_center_matches_brute_force(spark, any_plan, n_centers, dimension):
    points = make_clustered_points(1, 400, dimension)
    centers = make_clustered_points(1, n_centers, dimension)[::-1] + 1
    nearest_indices, distances = brute_force.nearest(points, centers)

    assigned_df = assign_nearest_center(
        point_table(spark, points), center_table(spark, centers)
    )

    assert collect_sorted(assigned_df, "point_id", "center_rank", "distance") == list(
        zip(range(400), nearest_indices, distances)
    )


def test_nearest_center_with_collinear_centers(spark, any_plan):
    points = make_clustered_points(3, 100)
    centers = np.array([[0.0, y] for y in range(200)] + [[1e6, 0.0]])
    assigned_df = assign_nearest_center(
        point_table(spark, points), center_table(spark, centers)
    )
    assert (
        collect_column(assigned_df, "center_rank")
        == brute_force.nearest(points, centers)[0]
    ).all()


def test_nearest_center_returns_no_rows_without_centers(spark):
    assert (
        assign_nearest_center(
            point_table(spark, make_clustered_points(1, 10)), center_table(spark, [])
        ).collect()
        == []
    )


def test_nearest_center_rejects_dimension_mismatch(spark, any_plan):
    with pytest.raises(ValueError, match="dimension"):
        assign_nearest_center(
            point_table(spark, make_clustered_points(1, 10)),
            center_table(spark, make_clustered_points(1, 10, 3)),
        )


def test_nearest_neighbor_spacing_matches_brute_force(spark, any_plan):
    points = make_clustered_points(2, 200)
    distances = brute_force.pairwise_distances(points, points)
    nonzero_distances = np.where(distances == 0, np.inf, distances)

    expected = zip(
        range(200),
        (distances == 0).sum(axis=1) - 1,
        nonzero_distances.argmin(axis=1),
        nonzero_distances.min(axis=1) / 2,
    )
    assert collect_sorted(nearest_neighbor_spacing(point_table(spark, points))) == list(
        expected
    )


def test_nearest_neighbor_spacing_is_null_for_single_location(spark):
    assert collect_sorted(
        nearest_neighbor_spacing(point_table(spark, [0.0, -0.0]))
    ) == [(0, 1, None, None), (1, 1, None, None)]


@pytest.mark.parametrize(("radius", "dimension"), [(0, 2), (5, 2), (70, 2), (13, 3)])
def test_ball_weights_include_boundary_points(spark, any_plan, radius, dimension):
    points = make_clustered_points(4, 300, dimension)
    weights = np.arange(300) % 7
    points_df = point_table(spark, points, weights)

    result_df = with_ball_weights(
        points_df, points_df, radius, {"total": F.col("weight"), "n": F.lit(1)}
    )

    within_radius = brute_force.pairwise_distances(points, points) <= radius
    assert collect_sorted(result_df, "point_id", "total", "n") == list(
        zip(range(300), within_radius @ weights, within_radius.sum(axis=1))
    )


def test_approx_ball_weight_is_within_tolerance_bounds(spark, any_plan):
    points = make_clustered_points(5, 300)
    distances = brute_force.pairwise_distances(points, points)

    actual = collect_column(
        with_approx_ball_weight(point_table(spark, points), radius=10, tolerance=0.3),
        "ball_weight",
    )

    assert ((distances <= 7).sum(axis=1) <= actual).all() and (
        actual <= (distances <= 13).sum(axis=1)
    ).all()


@pytest.mark.parametrize("dimension", [1, 3])
def test_isolated_points_match_brute_force(spark, any_plan, dimension):
    points = make_clustered_points(6, 200, dimension)
    n_neighbors = (brute_force.pairwise_distances(points, points) <= 5).sum(axis=1) - 1

    isolated_df = isolated_points(
        point_table(spark, points), radius=5, least_neighbors=4
    )

    assert collect_sorted(isolated_df, "point_id", "n_neighbors") == [
        (point_id, count) for point_id, count in enumerate(n_neighbors) if count < 4
    ]


def assert_regions(spark, points, radius):
    adjacency = brute_force.pairwise_distances(points, points) <= radius
    region_ids = np.arange(len(points))
    for _ in points:
        region_ids = np.where(adjacency, region_ids, len(points)).min(axis=1)
    sizes = np.bincount(region_ids)[region_ids]

    regions_df = connected_regions(
        point_table(spark, points, [2] * len(points)), radius
    )

    assert collect_sorted(regions_df) == list(
        zip(range(len(points)), region_ids, sizes, 2 * sizes)
    )


@pytest.mark.parametrize("dimension", [2, 3])
def test_connected_regions_match_brute_force(spark, any_plan, dimension):
    assert_regions(spark, make_clustered_points(7, 150, dimension), radius=5)


def test_connected_regions_link_cells_through_interior_points(spark):
    # Two cells touch at a corner. The outermost points of each are too far from those of the other.
    cell_points = np.array([[0.01, 0.01], [0.69, 0.01], [0.01, 0.69], [0.5, 0.5]])
    assert_regions(
        spark,
        np.concatenate([cell_points, [[1.15, 1.15], [1.4, 1.1], [1.1, 1.4]]]),
        radius=1,
    )


def test_radius_cover_across_tile_boundaries_is_independent_of_size_limits(spark):
    points = np.random.default_rng(8).uniform(-6, 6, (1500, 2))

    actual = collect_sorted(
        radius_cover(point_table(spark, points), radius=1),
        "point_id",
        "center_id",
        "distance",
    )
    with session_settings(spark, TINY_LIMITS):
        assert (
            collect_sorted(
                radius_cover(point_table(spark, points), radius=1),
                "point_id",
                "center_id",
                "distance",
            )
            == actual
        )

    center_ids = np.array(
        [point_id for point_id, center_id, _ in actual if point_id == center_id]
    )
    nearest_indices, distances = brute_force.nearest(points, points[center_ids])
    assert actual == list(zip(range(1500), center_ids[nearest_indices], distances))
    assert distances.max() <= 1 < 2 * brute_force.half_min_distance(points[center_ids])


def test_grid_operators_reject_more_than_three_dimensions(spark):
    with pytest.raises(ValueError, match="at most 3 dimensions"):
        connected_regions(point_table(spark, make_clustered_points(1, 10, 4)), radius=1)


def test_approx_nearest_maintains_recall_on_unclustered_data(spark, any_plan):
    points, targets = np.random.default_rng(9).normal(1e9, 1, (2, 400, 16))

    nearest_df = approx_nearest(
        point_table(spark, points), center_table(spark, targets), "center_rank"
    )

    assert (
        collect_column(nearest_df, "center_rank")
        == brute_force.nearest(points, targets)[0]
    ).mean() >= 0.975


def test_approx_nearest_adds_index_levels_to_limit_list_size(spark):
    points, targets = np.random.default_rng(11).normal(0, 1, (2, 2000, 6))
    input_dfs = point_table(spark, points), center_table(spark, targets)

    nearest_df = approx_nearest(*input_dfs, "center_rank", list_rows=20, branches=12)

    assert (
        lists_per_level(2000, 20, 12) == [10, 100]
        and lists_per_level(2**40, 2**10, 2**10)[-1] == 2**30
    )
    assert (
        collect_column(nearest_df, "center_rank")
        == brute_force.nearest(points, targets)[0]
    ).mean() >= 0.97


def test_approx_nearest_returns_one_row_per_point_with_duplicate_locations(spark):
    points = make_clustered_points(10, 300, 16)
    targets = make_clustered_points(10, 900, 16)
    nearest_df = approx_nearest(
        point_table(spark, points), center_table(spark, targets), "center_rank"
    )
    assert collect_sorted(nearest_df, "point_id") == [
        (point_id,) for point_id in range(300)
    ]
