"""Tests for coresets, radius searches and cluster evaluation, below and above the size limits."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.operators.clustering import (
    comparison,
    coresets,
    cover,
    evaluation,
    grid_summary,
    heavy_balls,
    two_round,
)
from ambit.operators.clustering.silhouette import approx_silhouette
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

SEARCH_METRICS = ("initial_radius", "final_radius", "guesses", "uncovered_weight")


def search_result(centers):
    rows = collect_sorted(centers, "center_rank", "point_id", *SEARCH_METRICS)
    return {"rows": [row[1] for row in rows], **dict(zip(SEARCH_METRICS, rows[0][2:]))}


@pytest.mark.parametrize("dimension", [2, 16])
def test_farthest_first(spark, any_plan, dimension):
    points = make_clustered_points(1, 500, dimension)
    center_ids = brute_force.farthest_first(points, 9)
    radii = [
        brute_force.objective(points, points[center_ids[: n + 1]], 0) for n in range(9)
    ]
    weights = np.bincount(brute_force.nearest(points, points[center_ids])[0])

    centers = coresets.farthest_first(point_table(spark, points), 9)

    assert collect_sorted(
        centers, "center_rank", "point_id", "covering_radius", "weight"
    ) == list(zip(range(9), center_ids, radii, weights))


def test_farthest_first_stops_when_every_location_is_a_center(spark):
    centers = coresets.farthest_first(point_table(spark, [4, 4, 9, 4]), 3)
    assert collect_sorted(centers, "point_id", "covering_radius", "weight") == [
        (0, 5.0, 3),
        (2, 0.0, 1),
    ]


def test_coresets_with_skewed_groups(spark, any_plan):
    points = make_clustered_points(2, 700)
    groups = np.select([np.arange(700) < 3, np.arange(700) % 5 == 0], [0, 1], 2)
    points_df = point_table(spark, points).withColumn(
        "part", F.get(F.lit(groups.tolist()), "point_id")
    )

    coreset_df = coresets.build_nested_coresets(points_df, ["part"], [4, 10])

    actual = collect_sorted(
        coreset_df, "size", "part", "pick_rank", "point_id", "weight", "radius"
    )
    assert [row[3:] for row in actual] == [
        *brute_force.coresets(points, groups, 4),
        *brute_force.coresets(points, groups, 10),
    ]


def test_merged_coreset_preserves_total_weight_and_bounds_error(spark):
    points = make_clustered_points(3, 400)
    merged = collect_sorted(
        coresets.merge_coresets(point_table(spark, points), 6, (6, 2))
    )
    with session_settings(spark, TINY_LIMITS):
        assert (
            collect_sorted(
                coresets.merge_coresets(point_table(spark, points), 6, (6, 2))
            )
            == merged
        )

    _, ids, _, weights, radii = zip(*merged)
    assert len(ids) == 6 and sum(weights) == 400
    assert brute_force.objective(points, points[list(ids)], 0) <= max(radii)


@pytest.mark.parametrize(("radius", "alpha"), [(0, 0), (2, 0), (1, 2), (20, 0)])
def test_greedy_cover(spark, radius, alpha):
    points = make_clustered_points(4, 250)
    weights = np.arange(250) % 4 + 1
    distances = brute_force.pairwise_distances(points, points)

    centers = cover.greedy_cover(point_table(spark, points, weights), 9, radius, alpha)

    actual = collect_sorted(
        centers, "center_rank", "point_id", "ball_weight", "uncovered_weight"
    )
    ball_radius = (1 + 2 * alpha) * radius
    cover_radius = (3 + 4 * alpha) * radius
    assert [row[1:] for row in actual] == brute_force.greedy_cover(
        distances, weights, 9, ball_radius, cover_radius
    )


def test_greedy_cover_exceeding_per_pass_cell_limit(spark):
    points = np.random.default_rng(5).uniform(0, 100, (3000, 2))
    expected = brute_force.greedy_cover(
        brute_force.pairwise_distances(points, points), [1] * 3000, 40, 1, 3
    )

    centers = cover.greedy_cover(point_table(spark, points), 40, radius=1)

    assert [row[1:] for row in collect_sorted(centers.drop("vec"))] == expected


def test_large_search_tiles_once_and_computes_few_exact_ball_weights(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    points = rng.normal(0, 1, (4000, 2)) + 40 * rng.integers(0, 2, (4000, 2))
    tile_spy, rims_spy = (
        mock.Mock(wraps=func)
        for func in (heavy_balls.tile_counted, heavy_balls._with_rims)
    )
    monkeypatch.setattr(heavy_balls, "tile_counted", tile_spy)
    monkeypatch.setattr(heavy_balls, "_with_rims", rims_spy)

    with session_settings(spark, {"spark.ambit.broadcast_rows": "3"}):
        centers = cover.greedy_cover(point_table(spark, points), 6, radius=0.8)

    expected = brute_force.greedy_cover(
        brute_force.pairwise_distances(points, points), [1] * 4000, 6, 0.8, 3 * 0.8
    )
    assert [row[1:] for row in collect_sorted(centers.drop("vec"))] == expected
    exact_ball_counts = [
        call.args[0].where("size(_rim) > 0").count() for call in rims_spy.call_args_list
    ]
    assert (
        tile_spy.call_count == 1 < len(exact_ball_counts)
        and max(exact_ball_counts) < 4000 / 4
    ), exact_ball_counts


def test_extend_centers(spark, any_plan):
    points = make_clustered_points(6, 120)
    existing = make_clustered_points(6, 5)
    uncovered_weights = (brute_force.nearest(points, existing)[1] > 5).astype(int)

    new_centers = cover.extend_centers(
        point_table(spark, points), center_table(spark, existing), 4, radius=5
    )

    expected = brute_force.greedy_cover(
        brute_force.pairwise_distances(points, points), uncovered_weights, 4, 5, 5
    )
    assert [row[1:] for row in collect_sorted(new_centers.drop("vec"))] == expected


def test_weighted_search(spark, any_plan):
    points = make_clustered_points(7, 100)
    weights = np.arange(100) % 3 + 1
    centers = cover.weighted_kcenter_outliers(
        point_table(spark, points, weights), k=3, z=6
    )
    assert search_result(centers) == vars(
        brute_force.radius_search(points, weights, k=3, z=6)
    )


@pytest.mark.parametrize(
    ("points", "weights", "k", "z", "expected"),
    [
        pytest.param(
            [0, 0, 5, 9],
            None,
            1,
            0,
            ([2], 0.0, 5.0, 3, 0),
            id="a radius of zero restarts",
        ),
        pytest.param(
            [0, 1, 10],
            [5, 1, 3],
            1,
            1,
            ([0], 0.5, 4.0, 4, 0),
            id="weights count, not points",
        ),
        pytest.param([3], None, 1, 0, ([0], 0.0, 0.0, 1, 0), id="a lone point"),
        pytest.param(
            [0, 2], None, 5, 9, ([0], 1.0, 1.0, 1, 0), id="fewer centers than allowed"
        ),
    ],
)
def test_search_edge_cases(spark, points, weights, k, z, expected):
    centers = cover.weighted_kcenter_outliers(point_table(spark, points, weights), k, z)
    assert tuple(search_result(centers).values()) == expected


def test_direct_search_is_within_six_times_optimal(spark):
    points = make_clustered_points(8, 16)
    result = search_result(
        cover.weighted_kcenter_outliers(point_table(spark, points), k=3, z=2)
    )

    objective = brute_force.objective(points, points[result["rows"]], 2)
    assert objective <= 3 * result["final_radius"]
    assert objective <= 6 * brute_force.best_objective(points, 3, 2)


@pytest.mark.parametrize(
    "arguments", [{"k": 0}, {"z": -1}, {"alpha": -0.1}, {"k": None}]
)
def test_searches_reject_invalid_arguments(spark, arguments):
    points = point_table(spark, [1, 2])
    kwargs = {"k": 1, "z": 0} | arguments
    with pytest.raises(ValueError):
        cover.weighted_kcenter_outliers(points, **kwargs)
    with pytest.raises(ValueError):
        two_round.kcenter_outliers(points, n_buckets=1, **kwargs)


def test_two_round_method_per_group(spark, any_plan):
    points = make_clustered_points(9, 300)
    ids = np.arange(300)
    points_df = point_table(spark, points).withColumn("is_small", F.col("point_id") < 4)

    centers = two_round.kcenter_outliers(
        points_df, k=2, z=3, n_buckets=4, groups=["is_small"]
    ).cache()

    for is_small, rows in ((True, ids[:4]), (False, ids[4:])):
        expected = brute_force.two_round(points[rows], rows % 4, k=2, z=3)
        assert search_result(centers.where(F.col("is_small") == is_small)) == {
            "rows": rows[expected.rows].tolist(),
            **{name: getattr(expected, name) for name in SEARCH_METRICS},
        }
    centers.unpersist()


def test_more_buckets_than_points(spark):
    centers = two_round.kcenter_outliers(
        point_table(spark, [0, 5, 9]), k=3, z=0, n_buckets=8
    )
    assert tuple(search_result(centers).values()) == ([0, 1, 2], 0.0, 0.0, 1, 0)


def test_centers_are_independent_of_partitioning_and_row_order(spark):
    points = point_table(spark, make_clustered_points(10, 300))
    layouts = (
        points.coalesce(1),
        points.repartition(13),
        points.orderBy(F.desc("vec")),
    )
    first, *others = (
        collect_sorted(two_round.kcenter_outliers(layout, 4, 5, 3))
        for layout in layouts
    )
    assert others == [first, first]


def test_duplicate_center_has_zero_weight(spark):
    weights = evaluation.compute_center_weights(
        point_table(spark, [1, 0, 7]), center_table(spark, [0, 2, 0])
    )
    assert collect_sorted(weights, "center_rank", "weight") == [(0, 2), (1, 1), (2, 0)]


@pytest.mark.parametrize("z", [0, 1, 150, 299, 300, 301])
def test_objective_and_outliers_count_tied_distances_separately(spark, any_plan, z):
    points = make_clustered_points(11, 300)
    centers = np.array([[0.0, 0.0], [30.0, 30.0]])
    assigned = evaluation.assign_nearest_center(
        point_table(spark, points), center_table(spark, centers)
    )
    flags = brute_force.outlier_flags(brute_force.nearest(points, centers)[1], z)

    assert evaluation.objective(assigned, z) == brute_force.objective(
        points, centers, z
    )
    assert collect_sorted(
        evaluation.with_outlier_flag(assigned, z), "point_id", "is_outlier"
    ) == list(enumerate(flags))


def test_plans_are_compared_on_the_same_points(spark, any_plan):
    points = make_clustered_points(12, 90)
    weights = np.arange(90) + 1
    plans = {"a": make_clustered_points(12, 5), "A": make_clustered_points(13, 2)}
    first, second = (
        center_table(spark, c).withColumn("plan_name", F.lit(name))
        for name, c in plans.items()
    )
    points_df = point_table(spark, points, weights)

    objectives = comparison.compute_plan_objectives(
        points_df, first.union(second), [0, 7, 90]
    )
    coverage = comparison.compute_coverage_by_radius(
        points_df, first.union(second), [5, 50]
    )

    assert collect_sorted(objectives) == sorted(
        (name, z, len(c), brute_force.objective(points, c, z))
        for name, c in plans.items()
        for z in (0, 7, 90)
    )
    assert collect_sorted(
        coverage, "plan_name", "radius", "uncovered_weight"
    ) == sorted(
        (name, radius, weights[brute_force.nearest(points, c)[1] > radius].sum())
        for name, c in plans.items()
        for radius in (5, 50)
    )


def test_small_plans_are_batched_when_total_exceeds_broadcast_limit(spark):
    points = make_clustered_points(12, 90)
    plans = {f"plan {n}": make_clustered_points(n, 2 + n % 2) for n in range(24)} | {
        "large": make_clustered_points(30, 25)
    }
    rows = [
        (name, rank, vec.tolist())
        for name, centers in plans.items()
        for rank, vec in enumerate(centers)
    ]
    centers = table(spark, rows, "plan_name string, center_rank int, vec array<double>")
    patcher = mock.patch.object(
        comparison, "_distances_in_one_scan", wraps=comparison._distances_in_one_scan
    )

    with session_settings(
        spark, {"spark.ambit.broadcast_rows": "160"}
    ), patcher as scan_spy:
        objectives = comparison.compute_plan_objectives(
            point_table(spark, points), centers, [3]
        )

    expected = [
        (name, 3, len(c), brute_force.objective(points, c, 3))
        for name, c in plans.items()
    ]
    assert collect_sorted(objectives) == sorted(expected)
    assert scan_spy.call_count == 3 and all(
        call.args[1].num_rows <= 40 for call in scan_spy.call_args_list
    )


def test_silhouette_of_cluster_with_distant_outlier(spark, any_plan):
    points = np.concatenate(
        [
            np.random.default_rng(14).uniform(-1, 1, (600, 2)),
            [[-900.0, 0.0], [0.0, 55.0]],
        ]
    )
    centers = np.array([[-0.5, 0.0], [0.5, 0.0], [0.0, 50.0]])

    result = approx_silhouette(
        evaluation.assign_nearest_center(
            point_table(spark, points), center_table(spark, centers)
        )
    )

    exact = brute_force.mean_silhouettes(
        points, brute_force.nearest(points, centers)[0]
    )
    assert dict(collect_sorted(result, "center_rank", "silhouette")) == pytest.approx(
        exact, abs=0.01
    )
    assert exact[2] == 0


def tight_neighbors_and_an_outlier():
    x_coords = np.repeat([0.0005, 0.0195, -0.0005, 0.0205], [500, 500, 50, 50])
    return np.array([*([x, 0.005] for x in x_coords), [0.01, 90]]), np.array(
        [[x, 0.005] for x in (-0.01, 0.01, 0.03)]
    )


def crowded_clusters_with_outliers(seed):
    rng = np.random.default_rng(seed)
    inliers = rng.uniform(-1, 1, (25, 2))[rng.zipf(1.3, 1500) % 25]
    outliers = rng.normal(0, 1, (8, 2)) * 10 ** rng.uniform(1, 5, (8, 1))
    return np.concatenate([inliers, outliers]), rng.uniform(-1, 1, (9, 2))


@pytest.mark.parametrize(
    ("case", "error"),
    [
        (tight_neighbors_and_an_outlier(), 0.05),
        (crowded_clusters_with_outliers(1), 0.05),
        (crowded_clusters_with_outliers(2), 0.001),
    ],
)
def test_silhouette_meets_error_bound_when_outliers_dominate_spread(spark, case, error):
    points, centers = case
    assigned = evaluation.assign_nearest_center(
        point_table(spark, points), center_table(spark, centers)
    )

    result = approx_silhouette(assigned, error)

    exact = brute_force.mean_silhouettes(
        points, brute_force.nearest(points, centers)[0]
    )
    assert dict(collect_sorted(result, "center_rank", "silhouette")) == pytest.approx(
        exact, abs=error
    )


@pytest.mark.parametrize("dimension", [3, 4])
def test_many_outliers_with_thirty_centers_in_higher_dimensions(spark, dimension):
    rng = np.random.default_rng(16)
    inliers = rng.uniform(0, 1000, (30, dimension)).repeat(50, axis=0) + rng.uniform(
        -1, 1, (1500, dimension)
    )
    points = np.concatenate([inliers, rng.normal(0, 1e5, (15, dimension))])

    ids = collect_sorted(
        grid_summary.kcenter_many_outliers(point_table(spark, points), k=30, z=15),
        "point_id",
    )

    assert [point_id // 50 for (point_id,) in ids] == list(range(30))


def test_summary_too_large_to_collect_returns_same_centers(spark):
    points = point_table(
        spark,
        [[0, 0, 0], [1, 0, 0], [0, 2, 0], [9, 9, 9], [9, 9, 8], [30, 0, 0]],
        [9, 9, 9, 9, 9, 1],
    )
    expected = collect_sorted(grid_summary.kcenter_many_outliers(points, k=2, z=1))
    with session_settings(spark, {"spark.ambit.broadcast_rows": "20"}):
        assert (
            collect_sorted(grid_summary.kcenter_many_outliers(points, k=2, z=1))
            == expected
        )


def test_many_outliers_recovers_planted_clusters(spark):
    rng = np.random.default_rng(15)
    inliers = np.array([[0, 0], [30, 0], [1e6, 1e6]]).repeat(
        4000, axis=0
    ) + rng.uniform(-1, 1, (12000, 2))
    points = np.concatenate(
        [rng.normal(0, 1, (500, 2)) * 10.0 ** rng.integers(2, 90, (500, 1)), inliers]
    )

    ids = collect_sorted(
        grid_summary.kcenter_many_outliers(point_table(spark, points), k=3, z=500),
        "point_id",
    )

    # Balls of radius 1 leave about a fifth of each square cluster uncovered, far above the outlier budget.
    assert (
        len(ids) == 3
        and brute_force.objective(points, points[np.ravel(ids)], 1000) <= 4
    )


def test_many_outliers_returns_up_to_k_distinct_locations(spark):
    points = point_table(spark, [5.0] * 200 + [6.0, 7.0, 7.0])
    assert collect_sorted(
        grid_summary.kcenter_many_outliers(points, k=4, z=3), "vec"
    ) == [([5.0],), ([6.0],), ([7.0],)]
