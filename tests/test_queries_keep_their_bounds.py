"""Test that approximate and model-based queries stay within their stated error bounds of exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ambit.plans import (
    clustering,
    depots,
    learning,
    proximity,
    retail,
    retail_sql,
    streams,
)
from ambit.plans.inputs_sql import DATED_PURCHASES, PAIRS
from tests import brute_force
from tests.support import connect_duckdb, arrow_to_tuples


def run_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_pandas_sorted_by_id(result):
    return result.sort_by(result.column_names[0]).to_pandas()


@pytest.fixture
def pickups(filled_dir):
    return brute_force.usable_rows(filled_dir, "pickup_points", 2)


@pytest.fixture
def readings(filled_dir):
    return brute_force.usable_rows(filled_dir, "sensor_points", 16)


@pytest.fixture
def proposed(filled_dir, pickups):
    """Return the rank of and distance to each pickup's nearest center in the proposed plan."""
    plans = brute_force.usable_rows(filled_dir, "center_plans", 2)
    center_indices, distances = brute_force.nearest(
        pickups.vec, plans.vec[plans.plan_name == "proposed"]
    )
    return plans.center_rank[plans.plan_name == "proposed"][center_indices], distances


@pytest.mark.parametrize(
    "query",
    [
        retail.approx_popularity,
        retail.approx_popularity_rollup,
        retail.approx_similar_products,
        depots.approx_distance_quantiles,
        depots.approx_silhouette,
        proximity.approx_ball_weights,
        proximity.approx_nearest_center,
        proximity.radius_cover,
        clustering.kcenter_many_outliers,
        streams.stream_kcenter_outliers,
        learning.trimmed_kmeans,
        learning.prototype_classifier,
        learning.outlier_score_model,
        learning.recommend_products,
        learning.forecast_popularity,
        learning.customer_taste_clusters,
    ],
)
def test_empty_input_returns_no_rows(result_of, empty_dir, query):
    assert result_of(query, empty_dir).num_rows == 0


def assert_close_counts(estimates, exact):
    assert [row[:-1] for row in estimates] == [row[:-1] for row in sorted(exact)]
    actual = np.array([row[-1] for row in estimates])
    expected = np.array([row[-1] for row in sorted(exact)])
    assert (actual >= 1).all()
    assert (abs(actual - expected) <= np.maximum(2, 0.05 * expected)).all()


def test_approx_popularity(result_of, filled_dir):
    exact = run_sql(filled_dir, retail_sql.POPULARITY)
    assert_close_counts(
        arrow_to_tuples(result_of(retail.approx_popularity, filled_dir)), exact
    )


def test_approx_popularity_rollup(result_of, filled_dir):
    exact_sql = f"""SELECT product_id, grain, date_trunc(grain, invoice_ts)::DATE, count(DISTINCT customer_id)
                FROM {DATED_PURCHASES}, unnest(['quarter', 'year']) t(grain) GROUP BY ALL"""
    assert_close_counts(
        arrow_to_tuples(result_of(retail.approx_popularity_rollup, filled_dir)),
        run_sql(filled_dir, exact_sql),
    )


def test_approx_similar_products(result_of, filled_dir):
    exact = run_sql(
        filled_dir,
        f"""WITH p AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM {PAIRS} QUALIFY n >= 5)
            SELECT a.product_id, b.product_id, count(*) / (a.n + b.n - count(*)) AS similarity
            FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
            GROUP BY a.product_id, b.product_id, a.n, b.n HAVING similarity >= 0.5""",
    )
    actual = arrow_to_tuples(result_of(retail.approx_similar_products, filled_dir))

    assert exact and set(actual) <= set(exact)
    assert len(actual) == len(set(actual)) >= 0.95 * len(exact)


def test_approx_distance_quantiles(result_of, filled_dir, proposed):
    ranks, distances = proposed
    actual = arrow_to_tuples(result_of(depots.approx_distance_quantiles, filled_dir))

    assert [row[:2] for row in actual] == [
        (rank, quantile)
        for rank in np.unique(ranks)
        for quantile in (500, 900, 990, 999)
    ]
    for rank, per_mille, n_points, radius in actual:
        sorted_distances = np.sort(distances[ranks == rank])
        index = math.ceil(n_points * per_mille / 1000) - 1
        tolerance = math.ceil(n_points / 2000)
        assert n_points == len(sorted_distances)
        assert (
            sorted_distances[max(index - tolerance, 0)]
            <= radius
            <= sorted_distances[min(index + tolerance, n_points - 1)]
        )


def test_approx_silhouette(result_of, filled_dir, pickups, proposed):
    actual = arrow_to_tuples(result_of(depots.approx_silhouette, filled_dir))

    assert {rank: n_points for rank, n_points, _ in actual} == Counter(proposed[0])
    exact = brute_force.mean_silhouettes(pickups.vec, proposed[0])
    assert {rank: silhouette for rank, _, silhouette in actual} == pytest.approx(
        exact, abs=0.01
    )


def test_approx_ball_weights(result_of, filled_dir, pickups):
    actual = to_pandas_sorted_by_id(
        result_of(proximity.approx_ball_weights, filled_dir)
    )

    assert actual.point_id.tolist() == pickups.point_id.tolist()
    for indices in np.array_split(np.arange(len(actual)), 50):
        distances = brute_force.pairwise_distances(pickups.vec[indices], pickups.vec)
        estimates = actual.ball_weight[indices]
        assert ((distances <= 0.045).sum(axis=1) <= estimates).all()
        assert (estimates <= (distances <= 0.055).sum(axis=1)).all()


def test_approx_nearest_center(result_of, filled_dir, readings):
    is_center = np.not_equal(readings.label, None)
    distances = brute_force.pairwise_distances(
        readings.vec[~is_center], readings.vec[is_center]
    )
    actual = to_pandas_sorted_by_id(
        result_of(proximity.approx_nearest_center, filled_dir)
    )

    assert actual.point_id.tolist() == readings.point_id[~is_center].tolist()
    center_indices = np.searchsorted(readings.point_id[is_center], actual.center_id)
    assert (
        actual.distance == distances[np.arange(len(distances)), center_indices]
    ).all()
    assert (actual.distance <= 1.2 * distances.min(axis=1)).mean() >= 0.95


def test_radius_cover(result_of, filled_dir, pickups):
    actual = to_pandas_sorted_by_id(result_of(proximity.radius_cover, filled_dir))
    is_center = (actual.point_id == actual.center_id).to_numpy()
    center_indices, distances = brute_force.nearest(pickups.vec, pickups.vec[is_center])

    assert (actual[["x", "y"]].to_numpy() == pickups.vec).all()
    assert (actual.center_id == pickups.point_id[is_center][center_indices]).all()
    assert (actual.distance == distances).all() and distances.max() <= 0.02
    assert 2 * brute_force.half_min_distance(pickups.vec[is_center]) > 0.02


def assert_distinct_input_points(centers, pickups, k):
    coords = centers[["x", "y"]].to_numpy()
    assert centers.center_rank.tolist() == list(range(k))
    assert len(np.unique(coords + 0.0, axis=0)) == k
    assert (
        pickups.vec[np.searchsorted(pickups.point_id, centers.point_id)] == coords
    ).all()
    assert (centers.n_points == len(pickups.vec)).all()


def is_cover_provably_infeasible(points, radius, k, z):
    """Return True if ``k`` balls of ``radius`` provably leave more than ``z`` points uncovered.

    Weight the points so that no ball centered on an input point covers more than ``max_ball_weight``.
    The cover is infeasible if the total weight, excluding the ``z`` largest weights, exceeds what
    ``k`` such balls can cover.
    """
    within_radius = np.concatenate(
        [
            brute_force.pairwise_distances(batch, points) <= radius
            for batch in np.array_split(points, 50)
        ]
    )
    for min_count in (1, 3, 10, 30, 100):
        weights = 1 / np.maximum(within_radius.sum(axis=1), min_count)
        for _ in range(5):
            ball_weights = np.einsum("ij,j->i", within_radius, weights)
            weights = np.minimum(
                weights
                / np.array([ball_weights[mask].max() for mask in within_radius]),
                1 / min_count,
            )
        max_ball_weight = np.einsum("ij,j->i", within_radius, weights).max()
        if np.sort(weights)[: len(weights) - z].sum() > k * max_ball_weight:
            return True
    return False


def test_kcenter_many_outliers(result_of, filled_dir, pickups):
    centers = to_pandas_sorted_by_id(
        result_of(clustering.kcenter_many_outliers, filled_dir)
    )
    z = len(pickups.vec) // 100

    assert_distinct_input_points(centers, pickups, 30)
    assert (centers.z == z).all()
    assert (
        centers.objective == brute_force.objective(pickups.vec, centers[["x", "y"]], z)
    ).all()
    assert is_cover_provably_infeasible(
        pickups.vec,
        brute_force.objective(pickups.vec, centers[["x", "y"]], 2 * z) / 4,
        30,
        z,
    )


def test_stream_kcenter_outliers(result_of, filled_dir, pickups):
    centers = to_pandas_sorted_by_id(
        result_of(streams.stream_kcenter_outliers, filled_dir)
    )

    assert_distinct_input_points(centers, pickups, 30)
    assert is_cover_provably_infeasible(
        pickups.vec,
        brute_force.objective(pickups.vec, centers[["x", "y"]], 100) / 4,
        30,
        100,
    )


def test_trimmed_kmeans(result_of, filled_dir, pickups):
    actual = to_pandas_sorted_by_id(result_of(learning.trimmed_kmeans, filled_dir))
    z = len(pickups.vec) // 100
    centers = actual[["center_rank", "center_x", "center_y"]].drop_duplicates()
    distances = brute_force.nearest(pickups.vec, centers[["center_x", "center_y"]])[1]

    assert centers.center_rank.is_unique and centers.center_rank.between(0, 24).all()
    assert (actual.distance == distances).all()
    assert (actual.is_outlier == brute_force.outlier_flags(distances, z)).all()

    inliers = actual[~actual.is_outlier]
    cost = (inliers.distance**2).sum()
    residuals = inliers[["x", "y"]] - inliers.groupby("center_rank")[
        ["x", "y"]
    ].transform("mean")
    assert (residuals.to_numpy() ** 2).sum() >= 0.99 * cost
    baseline_distances = brute_force.nearest(
        pickups.vec, pickups.vec[brute_force.farthest_first(pickups.vec, 25)]
    )[1]
    assert cost <= (np.sort(baseline_distances)[: len(distances) - z] ** 2).sum()


def test_prototype_classifier(result_of, filled_dir, readings):
    actual = to_pandas_sorted_by_id(
        result_of(learning.prototype_classifier, filled_dir)
    )
    is_labelled = np.not_equal(readings.label, None)
    is_test = is_labelled & (readings.point_id % 5 == 0)
    is_train = is_labelled & ~is_test

    assert (
        actual.role.tolist()
        == np.select([is_test, is_train], ["test", "train"], "unlabelled").tolist()
    )
    assert actual.prototype.between(0, 199).all()
    assert (actual.groupby("prototype").predicted.nunique() == 1).all()
    assert set(actual.predicted) <= set(readings.label[is_train])
    neighbor_labels = readings.label[is_train][
        brute_force.nearest(readings.vec[is_test], readings.vec[is_train])[0]
    ]
    accuracy_drop = (neighbor_labels == readings.label[is_test]).mean() - (
        actual.predicted[is_test] == readings.label[is_test]
    ).mean()
    assert accuracy_drop <= 0.05 or is_test.sum() < 200


def test_outlier_score_model(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    readings = brute_force.usable_rows(data_dir, "sensor_points", 16)
    actual = to_pandas_sorted_by_id(
        learning.outlier_score_model(spark, data_dir).toArrow()
    )
    is_labelled = np.not_equal(readings.label, None)
    is_fault = readings.label == "fault"
    is_test = is_labelled & (readings.point_id % 5 == 0)
    is_train = is_labelled & ~is_test & ~is_fault

    def compute_roc_auc(scores):
        return (
            np.sign(scores[is_fault[is_test], None] - scores[~is_fault[is_test]]).mean()
            + 1
        ) / 2

    assert (
        actual.role.tolist()
        == np.select([is_test, is_train], ["test", "train"], "other").tolist()
    )
    assert (actual.score >= 0).all()
    exact = [
        brute_force.nearest(batch, readings.vec[is_train])[1]
        for batch in np.array_split(readings.vec[is_test], 200)
    ]
    assert (
        compute_roc_auc(actual.score[is_test].to_numpy())
        >= compute_roc_auc(np.concatenate(exact)) - 0.05
    )


def test_recommend_products(result_of, filled_dir):
    train_condition = "invoice_ts < '2024-11-01'"
    rows = run_sql(
        filled_dir,
        f"SELECT DISTINCT customer_id, product_id, {train_condition} FROM {DATED_PURCHASES}",
    )
    holdout_pairs = {row[:2] for row in rows if not row[2]}
    purchased = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, _ in filter(lambda row: row[2], rows):
        purchased[customer].add(product)
    for customer, rank, product in arrow_to_tuples(
        result_of(learning.recommend_products, filled_dir)
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])

    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        unseen = [product for product in by_popularity if product not in products]
        assert (
            len(set(recommendations[customer]) & set(unseen))
            == len(recommendations[customer])
            == min(10, len(unseen))
        )
        hits += sum(
            (customer, product) in holdout_pairs
            for product in recommendations[customer]
        )
        baseline_hits += sum(
            (customer, product) in holdout_pairs for product in unseen[:10]
        )
    assert recommendations.keys() == purchased.keys()
    assert hits >= 1.5 * baseline_hits or baseline_hits < 200


def test_forecast_covers_every_product(result_of, filled_dir):
    actual = (
        result_of(learning.forecast_popularity, filled_dir).sort_by("place").to_pandas()
    )
    products = run_sql(
        filled_dir, f"SELECT DISTINCT product_id FROM {DATED_PURCHASES} ORDER BY 1"
    )

    assert sorted(actual.product_id) == [product for (product,) in products]
    assert actual.place.tolist() == list(range(1, len(products) + 1))
    assert actual.month_start.nunique() == 1
    assert (
        actual.predicted_popularity.is_monotonic_decreasing
        and actual.predicted_popularity.min() >= 0
    )


def test_preference_clusters_cover_every_customer(result_of, filled_dir):
    actual = to_pandas_sorted_by_id(
        result_of(learning.customer_taste_clusters, filled_dir)
    )
    customers = run_sql(
        filled_dir, f"SELECT DISTINCT customer_id FROM {PAIRS} ORDER BY 1"
    )

    assert actual.customer_id.tolist() == [customer for (customer,) in customers]
    assert (
        actual.is_outlier == brute_force.outlier_flags(actual.distance.to_numpy(), 50)
    ).all()
    centers = actual[actual.customer_id == actual.center_id]
    assert (
        sorted(centers.center_rank) == sorted(set(actual.center_rank))
        and (centers.distance == 0).all()
    )
