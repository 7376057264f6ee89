"""Test that named queries using radius search match brute-force reference implementations."""

import itertools

import numpy as np
import pytest

from ambit.plans import clustering, files, learning
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, arrow_to_tuples


def kcenter_two_round_report(lines):
    solution = brute_force.two_round(lines.vec, lines.number % 32, k=10, z=100)
    metrics = (
        len(lines.vec),
        solution.initial_radius,
        solution.final_radius,
        solution.guesses,
        solution.objective,
    )
    return [(rank, *lines.vec[row], *metrics) for rank, row in enumerate(solution.rows)]


def kcenter_direct_report(lines):
    solution = brute_force.radius_search(lines.vec, [1] * len(lines.vec), k=8, z=10)
    objective = brute_force.objective(lines.vec, lines.vec[solution.rows], 10)
    metrics = (
        len(lines.vec),
        solution.initial_radius,
        solution.final_radius,
        solution.guesses,
        objective,
    )
    return [(rank, *lines.vec[row], *metrics) for rank, row in enumerate(solution.rows)]


def kcenter_refresh(lines):
    solution = brute_force.two_round(lines.vec, lines.file_name, k=10, z=20)
    metrics = (solution.final_radius, solution.uncovered_weight)
    return [
        (rank, lines.file_name[row], lines.line_no[row], *metrics)
        for rank, row in enumerate(solution.rows)
    ]


def weighted_kcenter_outliers(sites):
    solution = brute_force.radius_search(sites.vec, sites.weight, k=10, z=30)
    metrics = (
        solution.initial_radius,
        solution.final_radius,
        solution.guesses,
        solution.uncovered_weight,
    )
    return [
        (rank, sites.site_id[row], *metrics) for rank, row in enumerate(solution.rows)
    ]


def kcenter_outliers(points):
    solution = brute_force.two_round(points.vec, points.point_id % 64, k=8, z=20)
    metrics = (
        solution.n_picks,
        solution.final_radius,
        solution.guesses,
        solution.uncovered_weight,
        solution.objective,
    )
    return [
        (rank, points.point_id[row], *metrics) for rank, row in enumerate(solution.rows)
    ]


def kcenter_summary(points):
    solution = brute_force.two_round(points.vec, points.point_id % 4, k=4, z=200)
    return [
        (
            len(points.vec),
            4,
            200,
            4,
            solution.initial_radius,
            solution.final_radius,
            solution.guesses,
            solution.objective,
        )
    ]


def cluster_and_label(points):
    solution = brute_force.two_round(points.vec, points.point_id % 64, k=20, z=50)
    ranks, distances = brute_force.nearest(points.vec, points.vec[solution.rows])
    return zip(
        points.point_id,
        ranks,
        points.point_id[solution.rows][ranks],
        distances,
        brute_force.outlier_flags(distances, 50),
    )


def kcenter_parameter_sweep(points):
    for k, z, n_buckets in itertools.product((5, 10, 25), (0, 50), (16, 64)):
        solution = brute_force.two_round(points.vec, points.point_id % n_buckets, k, z)
        yield k, z, n_buckets, len(
            solution.rows
        ), solution.final_radius, solution.guesses, solution.objective


def kcenter_by_fleet(points):
    for fleet in set(points.fleet) - {None}:
        ids = points.point_id[points.fleet == fleet]
        coords = points.vec[points.fleet == fleet]
        solution = brute_force.two_round(coords, ids % 16, k=6, z=5)
        for rank, row in enumerate(solution.rows):
            yield fleet, rank, ids[
                row
            ], solution.final_radius, solution.uncovered_weight


CASES = [
    (files, kcenter_two_round_report, "pickup_text", 2),
    (files, kcenter_direct_report, "survey_text", 3),
    (files, kcenter_refresh, "pickup_text", 2),
    (clustering, weighted_kcenter_outliers, "demand_sites", 2),
    (clustering, kcenter_outliers, "sensor_points", 16),
    (clustering, kcenter_summary, "pickup_points", 2),
    (clustering, cluster_and_label, "pickup_points", 2),
    (clustering, kcenter_parameter_sweep, "pickup_points", 2),
    (clustering, kcenter_by_fleet, "pickup_points", 2),
]


@pytest.mark.parametrize(
    ("module", "rules", "table", "dimension"),
    CASES,
    ids=[case[1].__name__ for case in CASES],
)
def test_query_matches_brute_force(
    result_of, data_dir, module, rules, table, dimension
):
    read_points = (
        brute_force.readable_lines
        if table.endswith("_text")
        else brute_force.usable_rows
    )
    points = read_points(data_dir, table, dimension)

    result = result_of(getattr(module, rules.__name__), data_dir)

    assert_same_rows(arrow_to_tuples(result), rules(points) if len(points.vec) else [])


def test_customer_segments_match_brute_force(result_of, data_dir):
    with connect_duckdb(data_dir) as connection:
        customer_features = connection.sql(
            """SELECT customer_id, count(DISTINCT product_id), count(DISTINCT transaction_id) FROM invoice_rows
               WHERE quantity > 0 AND customer_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
        ).fetchall()
    expected = []
    if customer_features:
        ids = np.array(customer_features)[:, 0]
        coords = np.array(customer_features)[:, 1:].astype(float)
        ranks, distances = brute_force.nearest(
            coords, coords[brute_force.two_round(coords, ids % 32, k=8, z=50).rows]
        )
        expected = zip(ids, ranks, distances, brute_force.outlier_flags(distances, 50))

    assert_same_rows(
        arrow_to_tuples(result_of(learning.customer_segments, data_dir)), expected
    )
