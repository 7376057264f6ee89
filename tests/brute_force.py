"""Brute-force reference implementations of the clustering algorithms, using full distance matrices."""

import itertools
import math
import re
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from ambit.sources.tables import table_path


def pairwise_distances(left, right):
    left, right = np.asarray(left, dtype=float), np.asarray(right, dtype=float)
    return np.sqrt(
        sum(
            (left[:, None, axis] - right[None, :, axis]) ** 2
            for axis in range(left.shape[1])
        )
    )


def nearest(points, centers):
    distances = pairwise_distances(points, centers)
    return distances.argmin(axis=1), distances.min(axis=1)


def objective(points, centers, z):
    return (
        None
        if len(points) <= z
        else float(np.sort(nearest(points, centers)[1])[-z - 1])
    )


def best_objective(points, k, z):
    candidates = itertools.combinations(range(len(points)), k)
    return min(objective(points, points[list(rows)], z) for rows in candidates)


def outlier_flags(distances, z):
    return np.isin(np.arange(len(distances)), np.argsort(-distances, kind="stable")[:z])


def farthest_first(points, size):
    selected = [0]
    while (
        len(selected) < size
        and (distances := nearest(points, points[selected])[1]).max() > 0
    ):
        selected.append(int(distances.argmax()))
    return selected


def coresets(points, groups, size):
    """Return (row, weight, radius) for each coreset point, ordered by group and then by selection order."""
    result = []
    for group in sorted(set(groups)):
        rows = np.flatnonzero(np.asarray(groups) == group)
        selected = rows[farthest_first(points[rows], size)]
        labels, distances = nearest(points[rows], points[selected])
        result += [
            (int(row), int((labels == n).sum()), float(distances[labels == n].max()))
            for n, row in enumerate(selected)
        ]
    return result


def greedy_cover(distances, weights, k, ball_radius, cover_radius):
    """Return (row, ball weight, uncovered weight) for each greedily selected center."""
    uncovered_weights = np.array(weights)
    in_ball = distances <= ball_radius
    steps = []
    while len(steps) < k and uncovered_weights.any():
        ball_weights = np.einsum("ij,j->i", in_ball, uncovered_weights)
        row = int(ball_weights.argmax())
        uncovered_weights[distances[row] <= cover_radius] = 0
        steps.append((row, int(ball_weights[row]), int(uncovered_weights.sum())))
    return steps


def half_min_distance(points):
    return (
        float(
            min(
                pairwise_distances(points, points)[np.triu_indices(len(points), 1)],
                default=0.0,
            )
        )
        / 2
    )


def radius_search(points, weights, k, z, alpha=0, start=None):
    distances = pairwise_distances(points, points)
    prefix_size = k + z + 1
    radii = [half_min_distance(points[:prefix_size]) if start is None else start]
    while True:
        steps = greedy_cover(
            distances,
            weights,
            k,
            (1 + 2 * alpha) * radii[-1],
            (3 + 4 * alpha) * radii[-1],
        )
        if steps[-1][2] <= z:
            return SimpleNamespace(
                rows=[step[0] for step in steps],
                initial_radius=radii[0],
                final_radius=radii[-1],
                guesses=len(radii),
                uncovered_weight=steps[-1][2],
            )
        radii.append(
            2 * radii[-1]
            or half_min_distance(list(dict.fromkeys(map(tuple, points)))[:prefix_size])
        )


def two_round(points, groups, k, z):
    rows, weights, _ = map(list, zip(*coresets(points, groups, k + z + 1)))
    result = radius_search(
        points[rows], weights, k, z, alpha=2, start=0.0 if len(rows) <= k + z else None
    )
    result.rows, result.n_picks = [rows[index] for index in result.rows], len(rows)
    result.objective = objective(points, points[result.rows], z)
    return result


def mean_silhouettes(points, labels):
    clusters, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    membership = (cluster_indices[:, None] == np.arange(len(clusters))).astype(float)
    totals = np.concatenate(
        [
            pairwise_distances(chunk, points) @ membership
            for chunk in np.array_split(points, 50)
        ]
    )
    scores = np.zeros(len(points))
    for row, cluster in enumerate(cluster_indices):
        if sizes[cluster] > 1 and len(clusters) > 1:
            a = totals[row, cluster] / (sizes[cluster] - 1)
            b = np.delete(totals[row] / sizes, cluster).min()
            scores[row] = (b - a) / max(a, b) if max(a, b) else 0.0
    return {
        int(cluster): scores[cluster_indices == n].mean()
        for n, cluster in enumerate(clusters)
    }


def usable_rows(data_dir, name, dimension):
    """Return the valid rows of a point table, sorted by ID, as one array per column."""
    table = pq.read_table(table_path(data_dir, name))
    rows = [
        row
        for row in table.sort_by(
            "center_rank" if name == "center_plans" else table.column_names[0]
        ).to_pylist()
        if len(row["vec"] or []) == dimension
        and all(value is not None and math.isfinite(value) for value in row["vec"])
        and (row.get("weight", 1) or 0) >= 1
    ]
    return SimpleNamespace(
        **{
            column: np.array([row[column] for row in rows])
            for column in table.column_names
        }
    )


def readable_lines(data_dir, name, dimension):
    """Parse a line table's valid points in file order, with their global index, file name and line number."""
    lines = sorted(
        map(
            tuple,
            map(dict.values, pq.read_table(table_path(data_dir, name)).to_pylist()),
        )
    )
    rows = []
    for index, (file_name, line_no, line) in enumerate(lines):
        fields = [text.strip(" ") for text in line.rstrip(",").split(",")]
        if len(fields) == dimension and all(map(_is_finite_decimal, fields)):
            rows.append((index, file_name, line_no, list(map(float, fields))))
    columns = ("number", "file_name", "line_no", "vec")
    return SimpleNamespace(
        **{name: np.array([row[n] for row in rows]) for n, name in enumerate(columns)}
    )


def _is_finite_decimal(text):
    return re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text))
