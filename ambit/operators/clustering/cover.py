"""Distributed greedy cover of a weighted point table, and the radius search built on it.

The greedy algorithm is sequential: it repeatedly selects the ball with the most uncovered weight.
However, a center only affects balls within its reach (ball radius plus cover radius), so a ball
that outweighs all others within reach will eventually be selected with its weight unchanged. Each
pass over the table selects all such local maxima at once, and sorting them by weight restores the
sequential order. The other balls only need an upper bound, which avoids most of the exact weight
computation on large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, validate_clustering_params
from ambit.functions.geometry import find_first_within_radius, aggregate_elementwise
from ambit.functions.grid import grid_cell
from ambit.kernels.arrays import ROUNDING_SAFETY_FACTOR, distances_from, to_matrix
from ambit.kernels.boxes import box_distance_bounds
from ambit.kernels.covering import (
    RadiusGuess,
    RadiusSearchStats,
    iter_doubling_guesses,
    half_min_pairwise_distance,
    is_provably_infeasible,
)
from ambit.limits import get_limits, estimate_task_count
from ambit.operators.clustering.centers import SEARCH_STATS_SCHEMA, build_center_table
from ambit.operators.clustering.coresets import approx_farthest_first
from ambit.operators.clustering.heavy_balls import BallWeightCalculator
from ambit.operators.ranking import nth_row
from ambit.operators.spatial.balls import with_covered
from ambit.operators.spatial.nearest import nearest_neighbor_spacing
from ambit.operators.spatial.points import (
    MAX_GRID_DIMENSION,
    get_dimension,
    distinct_locations,
    get_weight_column,
)
from ambit.scratch import cached

_STEP_SCHEMA = "ball_weight bigint, uncovered_weight bigint"

# Each pass collects the heaviest ball from each of the top grid cells. These settings only affect
# how many centers one pass can confirm; uncollected balls are deferred to a later pass.
_CELLS_PER_REACH = 8
_MAX_COLLECTED_CELLS = 1024
# Extra points, beyond k+z+1, in the coreset used to prune infeasible radii without a table scan.
_PRUNING_CORESET_SIZE = 256


class _Center(NamedTuple):
    point_id: int
    vec: list[float]
    ball_weight: int

    def turn(self) -> tuple[int, int]:
        return -self.ball_weight, self.point_id


def greedy_cover(
    points: DataFrame, k: int, radius: float, alpha: float = 0.0
) -> DataFrame:
    """Select up to ``k`` centers, each time choosing the ball with the most uncovered weight.

    Balls have radius ``(1 + 2 alpha) radius`` and a center covers ``(3 + 4 alpha) radius``.
    Covered points remain candidates, and ties are broken by smallest id. Each row has the center's
    ``ball_weight`` and the ``uncovered_weight`` remaining after it is selected.
    """
    require_at_least(1, k=k)
    require_at_least(0, radius=radius, alpha=alpha)
    guess = RadiusGuess(radius, alpha)
    with _deduplicate_locations(points) as locations:
        return build_center_table(
            points,
            _select_greedy_centers(
                BallWeightCalculator(locations), k, guess.ball, guess.cover
            ),
            _STEP_SCHEMA,
        )


def extend_centers(
    points: DataFrame, centers: DataFrame, k: int, radius: float
) -> DataFrame:
    """Select up to ``k`` additional centers, each covering the most uncovered weight within ``radius``."""
    require_at_least(1, k=k)
    uncovered_weight = F.when(F.col("covered"), 0).otherwise(get_weight_column(points))
    with _deduplicate_locations(
        with_covered(points, centers, radius).withColumn("weight", uncovered_weight)
    ) as locations:
        return build_center_table(
            points,
            _select_greedy_centers(BallWeightCalculator(locations), k, radius, radius),
            _STEP_SCHEMA,
        )


def initial_radius(points: DataFrame, k: int, z: int) -> float:
    """Return half the minimum pairwise distance among the first k+z+1 points.

    This is a lower bound on the optimal objective, since two non-outliers among them must share a center.
    """
    prefix_size = k + z + 1
    if prefix_size <= get_limits(points).top_rows:
        prefix = points.orderBy("point_id").limit(prefix_size).select("vec").toArrow()
        return half_min_pairwise_distance(to_matrix(prefix["vec"]))
    cutoff_row = nth_row(points.select("point_id"), prefix_size)
    prefix = (
        points
        if cutoff_row is None
        else points.where(F.col("point_id") <= cutoff_row[0])
    )
    return (
        nearest_neighbor_spacing(prefix)
        .selectExpr("min(IF(n_twins > 0, 0D, half_distance))")
        .first()[0]
        or 0.0
    )


def weighted_kcenter_outliers(
    points: DataFrame, k: int, z: int, alpha: float = 0.0, start: float | None = None
) -> DataFrame:
    """Search all points for up to ``k`` centers that leave at most weight ``z`` uncovered.

    The radius doubles from ``start``, by default :func:`initial_radius`, until
    :func:`greedy_cover` succeeds. A radius of 0 cannot be doubled, so the next guess is the initial
    radius of the distinct locations. Every row includes the search statistics ``initial_radius``,
    ``final_radius``, ``guesses`` and ``uncovered_weight``.
    """
    validate_clustering_params(k, z)
    require_at_least(0, alpha=alpha)
    with cached(points), _deduplicate_locations(points) as locations:
        start = initial_radius(points, k, z) if start is None else start
        restart_radius = start or initial_radius(locations, k, z)
        calculator = BallWeightCalculator(locations)
        for guess in _prune_infeasible_guesses(
            iter_doubling_guesses(start, restart_radius, alpha), locations, k, z
        ):
            centers = _select_greedy_centers(calculator, k, guess.ball, guess.cover)
            uncovered_weight = centers[-1]["uncovered_weight"] if centers else 0
            if uncovered_weight <= z:
                break
    search_stats = RadiusSearchStats(
        start, guess.radius, guess.number, uncovered_weight
    )._asdict()
    return build_center_table(
        points, [center | search_stats for center in centers], SEARCH_STATS_SCHEMA
    )


@contextmanager
def _deduplicate_locations(points: DataFrame) -> Iterator[DataFrame]:
    """Yield cached points merged by location, keeping the smallest id to preserve tie-breaking."""
    deduplicated = distinct_locations(points).drop("n_points")
    with cached(
        deduplicated.repartition(
            estimate_task_count(points, points.count()), "point_id"
        )
    ) as locations:
        yield locations


def _prune_infeasible_guesses(
    guesses: Iterator[RadiusGuess], locations: DataFrame, k: int, z: int
) -> Iterator[RadiusGuess]:
    """Filter out radius guesses that a small coreset proves infeasible."""
    coreset = approx_farthest_first(
        locations,
        min(k + z + 1 + _PRUNING_CORESET_SIZE, get_limits(locations).search_rows),
    )
    if coreset.num_rows == 0:
        return guesses
    coords = to_matrix(coreset["vec"])
    unit_weights = np.ones(coreset.num_rows, dtype=np.int64)
    # Test each coreset point two ways: as its full weight within its radius, and as weight 1 at its exact location.
    weightings = [
        (coreset["weight"].to_numpy(), coreset["radius"].to_numpy()),
        (unit_weights, 0.0 * unit_weights),
    ]
    return (
        guess
        for guess in guesses
        if not any(
            is_provably_infeasible(coords, weights, radii, k, z, guess.cover)
            for weights, radii in weightings
        )
    )


def _select_greedy_centers(
    calculator: BallWeightCalculator, k: int, ball_radius: float, cover_radius: float
) -> list[dict]:
    """Return the greedy centers in selection order, each with the remaining uncovered weight."""
    centers: list[_Center] = []
    while True:
        ball_weights = calculator.weigh(
            (
                _find_first_covering_center(centers, cover_radius) == 0
                if centers
                else None
            ),
            ball_radius,
            ball_radius + cover_radius,
            k,
        )
        confirmed, best_remaining = _confirm_centers(
            _collect_cell_candidates(ball_weights, ball_radius + cover_radius),
            k,
            ball_radius,
            cover_radius,
        )
        centers = sorted(centers + confirmed, key=_Center.turn)[:k]
        if best_remaining is None or (
            len(centers) == k and centers[-1].turn() <= best_remaining.turn()
        ):
            break

    weight_by_center = dict(
        calculator.locations.groupBy(_find_first_covering_center(centers, cover_radius))
        .sum("weight")
        .collect()
    )
    uncovered_weight = sum(weight_by_center.values())
    rows = []
    for position, center in enumerate(centers, 1):
        uncovered_weight -= weight_by_center[position]
        rows.append(center._asdict() | {"uncovered_weight": uncovered_weight})
    return rows


def _find_first_covering_center(centers: list[_Center], cover_radius: float) -> Column:
    return find_first_within_radius(
        "vec", [center.vec for center in centers], cover_radius
    )


def _collect_cell_candidates(ball_weights: DataFrame, reach: float) -> pa.Table:
    """Collect the top cells, heaviest first, each with its best ball and the bounding box of its non-empty balls' centers."""
    dimension = get_dimension(ball_weights)
    cell_size = float(np.clip(reach / _CELLS_PER_REACH, 1e-150, 1e150))
    cells = ball_weights.where("ball_weight > 0").groupBy(
        grid_cell("vec", cell_size, min(dimension, MAX_GRID_DIMENSION))
    )
    best_per_cell = cells.agg(
        F.expr(
            "min_by(struct(point_id, vec, ball_weight, is_exact), struct(-ball_weight, point_id)) AS best"
        ),
        aggregate_elementwise("min", "vec", dimension).alias("low"),
        aggregate_elementwise("max", "vec", dimension).alias("high"),
    ).select("best.*", "low", "high")
    top_cells = best_per_cell.orderBy(F.desc("ball_weight"), "point_id").limit(
        _MAX_COLLECTED_CELLS
    )
    return top_cells.toArrow()


def _confirm_centers(
    cells: pa.Table, k: int, ball_radius: float, cover_radius: float
) -> tuple[list[_Center], _Center | None]:
    """Return the candidates that no heavier ball can affect, and an upper bound on all other balls.

    The bound is ``None`` if the confirmed centers leave all balls empty.
    """
    candidates = [_Center(**row) for row in cells.select(_Center._fields).to_pylist()]
    coords, low, high = (to_matrix(cells[name]) for name in ("vec", "low", "high"))
    reach = (ball_radius + cover_radius) * ROUNDING_SAFETY_FACTOR
    may_have_weight = np.ones(len(candidates), dtype=bool)
    is_exact = np.array(cells["is_exact"], dtype=bool)
    confirmed = []
    for row, point in enumerate(coords):
        if not is_exact[row] or len(confirmed) == k:
            continue
        min_distances, max_distances = box_distance_bounds(
            low.T, high.T, point[:, None]
        )
        if not (may_have_weight & (min_distances <= reach))[:row].any():
            confirmed.append(candidates[row])
            is_exact &= distances_from(coords, point) > reach
            may_have_weight &= (
                max_distances + ball_radius
            ) * ROUNDING_SAFETY_FACTOR > cover_radius
    if len(candidates) == _MAX_COLLECTED_CELLS:
        # The last cell is also an upper bound for all cells that were not collected.
        may_have_weight[-1] = True
    return confirmed, (
        candidates[may_have_weight.argmax()] if may_have_weight.any() else None
    )
