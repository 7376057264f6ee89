"""Ball weights for a greedy cover: exact for viable candidates, and upper bounds for pruned ones."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.geometry import find_first_within_radius
from ambit.kernels.arrays import (
    distances_from,
    group_values_by_row,
    to_matrix,
    with_columns,
)
from ambit.limits import collect_sample, collect_if_within_limit, get_limits
from ambit.operators.arrow import map_chunks, cogroup_by_tile, extend_schema
from ambit.operators.spatial.balls import (
    compute_ball_weights,
    with_ball_weights_broadcast,
)
from ambit.operators.spatial.points import get_dimension, with_dimension
from ambit.operators.spatial.tiles import Tiling, tile_counted
from ambit.scratch import checkpointed

_WEIGHTS = ["ball_weight"]
# Tiles are much smaller than a task, because the gap between a ball's bounds is the weight of its
# boundary tiles. The tile count is this factor times the square root of the location count.
_TILES_PER_ROOT = 16
_COARSE_LEVELS = (2**9, 2**13)
_SCOUTS = 1024
_MOST_MARKS = 64


class _PruningBound(NamedTuple):
    """The minimum ``weight`` a ball within ``reach`` of ``place`` needs to remain a candidate."""

    place: np.ndarray
    reach: float
    weight: int


class BallWeightCalculator:
    """Recomputes ball weights over the same cached ``locations`` as more of them become covered.

    Uncovered points are broadcast if they fit within the broadcast limit. Otherwise, the locations
    are tiled once. Tile totals then give lower and upper bounds for every ball, and the best balls
    in a small sample set the pruning thresholds. Only balls that may reach those thresholds are
    joined with their boundary tiles.
    """

    def __init__(self, locations: DataFrame):
        self._dimension = get_dimension(locations)
        self.locations = locations
        self._tiling: Tiling | None = None
        self._scouts: np.ndarray | None = None

    def weigh(
        self, is_uncovered: Column | None, radius: float, reach: float, n_centers: int
    ) -> DataFrame:
        """Return ``point_id``, ``vec``, the uncovered ``ball_weight`` and ``is_exact`` (false for an upper bound).

        The heaviest ball is always exact. The rest of the top ``n_centers`` local maxima within ``reach``
        are usually exact too. If ``is_uncovered`` is ``None``, all points are treated as uncovered.
        """
        broadcast_limit = (
            get_limits(self.locations).for_dimension(self._dimension).broadcast_rows
        )
        points = self.locations.selectExpr("point_id", "vec", "weight AS ball_weight")
        has_uncovered_weight = (F.col("ball_weight") > 0) & F.lit(
            True if is_uncovered is None else is_uncovered
        )
        tiling = self._tiling and self._open_tiles(has_uncovered_weight, is_uncovered)
        if tiling is None or tiling.sizes.sum() <= broadcast_limit:
            if (
                local_points := collect_if_within_limit(
                    points.where(has_uncovered_weight).drop("point_id"), broadcast_limit
                )
            ) is not None:
                return with_ball_weights_broadcast(
                    points.drop(*_WEIGHTS), local_points, radius
                ).withColumn("is_exact", F.lit(True))
            n_points = points.count()
            self._tiling = tile_counted(
                points, n_points, _WEIGHTS, _TILES_PER_ROOT * math.isqrt(n_points)
            )
            self._scouts = to_matrix(
                collect_sample(points, ["point_id"], _SCOUTS, n_points)["vec"]
            )
            tiling = self._open_tiles(has_uncovered_weight, is_uncovered)
        pruning_bounds = _compute_pruning_bounds(
            self._scouts, tiling, radius, reach, n_centers
        )
        routed = checkpointed(
            _prune_and_route_candidates(
                self._tiling.residents.select("point_id", "vec"),
                tiling,
                radius,
                pruning_bounds,
            )
        )
        return with_dimension(
            _with_rims(routed, tiling.for_tasks(), radius), self._dimension
        )

    def _open_tiles(
        self, has_uncovered_weight: Column, is_uncovered: Column | None
    ) -> Tiling:
        return (
            self._tiling
            if is_uncovered is None
            else self._tiling.where(has_uncovered_weight, _WEIGHTS)
        )


def _compute_pruning_bounds(
    sample_coords: np.ndarray,
    tiling: Tiling,
    radius: float,
    reach: float,
    n_centers: int,
) -> list[_PruningBound]:
    """Compute pruning bounds in one scan, from the top-scoring sample points more than ``reach`` apart."""
    scores = sum(tiling.boxes.ball_bounds(sample_coords, radius))[:, 0]
    selected_coords = []
    while len(selected_coords) < min(n_centers, _MOST_MARKS) and scores.any():
        selected_coords.append(sample_coords[scores.argmax()])
        scores[distances_from(sample_coords, selected_coords[-1]) <= reach] = 0
    weights = dict(
        tiling.residents.groupBy(
            find_first_within_radius("vec", selected_coords, radius)
        )
        .sum(*_WEIGHTS)
        .collect()
    )
    local_bounds = [
        _PruningBound(point, reach, weights.get(position, 0))
        for position, point in enumerate(selected_coords, 1)
    ]
    # With one bound per requested center, the lowest bound also applies to the rest of the table.
    global_bounds = (
        [min(local_bounds, key=lambda bound: bound.weight)._replace(reach=np.inf)]
        if len(local_bounds) == n_centers
        else []
    )
    return local_bounds + global_bounds


def _prune_and_route_candidates(
    candidates: DataFrame,
    tiling: Tiling,
    radius: float,
    pruning_bounds: list[_PruningBound],
) -> DataFrame:
    """Add each viable ball's weight from fully contained tiles, and list its boundary tiles in ``_rim``.

    Pruned balls get an upper bound instead. Pruning runs coarse to fine: a few large bounding boxes
    eliminate most balls, and only the rest are checked against smaller ones.
    """
    n_tiles = len(tiling.sizes)
    task_boxes = tiling.for_tasks().boxes
    levels = [
        tiling.boxes.coarsened(n)
        for n in (*_COARSE_LEVELS, n_tiles)
        if n == n_tiles or 4 * n <= n_tiles
    ]

    def route_chunk(table: pa.Table) -> pa.Table:
        coords, active_rows = to_matrix(table["vec"]), np.arange(table.num_rows)
        thresholds, lower, upper = np.zeros((3, table.num_rows), dtype=np.int64)
        for point, reach, weight in pruning_bounds:
            thresholds = np.maximum(
                thresholds, weight * (distances_from(coords, point) <= reach)
            )
        for boxes in levels:
            lower[active_rows], upper[active_rows] = (
                bound[:, 0] for bound in boxes.ball_bounds(coords[active_rows], radius)
            )
            active_rows = active_rows[
                (upper[active_rows] > lower[active_rows])
                & (upper[active_rows] >= thresholds[active_rows])
            ]
        interior_weights = np.zeros((len(active_rows), 1), dtype=np.int64)
        intersections = task_boxes.cut_by_balls(
            coords[active_rows], radius, interior_weights
        )
        boundary_tiles = group_values_by_row(
            ((active_rows[indices], tiles) for indices, tiles in intersections),
            table.num_rows,
        )
        lower[active_rows] = upper[active_rows] = interior_weights[:, 0]
        return with_columns(
            table, ball_weight=upper, is_exact=upper == lower, _rim=boundary_tiles
        )

    schema = extend_schema(
        candidates, "ball_weight bigint, is_exact boolean, _rim array<bigint>"
    )
    return map_chunks(candidates, route_chunk, schema)


def _with_rims(routed: DataFrame, tiling: Tiling, radius: float) -> DataFrame:
    queries = routed.select("point_id", "vec", F.explode("_rim").alias("_tile"))
    interior_weights = routed.where("size(_rim) > 0").select(
        "point_id", "vec", "ball_weight"
    )
    boundary_weights = cogroup_by_tile(
        queries,
        tiling.residents.drop("point_id"),
        lambda query_batch, tile_points: compute_ball_weights(
            query_batch, tile_points, radius, _WEIGHTS
        ),
        interior_weights.schema,
        tiling.group_rows,
    )
    total_weights = (
        interior_weights.union(boundary_weights)
        .groupBy("point_id", "vec")
        .agg(F.sum("ball_weight"), F.lit(True))
    )
    return routed.where("size(_rim) = 0").drop("_rim").union(total_weights)
