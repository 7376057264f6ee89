"""k-center on a grid summary: a 4-approximation with exactly k centers.

The summary has one weighted row per occupied cell, and the cell count certifies its accuracy. The
optimal k balls can intersect only a bounded number of cells of a given size. If the points occupy
more cells than that, the optimal objective must be large relative to a cell, so moving points
within their cells adds little error. The summary's size depends on k but not on the number of
points, and summaries are mergeable, so they suit both streams and tables with very many outliers.
The summary is stored as a DataFrame because it can be large with many centers or dimensions.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import validate_clustering_params
from ambit.functions.geometry import aggregate_elementwise
from ambit.functions.grid import grid_cell
from ambit.kernels.arrays import MAX_DISTANCE, to_matrix
from ambit.kernels.covering import cover_greedily
from ambit.limits import collect_if_within_limit, get_limits
from ambit.operators.clustering.centers import build_center_table
from ambit.operators.clustering.cover import greedy_cover
from ambit.operators.ranking import nth_row
from ambit.operators.spatial.points import (
    get_dimension,
    distinct_locations,
    get_weight_column,
    with_dimension,
)
from ambit.scratch import cached, checkpointed

CELL_COLUMNS = ("point_id", "vec", "weight", "low", "high")

# With cell diagonal D and optimal objective R, every non-outlier is within 3.06 R + 4.06 D of a
# selected center. That is at most 4 R for diagonals up to this fraction of R.
_DIAGONAL_PER_OBJECTIVE = 0.23
# Cell sides are powers of two, so the grids nest. These bounds are the exponent range of a double.
_FINEST_LEVEL, _COARSEST_LEVEL = -1074, 1023


class GridSummary(NamedTuple):
    """Grid cells of side ``2 ** level``, each with its first point, total ``weight`` and bounding box."""

    cells: DataFrame
    level: int
    weight: int


def points_to_cells(points: DataFrame) -> DataFrame:
    """Convert each point to a single-point cell."""
    return points.select(
        "point_id", "vec", get_weight_column(points), "vec", "vec"
    ).toDF(*CELL_COLUMNS)


def summarize_on_grid(
    cells: DataFrame, k: int, z: int, spare_weight: int = 0, level: int | None = None
) -> GridSummary:
    """Merge ``cells`` into at most :func:`max_summary_cells` cells on a grid fine enough for ``k`` centers.

    Each of the ``z`` outliers may have its own cell in the summary. Alternatively, the lightest
    cells, up to a total of ``spare_weight``, are dropped as outliers immediately. ``level`` is the
    initial grid level. Only refining the grid rescans the input, which should be cached.
    """
    dimension = get_dimension(cells)
    max_cells = max_summary_cells(k, z, dimension)
    level = _COARSEST_LEVEL if level is None else level
    while True:
        merged = _merge(cells, level, dimension)
        weights, counts, extents = _required_cell_histogram(merged, spare_weight)
        n_required = int(counts.sum())
        max_extent = extents.max(initial=0.0)
        if n_required > max_cells:
            cells = checkpointed(merged)
            level = _COARSEST_LEVEL
        elif n_required * 2**dimension > max_cells or max_extent == 0:
            break
        else:
            # Halving the side multiplies the cell count by at most 2^d, as does skipping directly
            # to the side of the largest bounding box. Neither step can exceed max_cells.
            n_halvings = ((max_cells // n_required).bit_length() - 1) // dimension
            level = max(
                min(level, math.frexp(max_extent)[1] + 1) - n_halvings, _FINEST_LEVEL
            )
    if spare_weight and n_required:
        [cutoff_id] = nth_row(
            merged.where(f"weight = {weights[-1]}").select("point_id"), int(counts[-1])
        )
        merged = merged.where(
            f"weight > {weights[-1]} OR (weight = {weights[-1]} AND point_id <= {cutoff_id})"
        )
    return GridSummary(
        with_dimension(checkpointed(merged), dimension), level, int(weights @ counts)
    )


def max_summary_cells(k: int, z: int, dimension: int) -> int:
    """Return the summary size limit: 2^d times the cell count that certifies a grid as fine enough."""
    cells_per_diameter = 2 * math.sqrt(dimension) / _DIAGONAL_PER_OBJECTIVE + 2
    # Cap the exponent: at 16 dimensions the limit already exceeds any table's row count.
    return 2**dimension * (k * math.ceil(cells_per_diameter ** min(dimension, 16)) + z)


def select_summary_centers(summary: GridSummary, k: int, z: int) -> list[dict]:
    """Return the ``point_id`` and ``vec`` of ``k`` centers, allowing outliers of total weight ``z``.

    The centers of the minimum-radius greedy cover come first, followed by the heaviest remaining
    cells. With fewer than ``k`` cells, there is one center per cell.
    """
    weight_order = [F.desc("weight"), "point_id"]
    selected_cells = summary.cells.orderBy(weight_order).take(k)
    if summary.weight - sum(cell.weight for cell in selected_cells) > z:
        midpoints = summary.cells.selectExpr(
            "point_id", "zip_with(low, high, (a, b) -> a / 2 + b / 2) AS vec", "weight"
        )
        center_ids = _find_min_radius_cover(
            with_dimension(midpoints, get_dimension(summary.cells)), k, z
        )
        selected_cells = summary.cells.orderBy(
            ~F.col("point_id").isin(center_ids), *weight_order
        ).take(k)
    return [{"point_id": cell.point_id, "vec": cell.vec} for cell in selected_cells]


def kcenter_many_outliers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Select exactly ``k`` centers, or one per location if fewer, when ``z`` is too large for a coreset.

    All but ``2 z`` points lie within four times the optimal objective for ``z`` outliers.
    """
    validate_clustering_params(k, z)
    with cached(points):
        centers = select_summary_centers(
            summarize_on_grid(points_to_cells(points), k, 0, spare_weight=z), k, z
        )
    if len(centers) < k:
        fallback_rows = (
            distinct_locations(points)
            .select("point_id", "vec")
            .orderBy("point_id")
            .take(2 * k)
        )
        selected_vecs = [center["vec"] for center in centers]
        centers += [
            row.asDict() for row in fallback_rows if row.vec not in selected_vecs
        ]
    return build_center_table(points, centers[:k])


def _required_cell_histogram(
    cells: DataFrame, spare_weight: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a weight histogram of the smallest non-empty cell set that omits at most ``spare_weight``.

    Return the distinct weights in descending order, with the cell count and longest side for each.
    A total weight of n has fewer than sqrt(2n) distinct weights, which bounds the rows collected.
    """
    extent = F.expr("array_max(zip_with(low, high, (a, b) -> b - a))")
    histogram = (
        cells.groupBy("weight")
        .agg(F.count("*"), F.max(extent))
        .toArrow()
        .sort_by([("weight", "descending")])
    )
    weights, counts, extents = (column.to_numpy() for column in histogram)
    totals = weights * counts
    remaining_weight = max(totals.sum() - spare_weight, 1) - (totals.cumsum() - totals)
    is_required = remaining_weight > 0
    return (
        weights[is_required],
        np.minimum(counts, -(-remaining_weight // weights))[is_required],
        extents[is_required],
    )


def _find_min_radius_cover(points: DataFrame, k: int, z: int) -> list[int]:
    """Return the center ids of a greedy cover whose radius is at most 2% above a failing radius, and hence the optimum."""
    corners = points.agg(
        *(
            aggregate_elementwise(agg_name, "vec", get_dimension(points))
            for agg_name in ("min", "max")
        )
    ).first()
    cover_fn = _make_greedy_cover_fn(points, k)
    best_ids = []
    lower_radius = 0.0
    upper_radius = min(math.dist(*corners), MAX_DISTANCE)
    shrink_factor = 8.0
    while upper_radius > max(1.02 * lower_radius, sys.float_info.min):
        radius = (
            math.sqrt(lower_radius) * math.sqrt(upper_radius)
            if lower_radius
            else max(upper_radius / shrink_factor, sys.float_info.min)
        )
        center_ids, uncovered_weight = cover_fn(radius)
        if uncovered_weight > z:
            lower_radius = radius
        else:
            best_ids = center_ids
            upper_radius = radius
            shrink_factor = 2 * shrink_factor
    return best_ids


def _make_greedy_cover_fn(
    points: DataFrame, k: int
) -> Callable[[float], tuple[list[int], int]]:
    """Build a function that maps a radius to its greedy center ids and uncovered weight.

    The in-memory and distributed implementations select the same centers.
    """
    local_points = collect_if_within_limit(
        points, get_limits(points).for_dimension(get_dimension(points)).broadcast_rows
    )

    def cover_in_memory(radius: float) -> tuple[list[int], int]:
        ids, vec, weights = local_points.sort_by("point_id")
        center_indices, uncovered_weight = cover_greedily(
            to_matrix(vec), weights.to_numpy(), k, radius, 3 * radius
        )
        return ids.take(center_indices).to_pylist(), uncovered_weight

    def cover_distributed(radius: float) -> tuple[list[int], int]:
        centers = greedy_cover(points, k, radius).collect()
        return [center.point_id for center in centers], min(
            center.uncovered_weight for center in centers
        )

    return cover_distributed if local_points is None else cover_in_memory


def _merge(cells: DataFrame, level: int, dimension: int) -> DataFrame:
    merged = cells.groupBy(grid_cell("vec", 2.0**level, dimension)).agg(
        F.min("point_id").alias("point_id"),
        aggregate_elementwise("min_by", "vec", dimension, by="point_id").alias("vec"),
        F.sum("weight").alias("weight"),
        aggregate_elementwise("min", "low", dimension).alias("low"),
        aggregate_elementwise("max", "high", dimension).alias("high"),
    )
    return merged.select(*CELL_COLUMNS)
