"""Build r-nets, the dual of k-center: fix the radius and select enough well-separated centers to cover all points."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambit.arguments import require_positive
from ambit.functions.geometry import distance, aggregate_elementwise
from ambit.functions.grid import CELL_MARGIN, Grid, grid_cell
from ambit.kernels.arrays import distances_from, to_matrix
from ambit.operators.arrow import spread_groups
from ambit.operators.spatial.nearest import with_nearest
from ambit.operators.spatial.points import (
    get_dimension,
    get_grid_dimension,
    with_dimension,
)
from ambit.scratch import checkpointed

# Candidate centers come from one point per small cell, which bounds the rows per tile at any density.
_CELLS_PER_RADIUS = 8
_CELLS_PER_TILE = 2**18


def radius_cover(points: DataFrame, radius: float) -> DataFrame:
    """Assign every point to a ``center_id`` within ``radius``. Centers are more than ``radius`` apart."""
    return _with_nearest_center(points, separated_centers(points, radius))


def separated_centers(points: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart such that every point is within ``radius`` of one.

    Tiles propose centers in parallel, and conflicts across tile boundaries are resolved by keeping
    the smaller id. The few points left uncovered are reprocessed with different tile boundaries.
    """
    require_positive(radius=radius)
    pending = with_dimension(
        points.select("point_id", "vec"), get_grid_dimension(points)
    )
    center_batches = []
    while True:
        center_batches.append(
            checkpointed(
                _drop_conflicting_centers(
                    checkpointed(
                        _propose_centers(pending, radius, len(center_batches))
                    ),
                    radius,
                )
            )
        )
        uncovered = _with_nearest_center(pending, center_batches[-1]).where(
            F.col("distance") > radius
        )
        pending = checkpointed(uncovered.select(pending.columns))
        if not pending.count():
            return functools.reduce(DataFrame.union, center_batches)


def _propose_centers(points: DataFrame, radius: float, iteration: int) -> DataFrame:
    dimension = get_dimension(points)
    cell_size = radius / _CELLS_PER_RADIUS
    first_per_cell = points.groupBy(grid_cell("vec", cell_size, dimension)).agg(
        F.min("point_id").alias("point_id"),
        aggregate_elementwise("min_by", "vec", dimension, by="point_id").alias("vec"),
    )
    tile_scale = 2 ** -(iteration / math.pi % 1)
    tile = grid_cell(
        "vec", tile_scale * cell_size * _CELLS_PER_TILE ** (1 / dimension), dimension
    ).alias("tile")
    return _select_centers_by_sweep(
        spread_groups(first_per_cell.select("point_id", "vec", tile), ["tile"]),
        radius,
        points.schema,
    )


def _select_centers_by_sweep(
    groups: GroupedData, radius: float, schema: StructType
) -> DataFrame:
    """Sweep each group along the first axis, greedily selecting points not covered by an earlier center."""

    def select_centers(table: pa.Table) -> pa.Table:
        coords = to_matrix(table["vec"])
        order = np.lexsort([table["point_id"].to_numpy(), coords[:, 0]])
        coords = coords[order]
        uncovered = np.ones(len(order), dtype=bool)
        window_ends = np.searchsorted(
            coords[:, 0], coords[:, 0] + radius * CELL_MARGIN, side="right"
        )
        for row, end in enumerate(window_ends):
            if uncovered[row]:
                uncovered[row + 1 : end] &= (
                    distances_from(coords[row + 1 : end], coords[row]) > radius
                )
        return table.select(["point_id", "vec"]).take(order[uncovered])

    return groups.applyInArrow(select_centers, schema)


def _drop_conflicting_centers(candidates: DataFrame, radius: float) -> DataFrame:
    """Drop candidates within ``radius`` of another candidate with a smaller id.

    Candidates from the same tile are already separated, so the join fan-out per cell is small.
    """
    grid = Grid(2 * radius, get_dimension(candidates))
    binned = candidates.withColumn("cell", grid.cell())
    neighbors = binned.withColumn("cell", grid.cells_around("cell", radius)).toDF(
        "rival_id", "rival", "near"
    )
    has_conflict = F.expr("cell = near AND rival_id < point_id") & (
        distance("vec", "rival", grid.dimension) <= radius
    )
    return binned.join(neighbors.hint("merge"), has_conflict, "left_anti").drop("cell")


def _with_nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    return with_nearest(
        points, centers.withColumnRenamed("point_id", "center_id"), "center_id"
    )
