"""Spatial partitioning for distance joins whose smaller side is still too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.functions.geometry import aggregate_elementwise
from ambit.kernels.arrays import to_matrix, with_columns
from ambit.kernels.boxes import BoundingBoxTree, build_kd_splits, assign_leaves
from ambit.limits import collect_sample, get_limits, estimate_task_count
from ambit.operators.arrow import TASKS_PER_CORE, map_chunks, extend_schema
from ambit.operators.spatial.points import get_dimension, with_dimension
from ambit.scratch import cached, checkpointed

_SAMPLES_PER_TILE = 32
_SAMPLES_PER_FINE_TILE = 4
# Caps the sample and the tile statistics, both of which are collected to the driver: 65,536 tiles in 2D.
_MAX_SAMPLED_COORDINATES = 2**22


@dataclass(frozen=True)
class Tiling:
    """A point table partitioned into tiles with roughly equal point counts.

    Splits are placed at sample medians, so dense areas get many small tiles and sparse areas
    a few large ones. Bounding boxes are computed from the full table, so they cover every point.
    """

    residents: DataFrame
    """The points with their assigned ``_tile``."""

    boxes: BoundingBoxTree
    """Each tile's bounding box and weight totals, used to route queries."""

    sizes: np.ndarray
    """The number of points in each tile."""

    group_rows: int
    """The maximum number of points, and of queries, that one task may hold."""

    axes: np.ndarray
    cuts: np.ndarray

    def with_home_tile(self, queries: DataFrame) -> DataFrame:
        """Add the ``_tile`` containing each query, or an adjacent non-empty tile if that one is empty."""
        non_empty = np.flatnonzero(self.sizes)
        next_indices = np.searchsorted(non_empty, np.arange(len(self.sizes)))
        return _with_tile(
            queries, self.axes, self.cuts, non_empty.take(next_indices, mode="clip")
        )

    def where(self, condition: Column, weights: Sequence[str]) -> Tiling:
        """Filter the points by ``condition`` and recompute tile statistics, keeping the same splits."""
        return _build_tiling_with_stats(
            self.residents.where(condition),
            weights,
            self.group_rows,
            self.axes,
            self.cuts,
        )

    def for_tasks(self) -> Tiling:
        """Merge fine-grained tiles into task-sized tiles."""
        target_tiles = _target_tile_count(
            self.residents, int(self.sizes.sum()), self.group_rows
        )
        n_tiles = min(2 ** math.ceil(math.log2(target_tiles)), len(self.sizes))
        tiled_points = self.residents.withColumn(
            "_tile", F.expr(f"_tile DIV {len(self.sizes) // n_tiles}")
        )
        boxes = self.boxes.coarsened(n_tiles)
        sizes = self.sizes.reshape(n_tiles, -1).sum(axis=1)
        return Tiling(
            tiled_points,
            boxes,
            sizes,
            self.group_rows,
            self.axes[:n_tiles],
            self.cuts[:n_tiles],
        )


def build_tiling(points: DataFrame, weights: Sequence[str] = ()) -> Tiling:
    """Partition a non-empty table of distinct locations into tiles, summing the ``weights`` columns per tile."""
    with cached(points):
        return tile_counted(points, points.count(), weights)


def tile_counted(
    points: DataFrame, n_points: int, weights: Sequence[str], least_tiles: int = 1
) -> Tiling:
    """Like :func:`build_tiling`, for a table that is cheap to scan and has a known row count."""
    dimension = get_dimension(points)
    task_rows = get_limits(points).for_dimension(dimension).task_rows
    axes, splits = _choose_splits(
        points, n_points, _target_tile_count(points, n_points, task_rows), least_tiles
    )
    tiled_points = checkpointed(
        _with_tile(points, axes, splits, np.arange(len(splits)))
    )
    return _build_tiling_with_stats(
        with_dimension(tiled_points, dimension), weights, task_rows, axes, splits
    )


def _build_tiling_with_stats(
    tiled_points: DataFrame,
    weights: Sequence[str],
    task_rows: int,
    axes: np.ndarray,
    splits: np.ndarray,
) -> Tiling:
    dimension = get_dimension(tiled_points)
    stats_df = tiled_points.groupBy("_tile").agg(
        F.count("*").alias("size"),
        aggregate_elementwise("min", "vec", dimension).alias("low"),
        aggregate_elementwise("max", "vec", dimension).alias("high"),
        F.array(*map(F.sum, weights)).cast("array<bigint>").alias("totals"),
    )
    stats = stats_df.toArrow()

    def fill_empty_tiles(values: np.ndarray, fill_value: float) -> np.ndarray:
        filled = np.full(
            (len(splits), *values.shape[1:]), fill_value, dtype=values.dtype
        )
        filled[stats["_tile"].to_numpy()] = values
        return filled

    empty_box = {"low": np.inf, "high": -np.inf, "totals": 0}
    boxes = BoundingBoxTree(
        **{
            name: fill_empty_tiles(to_matrix(stats[name]), value)
            for name, value in empty_box.items()
        }
    )
    return Tiling(
        tiled_points,
        boxes,
        fill_empty_tiles(stats["size"].to_numpy(), 0),
        task_rows,
        axes,
        splits,
    )


def with_query_id(queries: DataFrame) -> DataFrame:
    """Checkpoint ``queries`` with a unique ``_query`` id, the key for merging partial results."""
    return checkpointed(queries.withColumn("_query", F.monotonically_increasing_id()))


def _target_tile_count(points: DataFrame, n_points: int, task_rows: int) -> float:
    """Return a tile count that saturates the cluster and keeps each tile within about half of ``task_rows``."""
    return max(
        estimate_task_count(points, n_points, TASKS_PER_CORE), 2 * n_points / task_rows
    )


def _choose_splits(
    points: DataFrame, n_points: int, task_tiles: float, least_tiles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Choose k-d tree split axes and values from a sample.

    Only the task-sized tiles need to be balanced, so finer tiles add little to the sample size.
    """
    max_tiles = min(
        n_points,
        max(1, _MAX_SAMPLED_COORDINATES // (_SAMPLES_PER_TILE * get_dimension(points))),
    )
    task_depth, fine_depth = (
        min(math.ceil(math.log2(n)), int(math.log2(max_tiles)))
        for n in (task_tiles, least_tiles)
    )
    depth = max(task_depth, fine_depth)
    sample_size = max(
        _SAMPLES_PER_TILE * 2**task_depth, _SAMPLES_PER_FINE_TILE * 2**depth
    )
    sample = collect_sample(points.select("vec"), ["vec"], sample_size, n_points)
    return build_kd_splits(to_matrix(sample["vec"]), depth)[1:]


def _with_tile(
    df: DataFrame, axes: np.ndarray, splits: np.ndarray, leaf_to_tile: np.ndarray
) -> DataFrame:
    def assign_tiles(table: pa.Table) -> pa.Table:
        return with_columns(
            table,
            _tile=leaf_to_tile[assign_leaves(to_matrix(table["vec"]), axes, splits)],
        )

    return map_chunks(df, assign_tiles, extend_schema(df, "_tile bigint"))
