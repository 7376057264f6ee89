"""Sum the weights within a radius of each point without materializing the distance join's pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambit.arguments import require_at_least, require_positive
from ambit.functions.geometry import distance
from ambit.functions.grid import Grid
from ambit.kernels.arrays import group_values_by_row, to_matrix, with_columns
from ambit.kernels.boxes import WeightedKDTree
from ambit.limits import collect_if_within_limit, get_limits, estimate_task_count
from ambit.operators.arrow import map_chunks, cogroup_by_tile, extend_schema
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import (
    common_dimension,
    get_grid_dimension,
    get_weight_column,
    with_dimension,
)
from ambit.operators.spatial.tiles import build_tiling, with_query_id
from ambit.scratch import checkpointed


def with_ball_weights(
    queries: DataFrame,
    points: DataFrame,
    radius: float,
    weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the exact total weight of the ``points`` within ``radius`` of each query.

    ``weights`` maps each new column to an integer expression over ``points``; the default is a single
    ``ball_weight`` column. Points are broadcast if they fit the broadcast limit, and partitioned
    into tiles otherwise. A tile fully inside a query's ball contributes its precomputed total, so
    the query is routed only to tiles that intersect the ball's boundary.
    """
    require_at_least(0, radius=radius)
    weights = weights or {"ball_weight": get_weight_column(points)}
    weight_cols = list(weights)
    points = points.select(
        "vec", *(value.cast("bigint").alias(name) for name, value in weights.items())
    )
    limits = get_limits(points).for_dimension(common_dimension(queries, points))
    collected_points = collect_if_within_limit(points, limits.broadcast_rows)
    if collected_points is None:
        return _ball_weights_in_tiles(queries, points, radius, weight_cols)
    return with_ball_weights_broadcast(queries, collected_points, radius)


def with_ball_weights_broadcast(
    queries: DataFrame, points: pa.Table, radius: float
) -> DataFrame:
    """Compute :func:`with_ball_weights` against a bounded in-memory table of ``vec`` and weights."""
    weight_cols = points.drop_columns("vec").column_names
    if points.num_rows == 0:
        return queries.withColumns(dict.fromkeys(weight_cols, F.lit(0).cast("bigint")))
    tree = _build_point_index(points, weight_cols)
    return map_chunks(
        queries,
        lambda table: _query_ball_weights(table, tree, radius, weight_cols),
        _output_schema(queries, weight_cols),
    )


def compute_ball_weights(
    queries: pa.Table, points: pa.Table, radius: float, weight_cols: Sequence[str]
) -> pa.Table:
    """Add the sums of ``weight_cols`` over the points within ``radius`` of each query, in a single task."""
    return _query_ball_weights(
        queries, _build_point_index(points, weight_cols), radius, weight_cols
    )


def with_covered(points: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Add a ``covered`` flag that is true if any of the ``centers`` lies within ``radius``."""
    with_counts = with_ball_weights(points, centers, radius, {"covered": F.lit(1)})
    return with_counts.withColumn("covered", F.col("covered") > 0)


def with_approx_ball_weight(
    points: DataFrame, radius: float, tolerance: float = 0.1
) -> DataFrame:
    """Add an approximate ``ball_weight`` bounded by the exact values at ``radius * (1 -/+ tolerance)``.

    Points are aggregated into grid cells whose diagonal is the allowed error. A ball then contains
    a bounded number of cells, so the cost stays linear regardless of point density.
    """
    require_positive(radius=radius, tolerance=tolerance)
    dimension = get_grid_dimension(points)
    binned = points.withColumn(
        "_cell", Grid.with_diagonal(tolerance * radius, dimension).cell()
    )
    midpoint = F.array(
        *(
            F.expr(f"min(vec[{axis}]) / 2 + max(vec[{axis}]) / 2")
            for axis in range(dimension)
        )
    )
    cell_totals = binned.groupBy("_cell").agg(
        midpoint.alias("vec"), F.sum(get_weight_column(points)).alias("weight")
    )
    cells = checkpointed(with_dimension(cell_totals, dimension))
    n_cells = cells.count()
    queries = cells.select("_cell", "vec").repartition(
        estimate_task_count(cells, n_cells), "_cell"
    )
    ball_weights = with_ball_weights(queries, cells, radius).drop("vec")
    return lookup_join(binned, ball_weights, ["_cell"], lookup_rows=n_cells).drop(
        "_cell"
    )


def isolated_points(
    points: DataFrame, radius: float, least_neighbors: int
) -> DataFrame:
    """Return points with fewer than ``least_neighbors`` others within ``radius``, with ``n_neighbors``.

    All points in a cell with diagonal ``radius`` are neighbors, so only points in sparse cells are
    candidates. Each point joins to a bounded number of candidates, even next to a dense cell.
    """
    require_positive(radius=radius, least_neighbors=least_neighbors)
    grid = Grid.with_diagonal(radius, get_grid_dimension(points))
    binned = points.select("point_id", "vec", grid.cell().alias("cell"))
    sparse_cells = (
        binned.groupBy("cell")
        .count()
        .where(F.col("count") <= least_neighbors)
        .select("cell")
    )
    candidates = lookup_join(binned, sparse_cells, ["cell"], "left_semi")
    search_cells = candidates.withColumn("cell", grid.cells_around("cell", radius))
    candidate_pairs = lookup_join(
        binned.toDF("other_id", "other", "cell"), search_cells, ["cell"]
    )
    return (
        candidate_pairs.where(distance("vec", "other", grid.dimension) <= radius)
        .groupBy("point_id", "vec")
        .agg((F.count("*") - 1).alias("n_neighbors"))
        .where(F.col("n_neighbors") < least_neighbors)
    )


def _output_schema(
    queries: DataFrame, weight_cols: Sequence[str], extra_ddl: str = ""
) -> StructType:
    return extend_schema(
        queries, ", ".join(f"{name} bigint" for name in weight_cols) + extra_ddl
    )


def _build_point_index(points: pa.Table, weight_cols: Sequence[str]) -> WeightedKDTree:
    return WeightedKDTree(
        to_matrix(points["vec"]),
        np.column_stack([points[name].to_numpy() for name in weight_cols]),
    )


def _query_ball_weights(
    queries: pa.Table, tree: WeightedKDTree, radius: float, weight_cols: Sequence[str]
) -> pa.Table:
    sums = tree.ball_sums(to_matrix(queries["vec"]), radius)
    return with_columns(queries, **dict(zip(weight_cols, sums.T)))


def _ball_weights_in_tiles(
    queries: DataFrame, points: DataFrame, radius: float, weight_cols: list[str]
) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    tiling = build_tiling(points.groupBy("vec").agg(*sum_exprs), weight_cols)
    boxes = tiling.boxes

    def route_queries(table: pa.Table) -> pa.Table:
        sums = np.zeros((table.num_rows, len(weight_cols)), dtype=np.int64)
        boundary_tiles = group_values_by_row(
            boxes.cut_by_balls(to_matrix(table["vec"]), radius, sums), table.num_rows
        )
        return with_columns(
            table, **dict(zip(weight_cols, sums.T)), _rim=boundary_tiles
        )

    routed = with_query_id(
        map_chunks(
            queries,
            route_queries,
            _output_schema(queries, weight_cols, ", _rim array<bigint>"),
        )
    )
    boundary_queries = routed.select("_query", "vec", F.explode("_rim").alias("_tile"))
    boundary_sums = cogroup_by_tile(
        boundary_queries,
        tiling.residents,
        lambda query_chunk, point_chunk: compute_ball_weights(
            query_chunk, point_chunk, radius, weight_cols
        ),
        _output_schema(boundary_queries.select("_query"), weight_cols),
        tiling.group_rows,
    )
    interior_sums = routed.select(
        "_query", *weight_cols, F.struct(*queries.columns).alias("_row")
    )
    partial_sums = interior_sums.unionByName(
        boundary_sums, allowMissingColumns=True
    ).groupBy("_query")
    return partial_sums.agg(
        F.first("_row", ignorenulls=True).alias("_row"), *sum_exprs
    ).select("_row.*", *weight_cols)
