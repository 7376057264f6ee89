"""Single-linkage clustering: connected components of points linked within a distance threshold."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_positive
from ambit.functions.geometry import min_box_distance, distance, aggregate_elementwise
from ambit.functions.grid import Grid
from ambit.operators.graph import with_component
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.nearest import with_nearest
from ambit.operators.spatial.points import (
    get_grid_dimension,
    get_weight_column,
    with_dimension,
)
from ambit.scratch import checkpointed

# Linked cells are at most two apart per axis, so cell indices modulo this value are unique among a cell's neighbors.
_COLORS_PER_AXIS = 5


def connected_regions(points: DataFrame, radius: float) -> DataFrame:
    """Label each point with its ``region_id``, ``region_points`` and ``region_weight``.

    Points within ``radius`` of each other are linked, and a region's id is its smallest point id.
    Point-level edges are never materialized: all points in a grid cell with diagonal ``radius``
    are already linked, so the graph has one node per cell and one edge per pair of neighboring
    cells with at least one link between them.
    """
    require_positive(radius=radius)
    grid = Grid.with_diagonal(radius, get_grid_dimension(points))
    cell_points = points.select(
        "point_id",
        "vec",
        get_weight_column(points).alias("weight"),
        grid.cell().alias("cell"),
    )
    cells = checkpointed(_summarize_cells(cell_points, grid.dimension))
    components = checkpointed(
        with_component(
            cells.drop("shape"), _build_cell_edges(cell_points, cells, grid, radius)
        )
    )

    regions = components.groupBy("component").agg(
        F.min("node").alias("region_id"),
        F.sum("n_points").alias("region_points"),
        F.sum("weight").alias("region_weight"),
    )
    n_cells = cells.count()
    cell_regions = lookup_join(
        components.select("cell", "component"),
        regions,
        ["component"],
        lookup_rows=n_cells,
    )
    labelled = lookup_join(
        cell_points.select("point_id", "cell"),
        cell_regions,
        ["cell"],
        lookup_rows=n_cells,
    )
    return labelled.select("point_id", "region_id", "region_points", "region_weight")


def _summarize_cells(cell_points: DataFrame, dimension: int) -> DataFrame:
    """Aggregate each cell's ``node`` id, totals and ``shape`` (bounding box and extreme points per axis)."""
    extreme_points = (
        aggregate_elementwise(agg_name, "vec", dimension, by=f"vec[{axis}]")
        for axis in range(dimension)
        for agg_name in ("min_by", "max_by")
    )
    return cell_points.groupBy("cell").agg(
        F.min("point_id").alias("node"),
        F.count("*").alias("n_points"),
        F.sum("weight").alias("weight"),
        F.struct(
            aggregate_elementwise("min", "vec", dimension).alias("low"),
            aggregate_elementwise("max", "vec", dimension).alias("high"),
            F.array(*extreme_points).alias("outermost"),
        ).alias("shape"),
    )


def _build_cell_edges(
    cell_points: DataFrame, cells: DataFrame, grid: Grid, radius: float
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all linked cells.

    Bounding boxes prune most unlinked pairs, and extreme points confirm most links. Only the
    remaining uncertain pairs require checking all of their points.
    """
    sources = cells.selectExpr("cell", "node AS a", "shape AS own").withColumn(
        "next", grid.cells_ahead("cell", radius)
    )
    pairs = sources.join(
        cells.selectExpr("cell AS next", "node AS b", "shape AS other").hint("merge"),
        "next",
    )
    indices = itertools.product(range(2 * grid.dimension), repeat=2)
    min_dist = F.least(
        *(
            distance(f"own.outermost[{i}]", f"other.outermost[{j}]", grid.dimension)
            for i, j in indices
        )
    )
    candidates = pairs.where(min_box_distance("own", "other", grid.dimension) <= radius)
    neighbors = checkpointed(
        candidates.select(
            "cell", "next", "a", "b", (min_dist <= radius).alias("linked")
        )
    )

    confirmed_edges = neighbors.where("linked").select("a", "b")
    uncertain_pairs = checkpointed(
        _drop_transitive_pairs(neighbors.where("NOT linked"), confirmed_edges)
    )
    return confirmed_edges.union(
        _resolve_uncertain_pairs(cell_points, uncertain_pairs, grid.dimension, radius)
    )


def _drop_transitive_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop pairs already connected through a common neighbor. In dense areas this removes nearly all pairs."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    adjacency = symmetric_edges.groupBy("a").agg(F.collect_list("b"))
    joined = pairs.join(adjacency.toDF("a", "around_a"), "a", "left").join(
        adjacency.toDF("b", "around_b"), "b", "left"
    )
    return joined.where("arrays_overlap(around_a, around_b) IS NOT TRUE").select(
        pairs.columns
    )


def _resolve_uncertain_pairs(
    cell_points: DataFrame, pairs: DataFrame, dimension: int, radius: float
) -> DataFrame:
    """Return the linked pairs, using an exact nearest-neighbor search from each point of one cell to the other.

    The cell's color is appended as an extra coordinate to prevent matches in a third cell.
    """

    def with_color_coordinate(df: DataFrame, node_col: str, cell_col: str) -> DataFrame:
        vec = F.array_append("vec", _cell_color(cell_col, dimension) * (2.0 * radius))
        return with_dimension(df.select(node_col, vec.alias("vec")), dimension + 1)

    n_pairs = pairs.count()
    if n_pairs == 0:
        return pairs.select("a", "b")
    queries = lookup_join(
        cell_points, pairs.select("cell", "next", "a"), ["cell"], lookup_rows=n_pairs
    )
    targets = lookup_join(
        cell_points,
        pairs.selectExpr("next AS cell", "b").distinct(),
        ["cell"],
        lookup_rows=n_pairs,
    )
    nearest = with_nearest(
        with_color_coordinate(queries, "a", "next"),
        with_color_coordinate(targets, "b", "cell"),
        "b",
    )
    return nearest.where(F.col("distance") <= radius).select("a", "b").distinct()


def _cell_color(cell: str, dimension: int) -> Column:
    return sum(
        F.pmod(F.col(cell)[axis], F.lit(_COLORS_PER_AXIS)) * _COLORS_PER_AXIS**axis
        for axis in range(dimension)
    )
