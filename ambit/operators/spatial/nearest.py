"""Exact nearest-neighbor join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.functions.evaluation import evaluate_once
from ambit.functions.geometry import MAX_INLINE_COORDINATES, distances_to
from ambit.kernels.arrays import group_values_by_row, to_matrix, with_columns
from ambit.kernels.boxes import WeightedKDTree
from ambit.kernels.covering import find_unique_row_indices
from ambit.limits import collect_if_within_limit, get_limits
from ambit.operators.arrow import map_chunks, cogroup_by_tile, extend_schema
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import common_dimension, distinct_locations
from ambit.operators.spatial.tiles import build_tiling, with_query_id
from ambit.scratch import checkpointed


def with_nearest(
    points: DataFrame, targets: DataFrame, target_id: str, apart: bool = False
) -> DataFrame:
    """Add the integer ``target_id`` of each point's nearest target and the ``distance`` to it.

    Ties are broken by the smallest id, and the result is empty if there are no targets. With ``apart``,
    targets at the point's own location are excluded, and both columns are null if none remain.

    Targets within the broadcast limit are broadcast, so the points are not shuffled. Larger sets are
    partitioned into tiles; each point searches its own tile and any that could hold a closer target.
    """
    targets = targets.select(target_id, "vec")
    limits = get_limits(points).for_dimension(common_dimension(points, targets))
    collected_targets = collect_if_within_limit(targets, limits.broadcast_rows)
    if collected_targets is None:
        return _nearest_in_tiles(points, targets, target_id, apart)
    return with_nearest_broadcast(points, collected_targets, target_id, apart)


def with_nearest_broadcast(
    points: DataFrame, targets: pa.Table, target_id: str, apart: bool = False
) -> DataFrame:
    """Compute :func:`with_nearest` against a bounded in-memory table of targets."""
    id_type = "int" if targets[target_id].type == pa.int32() else "bigint"
    if targets.num_rows == 0:
        null_cols = {
            target_id: F.lit(None).cast(id_type),
            "distance": F.lit(None).cast("double"),
        }
        return points.withColumns(null_cols).where(F.lit(False))
    targets = targets.sort_by(target_id)
    targets = targets.take(find_unique_row_indices(to_matrix(targets["vec"])))
    ids = targets[target_id]
    target_coords = to_matrix(targets["vec"])
    if target_coords.size <= MAX_INLINE_COORDINATES and not apart:
        return _nearest_inline(
            points, ids.to_pylist(), target_coords, target_id, id_type
        )
    tree = WeightedKDTree(target_coords)
    return map_chunks(
        points,
        lambda table: _query_nearest(table, tree, ids, target_id, apart),
        extend_schema(points, f"{target_id} {id_type}, distance double"),
    )


def nearest_neighbor_spacing(points: DataFrame) -> DataFrame:
    """Return each point's duplicate count (``n_twins``) and its nearest neighbor at a different location.

    ``half_distance`` is the largest radius at which balls around the point and its neighbor do not
    overlap, so its minimum is a safe positive starting radius for a search.
    """
    locations = checkpointed(distinct_locations(points.select("point_id", "vec")))
    neighbors = locations.select(F.col("point_id").alias("neighbor_id"), "vec")
    nearest = with_nearest(
        locations.select("vec", "n_points"), neighbors, "neighbor_id", apart=True
    )
    return lookup_join(points.select("point_id", "vec"), nearest, ["vec"]).select(
        "point_id",
        (F.col("n_points") - 1).alias("n_twins"),
        "neighbor_id",
        (F.col("distance") / 2).alias("half_distance"),
    )


def _nearest_inline(
    points: DataFrame,
    ids: list[int],
    target_coords: np.ndarray,
    target_id: str,
    id_type: str,
) -> DataFrame:
    # Coordinates are never null. Coalescing marks them non-nullable, so codegen skips per-operation null checks.
    axes = {
        f"_axis{axis}": F.expr(f"coalesce(get(vec, {axis}), 0D)")
        for axis in range(target_coords.shape[1])
    }
    nearest_id_sql = (
        f"array({', '.join(map(str, ids))})[array_position(_distances, distance) - 1]"
    )
    return (
        points.withColumns(axes)
        .withColumn("_distances", distances_to(list(axes), target_coords))
        .withColumn("distance", evaluate_once(F.array_min("_distances")))
        .select(
            *points.columns,
            F.expr(nearest_id_sql).cast(id_type).alias(target_id),
            "distance",
        )
    )


def _query_nearest(
    queries: pa.Table,
    tree: WeightedKDTree,
    ids: pa.ChunkedArray,
    target_id: str,
    apart: bool,
) -> pa.Table:
    indices, distances = tree.nearest(to_matrix(queries["vec"]), apart)
    unmatched = indices == tree.size
    match_cols = {
        target_id: ids.take(pa.array(indices, mask=unmatched)),
        "distance": pa.array(distances, mask=unmatched),
    }
    return with_columns(queries, **match_cols)


def _nearest_in_tiles(
    points: DataFrame, targets: DataFrame, target_id: str, apart: bool
) -> DataFrame:
    tiling = build_tiling(targets.groupBy("vec").agg(F.min(target_id).alias(target_id)))
    boxes = tiling.boxes
    tile_sizes = tiling.sizes
    id_type = targets.schema[target_id].dataType.simpleString()

    def search(queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        tile_targets = tile_targets.sort_by(target_id)
        return _query_nearest(
            queries,
            WeightedKDTree(to_matrix(tile_targets["vec"])),
            tile_targets[target_id],
            target_id,
            apart,
        )

    def search_and_route(queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        matches = search(queries, tile_targets)
        home_tile = tile_targets["_tile"][0].as_py()
        candidate_tiles = boxes.maybe_nearest(
            to_matrix(matches["vec"]), matches["distance"].fill_null(np.inf).to_numpy()
        )
        other_tiles = group_values_by_row(
            (
                (rows[tiles != home_tile], tiles[tiles != home_tile])
                for rows, tiles in candidate_tiles
            ),
            matches.num_rows,
        )
        is_final = (other_tiles.value_lengths().to_numpy() == 0) & (
            tile_targets.num_rows == tile_sizes[home_tile]
        )
        return with_columns(matches, _rivals=other_tiles, _is_final=is_final)

    def apply_per_tile(
        routed_queries: DataFrame, kernel: Callable, extra_ddl: str = ""
    ) -> DataFrame:
        schema = extend_schema(
            routed_queries, f"{target_id} {id_type}, distance double{extra_ddl}"
        )
        return cogroup_by_tile(
            routed_queries, tiling.residents, kernel, schema, tiling.group_rows
        )

    queries = with_query_id(tiling.with_home_tile(points))
    initial_matches = checkpointed(
        apply_per_tile(
            queries, search_and_route, ", _rivals array<bigint>, _is_final boolean"
        )
    )
    # Only points near a tile boundary need a second pass, and only their results are shuffled again.
    unresolved = initial_matches.where("NOT _is_final")
    output_cols = [*points.columns, target_id, "distance"]
    other_matches = apply_per_tile(
        unresolved.select(
            *points.columns, "_query", F.explode("_rivals").alias("_tile")
        ),
        search,
    )
    sort_key = F.struct(F.col("distance").isNull(), "distance", target_id)
    candidates = unresolved.select(other_matches.columns).union(other_matches)
    best_matches = candidates.groupBy("_query").agg(
        F.min_by(F.struct(*output_cols), sort_key).alias("best")
    )
    return (
        initial_matches.where("_is_final")
        .select(output_cols)
        .union(best_matches.select("best.*"))
    )
