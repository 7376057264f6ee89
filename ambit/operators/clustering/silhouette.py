"""Per-cluster silhouette scores (Rousseeuw, 1987) with a guaranteed error bound and no all-pairs comparison."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_positive
from ambit.functions.geometry import distance, aggregate_elementwise
from ambit.functions.grid import grid_cell
from ambit.kernels.arrays import (
    ROUNDING_SAFETY_FACTOR,
    distance_matrix,
    group_values_by_row,
    to_matrix,
    with_columns,
)
from ambit.limits import collect_if_within_limit, get_limits
from ambit.operators.arrow import map_chunks, cogroup_by_tile, extend_schema
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import MAX_GRID_DIMENSION, get_grid_dimension
from ambit.operators.spatial.tiles import with_query_id
from ambit.scratch import cached, checkpointed

# Cells per unit of spread in each attempt, as (query, reference) pairs. The error is linear in the
# query cell size and quadratic in the reference cell size.
_GRID_RESOLUTIONS = [(16 * 4**attempt, 8 * 2**attempt) for attempt in range(12)]
# The mean distance to a cell's points lies between d and sqrt(d^2 + variance), where d is the
# distance to its centroid. Using this fraction of the variance gives an estimate between the bounds.
_VARIANCE_FRACTION = 0.7
_DISTANCE_BATCH_SIZE = 2**17
_DISTANCE_SUM_COLUMNS = ("least", "likely", "most")


def approx_silhouette(assignments: DataFrame, error: float = 0.05) -> DataFrame:
    """Compute the exact ``n_points`` and the mean ``silhouette``, within ``error``, per ``center_rank``.

    Each cluster is aggregated into cells that are small relative to its spread and grow with the
    distance from its centroid. The cells give both an estimate and bounds on the true value. Clusters
    whose bounds are too wide, e.g. when one distant outlier dominates the spread, are recomputed on
    a finer grid.
    """
    require_positive(error=error)
    dimension = get_grid_dimension(assignments)
    results = []
    with cached(assignments.select("center_rank", "vec")) as points:
        clusters = _compute_cluster_stats(points, dimension)
        n_clusters = clusters.count()
        pending = members = lookup_join(
            points, clusters, ["center_rank"], lookup_rows=n_clusters
        )
        for query_resolution, reference_resolution in _GRID_RESOLUTIONS:
            query_cells, reference_cells = with_query_id(
                _aggregate_cells(pending, query_resolution, dimension)
            ), _aggregate_cells(members, reference_resolution, dimension)
            estimates = checkpointed(
                _aggregate_silhouette_with_error(
                    _compute_partial_distance_sums(
                        query_cells, checkpointed(reference_cells), clusters
                    )
                )
            )
            needs_refinement = (F.col("error") > error) & F.lit(
                query_resolution < _GRID_RESOLUTIONS[-1][0]
            )
            results.append(estimates.where(~needs_refinement).drop("error"))
            unconverged = estimates.where(needs_refinement).select("center_rank")
            if not (n_unconverged := unconverged.count()):
                break
            pending = lookup_join(
                members, unconverged, ["center_rank"], "left_semi", n_unconverged
            )
    return functools.reduce(DataFrame.union, results)


def _compute_cluster_stats(points: DataFrame, dimension: int) -> DataFrame:
    """Compute each cluster's ``centroid`` and ``spread`` (mean distance to the centroid)."""
    centroids = points.groupBy("center_rank").agg(
        aggregate_elementwise("avg", "vec", dimension).alias("centroid")
    )
    by_cluster = lookup_join(points, centroids, ["center_rank"]).groupBy(
        "center_rank", "centroid"
    )
    return checkpointed(
        by_cluster.agg(F.avg(distance("vec", "centroid", dimension)).alias("spread"))
    )


def _aggregate_cells(
    members: DataFrame, cells_per_spread: int, dimension: int
) -> DataFrame:
    """Aggregate points into cells with a centroid (``vec``), ``variance``, ``diameter`` and point count (``weight``)."""
    scale = F.expr("coalesce(nullif(spread, 0D), 1D)")
    grid_level = F.ceil(
        F.log2(F.greatest(distance("vec", "centroid", dimension) / scale, F.lit(1.0)))
    )
    with_cell_size = members.withColumn(
        "side", scale * F.pow(2, grid_level) / cells_per_spread
    )
    cell_stats = with_cell_size.groupBy(
        "center_rank", "side", grid_cell("vec", "side", dimension)
    ).agg(
        *(
            aggregate_elementwise(name, "vec", dimension).alias(name)
            for name in ("avg", "min", "max")
        ),
        sum(F.var_pop(F.col("vec")[axis]) for axis in range(dimension)).alias(
            "variance"
        ),
        F.count("*").alias("weight"),
    )
    # Use min when all points are identical, since their mean can differ due to floating-point rounding.
    vec = F.expr("IF(min = max, min, avg) AS vec")
    diameter = distance("min", "max", dimension).alias("diameter")
    return cell_stats.select("center_rank", vec, "variance", diameter, "weight")


def _compute_partial_distance_sums(
    cells: DataFrame, others: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute partial distance sums from each cell to its own cluster and its candidate nearest clusters."""
    limits = get_limits(cells).for_dimension(MAX_GRID_DIMENSION)
    routed_schema = extend_schema(cells, "_tile array<bigint>")
    if (
        local_clusters := collect_if_within_limit(clusters, limits.broadcast_rows)
    ) is not None:
        routed = map_chunks(
            cells,
            lambda chunk: _with_candidate_clusters(chunk, local_clusters),
            routed_schema,
        )
    else:
        cogroup_inputs = (df.withColumn("_tile", F.lit(0)) for df in (cells, clusters))
        routed = cogroup_by_tile(
            *cogroup_inputs, _with_candidate_clusters, routed_schema, limits.search_rows
        )
    query_cells = checkpointed(routed).withColumn("_tile", F.explode("_tile"))
    schema = extend_schema(
        query_cells.drop("vec"),
        "least double, likely double, most double, n_others bigint",
    )
    reference_cells = others.withColumn("_tile", F.col("center_rank").cast("bigint"))
    return cogroup_by_tile(
        query_cells, reference_cells, _sum_distances, schema, limits.search_rows
    )


def _with_candidate_clusters(cells: pa.Table, clusters: pa.Table) -> pa.Table:
    """Add ``_tile``, listing each cell's own cluster and its candidate nearest clusters.

    The mean distance to a cluster lies between the centroid distance and that distance plus the spread.
    """
    ranks = clusters["center_rank"].to_numpy()
    centroids = to_matrix(clusters["centroid"])
    candidate_chunks = []
    for batch in cells.to_batches(max(1, _DISTANCE_BATCH_SIZE // clusters.num_rows)):
        lower_bounds = distance_matrix(to_matrix(batch["vec"]), centroids)
        is_own_cluster = batch["center_rank"].to_numpy()[:, None] == ranks
        min_upper_bound = np.where(
            is_own_cluster, np.inf, lower_bounds + clusters["spread"].to_numpy()
        ).min(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_own_cluster | ~(lower_bounds > min_upper_bound * ROUNDING_SAFETY_FACTOR)
        )
        candidate_chunks.append(
            group_values_by_row([(rows, ranks[columns])], batch.num_rows)
        )
    return with_columns(cells, _tile=pa.concat_arrays(candidate_chunks))


def _sum_distances(cells: pa.Table, others: pa.Table) -> pa.Table:
    coords = to_matrix(others["vec"])
    variances = others["variance"].to_numpy()
    weights = others["weight"].to_numpy()
    sums = []
    for batch in cells.to_batches(max(1, _DISTANCE_BATCH_SIZE // others.num_rows)):
        distances = distance_matrix(to_matrix(batch["vec"]), coords)
        variance_correction = _VARIANCE_FRACTION * np.add.outer(
            batch["variance"].to_numpy(), variances
        )
        sums.append(
            [
                distances @ weights,
                np.sqrt(distances**2 + variance_correction) @ weights,
                np.sqrt(distances**2 + variances) @ weights,
            ]
        )
    return with_columns(
        cells,
        **dict(zip(_DISTANCE_SUM_COLUMNS, np.hstack(sums))),
        n_others=np.full(cells.num_rows, weights.sum()),
    )


def _aggregate_silhouette_with_error(partial_sums: DataFrame) -> DataFrame:
    """Aggregate partial distance sums into each cluster's ``n_points``, ``silhouette`` and ``error`` bound."""
    cell_keys = ["_query", "center_rank", "weight", "variance", "diameter"]
    totals = partial_sums.groupBy(*cell_keys, "_tile").agg(
        *(F.sum(name).alias(name) for name in (*_DISTANCE_SUM_COLUMNS, "n_others"))
    )
    means = totals.groupBy(cell_keys).agg(
        *(
            F.expr(
                f"min(IF(_tile = center_rank, try_divide({name}, n_others - 1), NULL)) AS own_{name}"
            )
            for name in _DISTANCE_SUM_COLUMNS
        ),
        *(
            F.expr(
                f"min(IF(_tile != center_rank, {name} / n_others, NULL)) AS other_{name}"
            )
            for name in _DISTANCE_SUM_COLUMNS
        ),
        F.expr(
            "min(IF(_tile = center_rank, try_divide(n_others, n_others - 1), NULL)) AS slope"
        ),
    )
    estimate = _silhouette("own_likely", "other_likely")
    lower_bound = _silhouette("own_most", "other_least")
    upper_bound = _silhouette("own_least", "other_most")
    error = (
        F.greatest(upper_bound - estimate, estimate - lower_bound)
        + _within_cell_error_bound()
    )
    # Null indicates a singleton cluster or that no other cluster exists. NaN indicates overflow.
    error = F.when(
        F.expr("own_least + other_least IS NOT NULL"), F.nanvl(error, F.lit(0.0))
    ).otherwise(0.0)
    return means.groupBy("center_rank").agg(
        F.sum("weight").alias("n_points"),
        (F.sum(estimate * F.col("weight")) / F.sum("weight")).alias("silhouette"),
        (F.sum(error * F.col("weight")) / F.sum("weight")).alias("error"),
    )


def _silhouette(intra_col: str, inter_col: str) -> Column:
    return F.expr(
        f"coalesce(try_divide({inter_col} - {intra_col}, greatest({intra_col}, {inter_col})), 0D)"
    )


def _within_cell_error_bound() -> Column:
    """Bound the difference between a cell's mean silhouette and the silhouette at its centroid.

    Moving a point changes both mean distances by at most ``slope`` times the displacement, and the
    points are on average at most one standard deviation from the centroid.
    """
    min_denominator = "(greatest(own_least, other_least) - slope * diameter)"
    max_ratio = f"least((least(own_most, other_most) + slope * diameter) / {min_denominator}, 1D)"
    return F.expr(f"""CASE WHEN diameter = 0 THEN 0D
                 WHEN {min_denominator} > 0 THEN least(slope * sqrt(variance) * (1 + {max_ratio}) / {min_denominator}, 2D)
                 ELSE 2D END""")
