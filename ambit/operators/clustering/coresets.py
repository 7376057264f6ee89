"""Weighted coresets: small representative subsets of each group, selected by farthest-first traversal.

A group that fits in one task is traversed there. A larger group is split into slices and still
yields the exact traversal of the whole group. Each slice is traversed with the group's current
coreset as seeds, the slice coresets are merged by another traversal, and this repeats until
convergence. If the first i coreset points are correct, the slice containing the next correct point
selects it, so each pass extends the correct prefix. A coreset that no slice can improve is exact.
This usually takes a few passes, compared with one pass per coreset point for the naive algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ambit.arguments import require_at_least
from ambit.kernels.arrays import to_matrix, with_columns
from ambit.kernels.traversal import covering_radii, summarize
from ambit.limits import collect_if_within_limit, get_limits, estimate_task_count
from ambit.operators.arrow import map_chunks, extend_schema, spread_groups
from ambit.operators.joins import lookup_join
from ambit.operators.spatial.points import get_dimension, get_weight_column, with_bucket
from ambit.scratch import cached, checkpointed

_PICK_COLUMNS = "size bigint, pick_rank int"
# A traversal copies its points several times, so scans divide the task row limit into this many chunks.
# Each chunk still holds at least _POINTS_PER_PICK input points per coreset point, if the limit allows.
_CHUNKS_PER_TASK = 16
_POINTS_PER_PICK = 256


def weighted_coreset(points: DataFrame, size: int, n_buckets: int) -> DataFrame:
    """Split the points into ``n_buckets`` buckets and build a coreset of up to ``size`` points for each."""
    return build_group_coresets(with_bucket(points, n_buckets), ["bucket"], size)


def build_group_coresets(
    points: DataFrame, groups: Sequence[str], size: int
) -> DataFrame:
    """Select up to ``size`` points per group, with ``pick_rank``, ``point_id``, ``vec``, ``weight`` and ``radius``.

    The traversal starts at the group's smallest id and repeatedly adds the point farthest from those
    already selected. A coreset point's ``weight`` is the total weight of the points nearest to it, and
    its ``radius`` is the distance to the farthest of them. The ``groups`` columns must be non-null;
    ids need only be unique within a group.
    """
    return build_nested_coresets(points, groups, [size]).drop("size")


def build_nested_coresets(
    points: DataFrame, groups: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Like :func:`build_group_coresets`, but build several sizes from one traversal, keyed by ``size``."""
    sizes, groups = sorted(set(sizes)), list(groups)
    require_at_least(1, size=sizes[0])
    members = _select_traversal_columns(points, groups)
    slice_rows = _rows_per_task(points, sizes[-1])
    counts = members.groupBy(*groups).count()
    max_group_size, n_points = counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    n_tasks = max(estimate_task_count(points, n_points), n_points // slice_rows)
    if max_group_size <= slice_rows:
        return _summarize_groups(members, groups, sizes, n_tasks)

    large_groups = counts.select(
        *groups, F.ceil(F.col("count") / slice_rows).alias("n_slices")
    ).where("n_slices > 1")
    joined = lookup_join(members, large_groups, groups, "left")
    unsliced = joined.where("n_slices IS NULL").drop("n_slices")
    sliced = joined.where("n_slices IS NOT NULL").withColumn(
        "slice", F.expr("pmod(xxhash64(point_id), n_slices)")
    )
    with cached(sliced.repartition(n_tasks, *groups, "slice")) as slices:
        converged = _refine_slices_until_stable(
            slices, groups, sizes, math.ceil(max_group_size / slice_rows), n_tasks
        )
    return _summarize_groups(unsliced, groups, sizes, n_tasks).unionByName(converged)


def merge_coresets(
    points: DataFrame, size: int, bucket_counts: Sequence[int]
) -> DataFrame:
    """Build a single coreset of ``size`` points by tree reduction over successively fewer buckets.

    Each level regroups the remaining points by id modulo its entry in ``bucket_counts``, and a final
    level merges them all. ``radius`` is an upper bound on the distance from a coreset point to the
    original points it represents.
    """
    coreset, max_rows = points, math.inf
    for n_buckets in (*bucket_counts, 1):
        bucketed = with_bucket(coreset, n_buckets)
        if max_rows <= _rows_per_task(points, size):
            n_tasks = min(n_buckets, estimate_task_count(points, max_rows))
            coreset = _summarize_groups(
                _select_traversal_columns(bucketed, ["bucket"]),
                ["bucket"],
                [size],
                n_tasks,
            )
        else:
            coreset = checkpointed(build_group_coresets(bucketed, ["bucket"], size))
        max_rows = n_buckets * size
    return coreset.select("pick_rank", "point_id", "vec", "weight", "radius")


def farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` centers by exact farthest-first traversal, without shuffling the input.

    ``covering_radius`` is the objective, without outliers, of the centers up to this one; it is at
    most twice the optimum. ``weight`` and ``radius`` describe the center's final cluster.
    """
    require_at_least(1, k=k)
    with cached(points):
        previous, coreset = None, approx_farthest_first(points, k)
        while coreset.num_rows and (
            previous is None or coreset["point_id"] != previous["point_id"]
        ):
            previous, coreset = coreset, approx_farthest_first(points, k, coreset)
    radii = covering_radii(to_matrix(coreset["vec"]), k)
    radii[-1:] = coreset["radius"].to_numpy().max(initial=0.0)
    schema = extend_schema(
        _select_traversal_columns(points, []),
        f"{_PICK_COLUMNS}, covering_radius double",
    )
    centers = points.sparkSession.createDataFrame(
        with_columns(coreset, covering_radius=radii), schema
    )
    return centers.selectExpr(
        "pick_rank AS center_rank",
        "point_id",
        "vec",
        "covering_radius",
        "weight",
        "radius",
    )


def approx_farthest_first(
    points: DataFrame, size: int, seeds: pa.Table | None = None
) -> pa.Table:
    """Approximate the traversal in one pass by merging per-partition coresets, each seeded with ``seeds``."""
    members = _select_traversal_columns(points, [])
    max_rows = _rows_per_task(points, size)
    chunk_rows = min(
        max_rows, max(max_rows // _CHUNKS_PER_TASK, _POINTS_PER_PICK * size)
    )
    columns = members.columns
    schema = extend_schema(members, _PICK_COLUMNS)

    def summarize_chunk(table: pa.Table) -> pa.Table:
        return summarize(_append_seed_points(table.select(columns), seeds), [size])

    coresets = checkpointed(map_chunks(members, summarize_chunk, schema, chunk_rows))
    while (collected := collect_if_within_limit(coresets, chunk_rows)) is None:
        repartitioned = coresets.repartition(
            math.ceil(coresets.count() / chunk_rows), "point_id"
        )
        coresets = checkpointed(
            map_chunks(repartitioned, summarize_chunk, schema, chunk_rows)
        )
    return summarize_chunk(collected) if collected.num_rows else collected


def _select_traversal_columns(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Select the columns a traversal needs, preserving ``radius`` if the input is already a coreset."""
    radius = F.col("radius") if "pick_rank" in points.columns else F.lit(0.0)
    return points.select(
        *groups,
        "point_id",
        "vec",
        get_weight_column(points).alias("weight"),
        radius.alias("radius"),
    )


def _rows_per_task(points: DataFrame, size: int) -> int:
    """Return the task row limit. It must fit several coresets, or merging would not reduce the row count."""
    return max(
        get_limits(points).for_dimension(get_dimension(points)).task_rows, 4 * size
    )


def _summarize_groups(
    members: DataFrame, groups: Sequence[str], sizes: Sequence[int], n_tasks: int
) -> DataFrame:
    schema = extend_schema(members, _PICK_COLUMNS)
    return spread_groups(members, groups, n_tasks).applyInArrow(
        lambda table: summarize(table, sizes), schema
    )


def _append_seed_points(members: pa.Table, coreset: pa.Table | None) -> pa.Table:
    """Append ``coreset`` to ``members`` as zero-weight seeds, which guide the traversal without adding weight."""
    if coreset is None or coreset.num_rows == 0:
        return members
    zeros = np.zeros(coreset.num_rows)
    seeds = with_columns(
        coreset.select(members.column_names), weight=zeros, radius=zeros
    )
    return pa.concat_tables([members, seeds.cast(members.schema)])


def _refine_slices_until_stable(
    slices: DataFrame,
    groups: list[str],
    sizes: list[int],
    max_slices: int,
    n_tasks: int,
) -> DataFrame:
    """Traverse the seeded slices repeatedly until the coresets converge. Only coreset points are shuffled."""
    schema = extend_schema(slices, _PICK_COLUMNS)
    keys = [*groups, "slice"]
    empty_table = to_arrow_schema(schema).empty_table()
    fan_in = _rows_per_task(slices, sizes[-1]) // sizes[-1]
    n_seeding_tasks = estimate_task_count(slices, n_tasks * sizes[-1])

    def traverse_slice(members: pa.Table, slice_seeds: pa.Table) -> pa.Table:
        return (
            summarize(_append_seed_points(members, slice_seeds), sizes)
            if members.num_rows
            else empty_table
        )

    coresets = slices.sparkSession.createDataFrame(empty_table, schema)
    while True:
        largest_coresets = coresets.where(F.col("size") == sizes[-1]).repartition(
            n_seeding_tasks, *groups, "pick_rank"
        )
        seeds = largest_coresets.withColumn(
            "slice", F.expr("explode(sequence(0, n_slices - 1))")
        )
        by_slice = slices.groupBy(keys).cogroup(spread_groups(seeds, keys, n_tasks))
        merged = _merge_slices(
            by_slice.applyInArrow(traverse_slice, schema), keys, max_slices, fan_in
        )
        previous = coresets
        coresets = checkpointed(merged)
        if coresets.join(
            previous, [*groups, "size", "pick_rank", "point_id"], "left_anti"
        ).isEmpty():
            return coresets.drop("n_slices", "slice")


def _merge_slices(
    coresets: DataFrame, keys: list[str], n_slices: int, fan_in: int
) -> DataFrame:
    """Merge the coresets of ``fan_in`` slices at a time until each group has one slice left."""

    def merge(table: pa.Table) -> pa.Table:
        return summarize(table, [table["size"][0].as_py()])

    while n_slices > 1:
        regrouped = coresets.withColumn("slice", F.expr(f"slice DIV {fan_in}"))
        coresets = regrouped.groupBy(*keys, "size").applyInArrow(merge, coresets.schema)
        n_slices = math.ceil(n_slices / fan_in)
    return coresets
