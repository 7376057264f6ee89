"""Comparison of center sets on the same points. Each set is a *plan*, identified by ``plan_name``."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.geometry import double_sql
from ambit.kernels.arrays import to_matrix
from ambit.kernels.boxes import nearest_distances
from ambit.limits import Limits, collect_if_within_limit, get_limits
from ambit.operators.arrow import map_chunks
from ambit.operators.clustering.evaluation import assign_nearest_center
from ambit.operators.ranking import top_n_per_group, with_running_totals
from ambit.operators.spatial.points import common_dimension, get_weight_column
from ambit.scratch import checkpointed

_DISTANCES_SCHEMA = "plan_name string, distance double, weight bigint"


def compute_plan_objectives(
    points: DataFrame, plans: DataFrame, zs: Sequence[int]
) -> DataFrame:
    """Compute each plan's ``n_centers`` and its exact ``objective`` for every outlier count ``z``."""
    require_at_least(0, z=min(zs))
    n_largest = max(zs) + 1
    ranked = top_n_per_group(
        _compute_plan_distances(points, plans, n_largest),
        ["plan_name"],
        [F.desc("distance")],
        n_largest,
    )
    objectives = ranked.selectExpr(
        "plan_name", "place - 1 AS z", "distance AS objective"
    )
    sizes = plans.groupBy("plan_name").agg(F.count("*").alias("n_centers"))
    return sizes.withColumn("z", F.explode(F.lit(sorted(set(zs))))).join(
        objectives, ["plan_name", "z"], "left"
    )


def compute_coverage_by_radius(
    points: DataFrame, plans: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Compute the point count and weight each plan covers at each ``step`` of the ascending ``radii``.

    Each point is counted once, at the first step that covers it. Running sums give cumulative coverage.
    """
    first_step = " + ".join(f"int(distance > {double_sql(radius)})" for radius in radii)
    binned = _compute_plan_distances(points, plans).selectExpr(
        "plan_name", f"{first_step} AS step", "1 AS n", "weight"
    )
    all_steps = plans.selectExpr(
        "plan_name", f"explode(sequence(0, {len(radii)}))", "0", "0"
    )
    step_totals = (
        binned.union(all_steps)
        .groupBy("plan_name", "step")
        .agg(F.sum("n"), F.sum("weight"))
    )

    step_window = Window.partitionBy("plan_name").orderBy("step")
    coverage = step_totals.toDF("plan_name", "step", "n", "weight").select(
        "plan_name",
        "step",
        F.get(F.lit([float(radius) for radius in radii]), "step").alias("radius"),
        F.sum("n").over(step_window).alias("covered_points"),
        F.sum("weight").over(step_window).alias("covered_weight"),
        F.sum("weight")
        .over(step_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("uncovered_weight"),
    )
    return coverage.where(F.col("step") < len(radii))


def count_reassignments(
    points: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the points reassigned from each center in ``before`` to each center in ``after``."""
    old_assignments = assign_nearest_center(points.select("vec"), before).toDF(
        "vec", "from_rank", "before"
    )
    transitions = assign_nearest_center(old_assignments, after).withColumnsRenamed(
        {"center_rank": "to_rank", "distance": "after"}
    )
    return transitions.groupBy("from_rank", "to_rank").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("after") < F.col("before")).alias("n_closer"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
    )


def _compute_plan_distances(
    points: DataFrame, plans: DataFrame, n_largest: int | None = None
) -> DataFrame:
    """Return each point's ``weight`` and its ``distance`` to the nearest center of each plan.

    If ``n_largest`` is set, tasks may prune rows that cannot be among a plan's ``n_largest``
    distances. Plans within the broadcast limit share a single scan of the points.
    """
    limits = get_limits(points).for_dimension(common_dimension(points, plans))
    points = points.select("vec", get_weight_column(points).alias("weight"))
    local_plans = collect_if_within_limit(
        plans.select("plan_name", "vec"), limits.broadcast_rows
    )
    if local_plans is None:
        return functools.reduce(
            DataFrame.union, _iter_batched_distances(points, plans, limits, n_largest)
        )
    if local_plans.num_rows == 0:
        return _compute_distances_by_join(points, plans, "")
    return _distances_in_one_scan(points, local_plans, limits, n_largest)


def _iter_batched_distances(
    points: DataFrame, plans: DataFrame, limits: Limits, n_largest: int | None
) -> Iterator[DataFrame]:
    """Yield distances using one scan per batch of small plans and one join per large plan.

    The number of scans therefore scales with the number of centers, not plans. A batch holds the
    small plans whose cumulative center counts fall in the same interval of half the broadcast limit,
    so it never exceeds the full limit.
    """
    half_limit = max(1, limits.broadcast_rows // 2)
    sizes = checkpointed(plans.groupBy("plan_name").count())
    for name, _ in sizes.where(F.col("count") > half_limit).toLocalIterator():
        yield _compute_distances_by_join(points, plans, name)
    plan_offsets, totals = with_running_totals(
        sizes.where(F.col("count") <= half_limit),
        ["plan_name"],
        {"end": F.col("count")},
    )
    small_plans = checkpointed(
        plans.select("plan_name", "vec").join(plan_offsets, "plan_name")
    )
    for start in range(0, totals["end"], half_limit):
        batch = small_plans.where(
            F.col("end").between(start + 1, start + half_limit)
        ).select("plan_name", "vec")
        yield _distances_in_one_scan(points, batch.toArrow(), limits, n_largest)


def _distances_in_one_scan(
    points: DataFrame, plans: pa.Table, limits: Limits, n_largest: int | None
) -> DataFrame:
    centers = defaultdict(list)
    for center in plans.to_pylist():
        centers[center["plan_name"]].append(center["vec"])

    def compute_distances(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _compute_chunk_distances(table, name, np.array(vecs), n_largest)
            for name, vecs in centers.items()
        )

    chunk_rows = (
        limits.task_rows if n_largest else max(1, limits.task_rows // len(centers))
    )
    return map_chunks(points, compute_distances, _DISTANCES_SCHEMA, chunk_rows)


def _compute_chunk_distances(
    points: pa.Table, plan_name: str, centers: np.ndarray, n_largest: int | None
) -> pa.Table:
    distances = nearest_distances(to_matrix(points["vec"]), centers)
    weights = points["weight"].to_numpy()
    if n_largest and n_largest < len(distances):
        largest_idx = distances.argpartition(-n_largest)[-n_largest:]
        distances = distances[largest_idx]
        weights = weights[largest_idx]
    return pa.table(
        {
            "plan_name": pa.repeat(plan_name, len(distances)),
            "distance": distances,
            "weight": weights,
        }
    )


def _compute_distances_by_join(
    points: DataFrame, plans: DataFrame, plan_name: str
) -> DataFrame:
    assigned = assign_nearest_center(
        points, plans.where(F.col("plan_name") == plan_name)
    )
    return assigned.select(F.lit(plan_name).alias("plan_name"), "distance", "weight")
