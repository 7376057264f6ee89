"""The two-round algorithm for k-center with outliers (Ceccarello, Pietracaprina and Pucci, 2019).

The first round reduces each bucket to a coreset of k+z+1 weighted points. The second runs the
radius search on the union of the coresets. Only the first round scans the full table.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least, validate_clustering_params
from ambit.kernels.arrays import to_matrix, with_columns
from ambit.kernels.covering import search_coreset
from ambit.limits import get_limits, estimate_task_count
from ambit.operators.arrow import extend_schema, spread_groups
from ambit.operators.clustering.centers import SEARCH_STATS_SCHEMA
from ambit.operators.clustering.coresets import build_group_coresets
from ambit.operators.clustering.cover import weighted_kcenter_outliers
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import with_row_number
from ambit.operators.spatial.points import with_bucket
from ambit.scratch import checkpointed

# A coreset point may be some distance from the points it represents, so the ball radius is 5 times
# the guessed radius and the cover radius is 11 times.
CORESET_ALPHA = 2.0
# Sort order of the coreset points, which determines the initial radius and all tie-breaking.
BUCKET_ORDER = ("bucket", "pick_rank")


def kcenter_outliers(
    points: DataFrame,
    k: int,
    z: int,
    n_buckets: int,
    groups: Sequence[str] = (),
    alpha: float = CORESET_ALPHA,
) -> DataFrame:
    """Select up to ``k`` centers, ignoring ``z`` outliers, for the whole table or each of its ``groups``.

    See :func:`search_picks` for the output columns.
    """
    validate_clustering_params(k, z, n_buckets)
    coreset_size = k + z + 1
    coresets = build_group_coresets(
        with_bucket(points, n_buckets), [*groups, "bucket"], coreset_size
    )
    return search_picks(
        coresets, BUCKET_ORDER, k, z, groups, alpha, most_picks=n_buckets * coreset_size
    )


def search_picks(
    coresets: DataFrame,
    order_by: Sequence[str],
    k: int,
    z: int,
    groups: Sequence[str] = (),
    alpha: float = CORESET_ALPHA,
    most_picks: int | None = None,
) -> DataFrame:
    """Run the radius search on coreset points sorted by ``order_by`` and return the selected centers.

    The output has the input columns plus ``center_rank`` and the per-group ``n_picks``,
    ``initial_radius``, ``final_radius``, ``guesses`` and ``uncovered_weight``. Each small group is
    searched in a single task, while larger groups use a distributed search. ``most_picks`` is a
    known upper bound on the rows per group, used to avoid counting them.
    """
    validate_clustering_params(k, z)
    require_at_least(0, alpha=alpha)
    with_params = coresets.withColumns({"k": F.lit(k), "z": F.lit(z)})
    return search_groups(with_params, groups, order_by, alpha, most_picks).drop(
        "k", "z"
    )


def search_groups(
    coresets: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[str],
    alpha: float,
    most_picks: int | None,
) -> DataFrame:
    """Search as in :func:`search_picks`, reading ``k`` and ``z`` from columns that also act as grouping keys."""
    keys = [*groups, "k", "z"]
    max_task_rows = get_limits(coresets).search_rows
    n_tasks = estimate_task_count(coresets) if groups else 1
    if most_picks is not None and most_picks <= max_task_rows:
        return _search_in_tasks(coresets, keys, order_by, alpha, n_tasks)
    coresets = checkpointed(coresets)
    large_groups = checkpointed(
        coresets.groupBy(keys).count().where(F.col("count") > max_task_rows)
    )
    distributed_results = [
        _search_distributed(coresets, row.asDict(), order_by, alpha)
        for row in large_groups.toLocalIterator()
    ]
    small_coresets = (
        lookup_join(
            coresets,
            large_groups.select(keys),
            keys,
            "left_anti",
            len(distributed_results),
        )
        if distributed_results
        else coresets
    )
    return functools.reduce(
        DataFrame.unionByName,
        distributed_results,
        _search_in_tasks(small_coresets, keys, order_by, alpha, n_tasks),
    )


def _search_in_tasks(
    coresets: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    alpha: float,
    n_tasks: int,
) -> DataFrame:
    def search_group(coreset: pa.Table) -> pa.Table:
        coreset = coreset.sort_by([(name, "ascending") for name in order_by])
        k = coreset["k"][0].as_py()
        z = coreset["z"][0].as_py()
        center_indices, search_stats = search_coreset(
            to_matrix(coreset["vec"]), coreset["weight"].to_numpy(), k, z, alpha
        )
        metrics = {
            "n_picks": coreset.num_rows,
            **search_stats._asdict(),
            "guesses": np.int32(search_stats.guesses),
        }
        metric_columns = {
            name: np.full(len(center_indices), value) for name, value in metrics.items()
        }
        return with_columns(
            coreset.take(center_indices),
            center_rank=np.arange(len(center_indices), dtype=np.int32),
            **metric_columns,
        )

    schema = extend_schema(
        coresets, f"center_rank int, n_picks bigint, {SEARCH_STATS_SCHEMA}"
    )
    return spread_groups(coresets, keys, n_tasks).applyInArrow(search_group, schema)


def _search_distributed(
    coresets: DataFrame, group: dict, order_by: Sequence[str], alpha: float
) -> DataFrame:
    coreset_size = group.pop("count")
    k = group["k"]
    z = group["z"]
    for name, value in group.items():
        coresets = coresets.where(F.col(name) == value)
    numbered = with_row_number(coresets, order_by, "position")
    reindexed_points = numbered.select(
        F.col("position").alias("point_id"), "vec", "weight"
    )
    centers = weighted_kcenter_outliers(
        reindexed_points, k, z, alpha, start=0.0 if coreset_size <= k + z else None
    )
    center_lookup = centers.drop("vec").withColumnRenamed("point_id", "position")
    center_rows = lookup_join(
        numbered, center_lookup, ["position"], lookup_rows=k
    ).drop("position")
    return center_rows.withColumn("n_picks", F.lit(coreset_size).cast("bigint"))
