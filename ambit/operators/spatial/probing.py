"""Approximate nearest-neighbor join for high-dimensional data, where bounding-box pruning is ineffective."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ambit.arguments import require_at_least
from ambit.functions.geometry import distance
from ambit.kernels.arrays import (
    distance_matrix,
    euclidean_norm,
    to_list_array,
    to_matrix,
    with_columns,
)
from ambit.kernels.means import find_nearest_neighbors, refine_centroids
from ambit.limits import collect_sample, get_limits, estimate_task_count
from ambit.operators.arrow import (
    map_chunks,
    cogroup_by_tile,
    extend_schema,
    spread_groups,
)
from ambit.operators.ranking import top_n_per_group
from ambit.operators.spatial.nearest import with_nearest
from ambit.operators.spatial.points import (
    common_dimension,
    get_dimension,
    with_dimension,
)
from ambit.scratch import checkpointed

_SAMPLES_PER_LIST = 32
_CALIBRATION_QUERIES = 2000


def approx_nearest(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    recall: float = 0.975,
    list_rows: int = 1024,
    branches: int = 1024,
) -> DataFrame:
    """Find the approximate nearest ``target_id`` for each ``point_id``, at roughly the given ``recall``.

    Targets are indexed in inverted lists (IVF) around k-means pivots. Each level splits a list into
    at most about ``branches`` children, until lists average at most ``list_rows`` targets regardless
    of table size. A point probes only the lists of its closest pivots. The number of probes is
    calibrated by first matching a sample of points against all targets. ``distance`` is the exact
    distance to the returned target.
    """
    require_at_least(2, list_rows=list_rows, branches=branches)
    dimension = common_dimension(points, targets)
    points = with_dimension(points.select("point_id", "vec"), dimension)
    targets = with_dimension(
        checkpointed(targets.groupBy("vec").agg(F.min(target_id).alias(target_id))),
        dimension,
    )
    n_points = points.count()
    n_targets = targets.count()
    if n_points == 0 or n_targets == 0:
        return with_nearest(points, targets.limit(0), target_id).drop("vec")

    ground_truth = _find_exact_neighbors(
        collect_sample(points, ["point_id"], _CALIBRATION_QUERIES, n_points),
        targets,
        target_id,
    )
    level_sizes = lists_per_level(n_targets, list_rows, branches)
    queries, indexed_targets = (
        df.withColumn("_list", F.lit(0).cast("bigint")) for df in (points, targets)
    )
    for n_lists in level_sizes:
        pivots = _compute_pivots(
            indexed_targets, target_id, _SAMPLES_PER_LIST * n_lists / n_targets
        )
        indexed_targets = checkpointed(
            _probe_nearest_lists(indexed_targets, pivots, n_lists, 1).drop("distance")
        )
        # Drop pivots with empty lists: a point that probed only those would get no match.
        pivots = checkpointed(
            pivots.join(
                indexed_targets.selectExpr("_list AS _child").distinct(), "_child"
            )
        )
        expected_lists = (
            indexed_targets.drop("vec")
            .join(F.broadcast(ground_truth), target_id)
            .selectExpr("point_id", "_list AS _child")
        )
        n_probes = _calibrate_n_probes(
            queries, pivots, n_lists, expected_lists, recall ** (1 / len(level_sizes))
        )
        candidate_probes = _probe_nearest_lists(queries, pivots, n_lists, n_probes)
        top_probes = top_n_per_group(
            candidate_probes, ["point_id"], ["distance", "_list"], n_probes
        )
        queries = checkpointed(top_probes.drop("distance", "place"))

    schema = StructType([points.schema["point_id"], targets.schema[target_id]]).add(
        "distance", "double"
    )
    return _select_nearest_candidate(
        _cogroup_by_list(
            queries,
            indexed_targets,
            n_targets,
            functools.partial(_match_nearest_target, label=target_id),
            schema,
        ),
        target_id,
    )


def lists_per_level(n_targets: int, list_rows: int, branches: int) -> list[int]:
    """Return the number of inverted lists at each level of the index."""
    n_lists = max(math.isqrt(n_targets), math.ceil(n_targets / list_rows))
    n_levels = max(1, math.ceil(math.log(n_lists, branches)))
    return [
        math.ceil(n_lists ** (level / n_levels)) for level in range(1, n_levels + 1)
    ]


def _find_exact_neighbors(
    sample_queries: pa.Table, targets: DataFrame, target_id: str
) -> DataFrame:
    schema = (
        StructType.fromDDL("point_id bigint")
        .add(targets.schema[target_id])
        .add("distance", "double")
    )
    candidates = map_chunks(
        targets,
        lambda chunk: _match_nearest_target(
            sample_queries, chunk, target_id
        ).drop_columns("vec"),
        schema,
        100_000,
    )
    return checkpointed(
        _select_nearest_candidate(candidates, target_id).drop("distance")
    )


def _compute_pivots(
    indexed_targets: DataFrame, target_id: str, fraction: float
) -> DataFrame:
    """Fit k-means pivots on a ``fraction`` of each ``_list``. A pivot's ``_child`` is its seed target's id."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("_draw")
        coords = to_matrix(sample["vec"])
        seeds = sample.take(np.arange(0, sample.num_rows, _SAMPLES_PER_LIST))
        centroids = to_list_array(
            refine_centroids(coords, to_matrix(seeds["vec"]), n_steps=4)
        )
        return pa.table(
            {
                "_list": seeds["_list"],
                "_child": seeds[target_id].cast(pa.int64()),
                "vec": centroids,
            }
        )

    hashed = indexed_targets.withColumn(
        "_draw", F.pmod(F.xxhash64(target_id), F.lit(2**53)) / 2**53
    )
    min_hash_rows = (
        hashed.groupBy("_list")
        .agg(F.min_by(F.struct(hashed.columns), "_draw").alias("row"))
        .select("row.*")
    )
    sample = hashed.where(F.col("_draw") < fraction).union(
        min_hash_rows.where(F.col("_draw") >= fraction)
    )
    pivots = spread_groups(sample, ["_list"]).applyInArrow(
        fit_centroids, "_list bigint, _child bigint, vec array<double>"
    )
    return checkpointed(pivots)


def _probe_nearest_lists(
    df: DataFrame, pivots: DataFrame, n_pivots: int, n_probes: int
) -> DataFrame:
    """Replicate each row to the ``n_probes`` closest children of its ``_list``, adding the pivot ``distance``."""

    def assign_to_children(chunk: pa.Table, children: pa.Table) -> pa.Table:
        coords = to_matrix(chunk["vec"])
        pivot_coords = to_matrix(children["vec"])
        nearest = find_nearest_neighbors(coords, pivot_coords, n_probes)
        row_indices = np.arange(len(coords)).repeat(nearest.shape[1])
        pivot_indices = nearest.ravel()
        distances = euclidean_norm(
            (coords[row_indices] - pivot_coords[pivot_indices]).T
        )
        return with_columns(
            chunk.take(row_indices),
            _list=children["_child"].take(pivot_indices),
            distance=distances,
        )

    return _cogroup_by_list(
        df,
        _pack_pivots(pivots),
        n_pivots,
        _wrap_with_unpacking(assign_to_children),
        extend_schema(df, "distance double"),
        n_probes,
    )


def _calibrate_n_probes(
    queries: DataFrame,
    pivots: DataFrame,
    n_pivots: int,
    expected_lists: DataFrame,
    recall: float,
) -> int:
    """Return the probe count at which a ``recall`` fraction of sample queries reach their true neighbor's list."""

    def count_closer_pivots(sample_queries: pa.Table, children: pa.Table) -> pa.Table:
        distances = distance_matrix(
            to_matrix(sample_queries["vec"]), to_matrix(children["vec"])
        )
        return with_columns(
            sample_queries,
            n=(distances <= sample_queries["gap"].to_numpy()[:, None]).sum(axis=1),
        )

    expected_pivots = pivots.join(F.broadcast(expected_lists), "_child").selectExpr(
        "point_id", "vec AS goal"
    )
    pivot_distance = distance("vec", "goal", get_dimension(queries))
    sample_queries = checkpointed(
        queries.join(F.broadcast(expected_pivots), "point_id")
        .withColumn("gap", pivot_distance)
        .drop("goal")
    )
    schema = extend_schema(sample_queries.select("point_id"), "n bigint")
    counts = _cogroup_by_list(
        sample_queries,
        _pack_pivots(pivots),
        n_pivots,
        _wrap_with_unpacking(count_closer_pivots),
        schema,
    )
    return max(
        1,
        int(
            np.quantile(
                counts.groupBy("point_id").sum("n").toArrow()[1],
                recall,
                method="higher",
            )
        ),
    )


def _pack_pivots(pivots: DataFrame) -> DataFrame:
    """Collect each list's child pivots into one row so they are never split across chunks."""
    return pivots.groupBy("_list").agg(
        F.sort_array(F.collect_list(F.struct("_child", "vec"))).alias("children")
    )


def _wrap_with_unpacking(
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda chunk, packed: kernel(
        chunk, pa.Table.from_struct_array(packed["children"][0].values)
    )


def _cogroup_by_list(
    queries: DataFrame,
    entries: DataFrame,
    n_entries: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_query: int = 1,
) -> DataFrame:
    """Apply ``kernel`` to the queries and index entries of each ``_list``. Many lists hash to the same tile."""
    group_rows = max(
        1,
        get_limits(queries).for_dimension(get_dimension(queries)).task_rows
        // rows_per_query,
    )
    n_tiles = max(estimate_task_count(queries), 2 * n_entries // group_rows)
    empty_result = to_arrow_schema(schema).empty_table()

    def split_by_list(table: pa.Table) -> dict[int, pa.Table]:
        table = table.sort_by("_list")
        runs = zip(*np.unique(table["_list"], return_index=True, return_counts=True))
        return {list_id: table.slice(start, size) for list_id, start, size in runs}

    def apply_kernel(query_chunk: pa.Table, entry_chunk: pa.Table) -> pa.Table:
        entries_by_list = split_by_list(entry_chunk)
        results = [
            kernel(list_queries, entries_by_list[list_id])
            for list_id, list_queries in split_by_list(query_chunk).items()
            if list_id in entries_by_list
        ]
        return pa.concat_tables(results).combine_chunks() if results else empty_result

    tiled_inputs = (
        df.withColumn("_tile", F.pmod(F.xxhash64("_list"), F.lit(n_tiles)))
        for df in (queries, entries)
    )
    return cogroup_by_tile(*tiled_inputs, apply_kernel, schema, group_rows)


def _match_nearest_target(queries: pa.Table, targets: pa.Table, label: str) -> pa.Table:
    targets = targets.sort_by(label)
    query_coords = to_matrix(queries["vec"])
    target_coords = to_matrix(targets["vec"])
    indices = find_nearest_neighbors(query_coords, target_coords)[:, 0]
    return with_columns(
        queries,
        **{label: targets[label].take(indices)},
        distance=euclidean_norm((query_coords - target_coords[indices]).T),
    )


def _select_nearest_candidate(candidates: DataFrame, label: str) -> DataFrame:
    best_matches = candidates.groupBy("point_id").agg(
        F.min(F.struct("distance", label)).alias("best")
    )
    return best_matches.select("point_id", f"best.{label}", "best.distance")
