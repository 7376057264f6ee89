"""Parameter sweep for the two-round k-center algorithm."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import validate_clustering_params
from ambit.operators.clustering.comparison import compute_plan_objectives
from ambit.operators.clustering.coresets import build_nested_coresets
from ambit.operators.clustering.two_round import (
    BUCKET_ORDER,
    CORESET_ALPHA,
    search_groups,
)
from ambit.scratch import checkpointed

_PARAM_COLUMNS = ("k", "z", "n_buckets")


def parameter_sweep(
    points: DataFrame,
    ks: Sequence[int],
    zs: Sequence[int],
    bucket_counts: Sequence[int],
) -> DataFrame:
    """Return the search statistics and objective for every combination of ``k``, ``z`` and ``n_buckets``.

    A smaller coreset is a prefix of a larger one, so each bucket is traversed only once. One
    additional pass over the points scores all center sets together.
    """
    validate_clustering_params(min(ks), min(zs), min(bucket_counts))
    param_grid = sorted(set(itertools.product(ks, zs)))
    coreset_sizes = [k + z + 1 for k, z in param_grid]
    replicated = points.withColumn(
        "n_buckets", F.explode(F.lit(sorted(set(bucket_counts))))
    )
    bucketed = replicated.withColumn("bucket", F.pmod("point_id", "n_buckets"))

    exploded_params = F.inline(
        F.array(
            *(F.struct(F.lit(k).alias("k"), F.lit(z).alias("z")) for k, z in param_grid)
        )
    )
    coresets = build_nested_coresets(
        bucketed, ["n_buckets", "bucket"], coreset_sizes
    ).select("*", exploded_params)
    search_results = search_groups(
        coresets.where("size = k + z + 1"),
        ["n_buckets"],
        BUCKET_ORDER,
        CORESET_ALPHA,
        max(bucket_counts) * max(coreset_sizes),
    )

    centers = checkpointed(search_results).withColumn(
        "plan_name", F.concat_ws("/", *_PARAM_COLUMNS)
    )
    metrics = centers.where("center_rank = 0").join(
        compute_plan_objectives(points, centers, zs), ["plan_name", "z"]
    )
    return metrics.select(
        *_PARAM_COLUMNS,
        F.col("n_centers").cast("int"),
        "final_radius",
        "guesses",
        "objective",
    )
