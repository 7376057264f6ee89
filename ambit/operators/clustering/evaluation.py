"""Cluster assignment, outlier labeling and quality metrics for a set of centers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.geometry import aggregate_elementwise
from ambit.operators.ranking import nth_row, top_n
from ambit.operators.spatial.nearest import with_nearest
from ambit.operators.spatial.points import get_dimension, get_weight_column


def assign_nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the ``center_rank`` and ``distance`` of each point's nearest center, breaking ties by lowest rank."""
    return with_nearest(points, centers, "center_rank")


def compute_center_weights(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each center with the total ``weight`` of its assigned points, or 0 if it has none."""
    center_weights = (
        assign_nearest_center(points, centers)
        .groupBy("center_rank")
        .agg(F.sum(get_weight_column(points)).alias("weight"))
    )
    return (
        centers.select("center_rank", "vec")
        .join(center_weights, "center_rank", "left")
        .fillna(0, ["weight"])
    )


def get_farthest_points(assignments: DataFrame, z: int) -> DataFrame:
    """Return the ``z`` outliers and the point that determines the objective, ranked by ``place``."""
    require_at_least(0, z=z)
    farthest = top_n(assignments, [F.desc("distance"), "point_id"], z + 1)
    return farthest.withColumn("is_outlier", F.col("place") <= z)


def objective(assignments: DataFrame, z: int) -> float | None:
    """Return the exact (z+1)-th largest ``distance``, or ``None`` if there are at most ``z`` points."""
    require_at_least(0, z=z)
    row = _get_nth_farthest(assignments, z + 1)
    return None if row is None else row[0]


def with_outlier_flag(assignments: DataFrame, z: int) -> DataFrame:
    """Add ``is_outlier``, true for exactly the ``z`` farthest points, breaking ties by smallest id.

    Only the last outlier is looked up and used as a threshold, so setting the flag needs no sort or join.
    """
    require_at_least(0, z=z)
    last_outlier = _get_nth_farthest(assignments, z) if z else None
    if last_outlier is None:
        return assignments.withColumn("is_outlier", F.lit(z > 0))
    cutoff_distance, cutoff_id = last_outlier
    is_tied_outlier = (F.col("distance") == cutoff_distance) & (
        F.col("point_id") <= cutoff_id
    )
    return assignments.withColumn(
        "is_outlier", (F.col("distance") > cutoff_distance) | is_tied_outlier
    )


def label_points(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Add each point's ``center_rank``, ``distance`` and ``is_outlier``."""
    return with_outlier_flag(assign_nearest_center(points, centers), z)


def profile_clusters(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute ``n_members`` and ``n_outliers`` per center, with ``z`` outliers across all clusters.

    The ``radius``, ``mean_distance`` and ``centroid`` columns exclude outliers.
    """
    is_member = ~F.col("is_outlier")
    masked_points = label_points(points, centers, z).withColumns(
        {name: F.when(is_member, F.col(name)) for name in ("vec", "distance")}
    )
    profiles = masked_points.groupBy("center_rank").agg(
        F.count_if(is_member).alias("n_members"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.max("distance").alias("radius"),
        F.avg("distance").alias("mean_distance"),
        aggregate_elementwise("avg", "vec", get_dimension(points)).alias("centroid"),
    )
    all_profiles = centers.select("center_rank").join(profiles, "center_rank", "left")
    return all_profiles.fillna(0, ["n_members", "n_outliers"])


def approx_distance_quantiles(
    assignments: DataFrame, per_mille: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate each center's ``radius`` at each ``per_mille`` distance quantile, using mergeable sketches.

    The rank error within a center's sorted distances is at most ``n_points / accuracy``.
    """
    probabilities = [value / 1000 for value in per_mille]
    quantile_arrays = assignments.groupBy("center_rank").agg(
        F.count("*").alias("n_points"),
        F.lit(list(per_mille)).alias("per_mille"),
        F.percentile_approx("distance", probabilities, accuracy).alias("radius"),
    )
    quantiles = quantile_arrays.select(
        "center_rank", "n_points", F.inline(F.arrays_zip("per_mille", "radius"))
    )
    return quantiles.select("center_rank", "per_mille", "n_points", "radius")


def _get_nth_farthest(assignments: DataFrame, rank: int) -> tuple[float, int] | None:
    row = nth_row(
        assignments.select((-F.col("distance")).alias("nearness"), "point_id"), rank
    )
    return None if row is None else (abs(row[0]), row[1])
