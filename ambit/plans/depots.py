"""Queries that evaluate depot plans (predefined center sets) against pickups and demand sites."""

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.geometry import extract_coordinates
from ambit.operators.arrow import create_local_dataframe
from ambit.operators.clustering import comparison, evaluation, silhouette
from ambit.plans.inputs import depot_plans, depots, pickups, sites


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest curbside stop."""
    return _assigned_pickups(spark, data_dir, "curbside").drop("vec")


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups assigned to each current depot."""
    weights = evaluation.compute_center_weights(
        pickups(spark, data_dir), depots(spark, data_dir, "current")
    )
    return weights.select("center_rank", *extract_coordinates("x", "y"), "weight")


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pickups farthest from the proposed depots, plus the 101st, which determines the objective."""
    farthest = evaluation.get_farthest_points(
        _assigned_pickups(spark, data_dir, "proposed"), z=100
    )
    return farthest.select("place", "point_id", "center_rank", "distance", "is_outlier")


def kcenter_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact objective of the proposed depots, excluding the farthest 1% of the pickups."""
    n_points = pickups(spark, data_dir).count()
    z = n_points // 100
    objective = evaluation.objective(_assigned_pickups(spark, data_dir, "proposed"), z)
    metrics = {"n_points": n_points, "z": z, "objective": objective}
    return create_local_dataframe(
        spark, [metrics], "n_points bigint, z bigint, objective double"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each proposed depot's cluster size, radius and centroid, excluding the farthest 1% of all pickups."""
    points = pickups(spark, data_dir)
    profiles = evaluation.profile_clusters(
        points, depots(spark, data_dir, "proposed"), points.count() // 100
    )
    return profiles.select(
        "*", *extract_coordinates("mean_x", "mean_y", vec="centroid")
    ).drop("centroid")


def compare_center_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's objective on the pickups for several outlier counts."""
    return comparison.compute_plan_objectives(
        pickups(spark, data_dir), depot_plans(spark, data_dir), (0, 10, 100, 1000)
    )


def plan_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickup reassignments between depots if the proposed plan replaced the current one."""
    current = depots(spark, data_dir, "current")
    proposed = depots(spark, data_dir, "proposed")
    return comparison.count_reassignments(pickups(spark, data_dir), current, proposed)


def coverage_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bookings covered by each plan as the radius doubles from 0.01."""
    radii = [0.01 * 2**step for step in range(12)]
    coverage = comparison.compute_coverage_by_radius(
        sites(spark, data_dir), depot_plans(spark, data_dir), radii
    )
    return coverage.withColumnRenamed("covered_points", "covered_sites")


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and p99.9 pickup distance for each proposed depot."""
    assigned = _assigned_pickups(spark, data_dir, "proposed")
    return evaluation.approx_distance_quantiles(
        assigned, per_mille=(500, 900, 990, 999)
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each proposed depot's cluster of pickups."""
    return silhouette.approx_silhouette(_assigned_pickups(spark, data_dir, "proposed"))


def _assigned_pickups(spark: SparkSession, data_dir: str, plan_name: str) -> DataFrame:
    return evaluation.assign_nearest_center(
        pickups(spark, data_dir), depots(spark, data_dir, plan_name)
    )
