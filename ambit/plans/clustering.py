"""Queries that select cluster centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.geometry import extract_coordinates
from ambit.jobs import cluster_tables
from ambit.jobs.clustering_report import build_two_round_report_from_points
from ambit.operators.arrow import create_local_dataframe
from ambit.operators.clustering import coresets, cover, grid_summary, sweep, two_round
from ambit.operators.clustering.evaluation import assign_nearest_center, objective
from ambit.plans.inputs import (
    MAP_DIMENSION,
    depots,
    embeddings,
    pickups,
    sensor_readings,
    sites,
)
from ambit.scratch import new_scratch_path
from ambit.sources.tables import read_table


def farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 pickups by farthest-first traversal, with the covering radius after each selection."""
    return coresets.farthest_first(pickups(spark, data_dir), k=20).select(
        "center_rank",
        "point_id",
        *extract_coordinates("x", "y"),
        F.col("covering_radius").alias("radius"),
    )


def farthest_first_high_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 embeddings by farthest-first traversal, with the size and radius of their clusters."""
    centers = coresets.farthest_first(embeddings(spark, data_dir), k=16)
    return centers.selectExpr("center_rank", "point_id AS vec_id", "weight", "radius")


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted coreset of the pickups, sized for 10 centers and 100 outliers."""
    coreset = coresets.weighted_coreset(
        pickups(spark, data_dir), size=10 + 100 + 1, n_buckets=32
    )
    return coreset.select(
        "bucket",
        "pick_rank",
        "point_id",
        *extract_coordinates("x", "y"),
        "weight",
        "radius",
    )


def merge_coresets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-point weighted coreset of all pickups by merging 256 buckets into 16, then into one."""
    coreset = coresets.merge_coresets(
        pickups(spark, data_dir), size=100, bucket_counts=(256, 16)
    )
    return coreset.select(
        "pick_rank", "point_id", *extract_coordinates("x", "y"), "weight"
    )


def initial_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial search radius on the demand sites for 10 centers and 30 outliers."""
    radius = cover.initial_radius(sites(spark, data_dir), k=10, z=30)
    return create_local_dataframe(spark, [{"radius": radius}], "radius double")


def greedy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 10 centers, each with the most uncovered bookings within radius 0.05."""
    centers = cover.greedy_cover(sites(spark, data_dir), k=10, radius=0.05)
    return centers.drop("vec").withColumnRenamed("point_id", "site_id")


def extend_center_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the current depots with the 8 sites that cover the most additional bookings within radius 0.1."""
    new_centers = cover.extend_centers(
        sites(spark, data_dir), depots(spark, data_dir, "current"), k=8, radius=0.1
    )
    return new_centers.drop("vec").toDF(
        "added_rank", "site_id", "gained_weight", "uncovered_weight"
    )


def weighted_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 10 centers that leave at most 30 bookings uncovered."""
    centers = cover.weighted_kcenter_outliers(sites(spark, data_dir), k=10, z=30)
    return centers.drop("vec").withColumnRenamed("point_id", "site_id")


def kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-round k-center on the 16-dimensional sensor readings."""
    report = build_two_round_report_from_points(
        sensor_readings(spark, data_dir).drop("label"), k=8, z=20, n_buckets=64
    )
    return report.table().select(
        "center_rank",
        "point_id",
        "n_picks",
        "final_radius",
        "guesses",
        "uncovered_weight",
        "objective",
    )


def kcenter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the parameters, search metrics and objective of a two-round run."""
    report = build_two_round_report_from_points(
        pickups(spark, data_dir), k=4, z=200, n_buckets=4
    )
    first_center = report.table().where("center_rank = 0")
    return first_center.selectExpr(
        "n_points AS n",
        "k",
        "z",
        "buckets",
        "initial_radius",
        "final_radius",
        "guesses",
        "objective",
    )


def cluster_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickups and return each one's published cluster label and outlier flag."""
    df = read_table(spark, data_dir, "pickup_points")
    output = new_scratch_path(spark, "clusters")
    store = cluster_tables.cluster_and_label(
        df, k=20, z=50, n_buckets=64, output=output, dimension=MAP_DIMENSION
    )
    return store.read("labels")


def kcenter_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two-round objective on the pickups over a grid of center, outlier and bucket counts."""
    return sweep.parameter_sweep(
        pickups(spark, data_dir), ks=(5, 10, 25), zs=(0, 50), bucket_counts=(16, 64)
    )


def kcenter_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 6 centers per fleet from that fleet's pickups."""
    points = pickups(spark, data_dir, "fleet").where("fleet IS NOT NULL")
    centers = two_round.kcenter_outliers(
        points, k=6, z=5, n_buckets=16, groups=["fleet"]
    )
    return centers.select(
        "fleet", "center_rank", "point_id", "final_radius", "uncovered_weight"
    )


def kcenter_many_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 30 centers, allowing 1% of the pickups as outliers, and compute the exact objective."""
    points = pickups(spark, data_dir)
    n_points = points.count()
    z = n_points // 100
    centers = grid_summary.kcenter_many_outliers(points, k=30, z=z)
    return centers.select(
        "center_rank",
        "point_id",
        *extract_coordinates("x", "y"),
        F.lit(n_points).cast("bigint").alias("n_points"),
        F.lit(z).cast("bigint").alias("z"),
        F.lit(objective(assign_nearest_center(points, centers), z))
        .cast("double")
        .alias("objective"),
    )
