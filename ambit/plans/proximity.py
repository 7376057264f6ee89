"""Data quality, bucketing and proximity queries on the point tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.geometry import extract_coordinates
from ambit.jobs.cluster_tables import write_bucketed_points
from ambit.operators.spatial import balls, nearest, nets, probing, regions
from ambit.operators.spatial.points import (
    bucket_sizes,
    count_points_by_status,
    filter_valid_points,
    with_bucket,
)
from ambit.plans.inputs import (
    MAP_DIMENSION,
    depots,
    pickups,
    sensor_readings,
    site_rows,
    sites,
)
from ambit.scratch import new_scratch_path
from ambit.sources.tables import read_table

N_BUCKETS = 32


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimension and the valid, invalid and duplicate row counts of each raw point table."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("pickup_points", "sensor_points")
    }
    tables["demand_sites"] = site_rows(spark, data_dir)
    reports = (
        count_points_by_status(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return functools.reduce(DataFrame.union, reports)


def bucket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to a bucket."""
    return with_bucket(pickups(spark, data_dir), N_BUCKETS).select("point_id", "bucket")


def bucket_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid pickups by bucket and return per-bucket statistics of the written table."""
    pickups_df = read_table(spark, data_dir, "pickup_points")
    output_path = new_scratch_path(spark, "buckets")
    return bucket_sizes(
        write_bucketed_points(pickups_df, N_BUCKETS, output_path, MAP_DIMENSION).read(
            "points"
        ),
        N_BUCKETS,
    )


def ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bookings within 0.02 of each site, both total and uncovered (no current depot within 0.06)."""
    sites_df = sites(spark, data_dir)
    coverage_df = balls.with_covered(
        sites_df, depots(spark, data_dir, "current"), radius=0.06
    )
    weights = {
        "ball_weight": F.col("weight"),
        "uncovered_weight": F.expr("IF(covered, 0, weight)"),
    }
    weighted_df = balls.with_ball_weights(
        sites_df.select("point_id", "vec"), coverage_df, 0.02, weights
    )
    return weighted_df.selectExpr("point_id AS site_id", *weights)


def approx_ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pickups within 0.05 of each pickup."""
    return balls.with_approx_ball_weight(
        pickups(spark, data_dir), radius=0.05, tolerance=0.1
    ).drop("vec")


def isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickups with fewer than five neighbors within 0.05. Their count helps choose the outlier budget z."""
    isolated_df = balls.isolated_points(
        pickups(spark, data_dir), radius=0.05, least_neighbors=5
    )
    return isolated_df.select(
        "point_id", *extract_coordinates("x", "y"), F.col("n_neighbors").cast("int")
    )


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest site to each pickup, with no booking threshold or distance limit."""
    sites_df = filter_valid_points(
        read_table(spark, data_dir, "demand_sites"), MAP_DIMENSION
    )
    return nearest.with_nearest(pickups(spark, data_dir), sites_df, "site_id").drop(
        "vec"
    )


def site_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, count the co-located sites and find the nearest neighbor at a different location."""
    return nearest.nearest_neighbor_spacing(sites(spark, data_dir)).withColumnRenamed(
        "point_id", "site_id"
    )


def site_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph that links sites within 0.01 of each other."""
    components_df = regions.connected_regions(sites(spark, data_dir), radius=0.01)
    return components_df.toDF("site_id", "region_id", "region_sites", "region_weight")


def radius_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select enough centers to cover all pickups within 0.02 and assign each pickup to one."""
    assigned_df = nets.radius_cover(pickups(spark, data_dir), radius=0.02)
    return assigned_df.select(
        "point_id", *extract_coordinates("x", "y"), "center_id", "distance"
    )


def approx_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unlabeled reading to its approximate nearest labeled neighbor, which is almost always exact."""
    readings_df = sensor_readings(spark, data_dir)
    labeled_df = readings_df.where("label IS NOT NULL").withColumnRenamed(
        "point_id", "center_id"
    )
    return probing.approx_nearest(
        readings_df.where("label IS NULL"), labeled_df, "center_id"
    )
