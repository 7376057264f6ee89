"""Readers that clean the tables in a data directory and map them to the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.retail.purchases import purchases
from ambit.operators.spatial.points import (
    filter_valid_points,
    filter_valid_weighted_points,
)
from ambit.sources.tables import read_table

# Pickups, sites and depots use latitude and longitude, treated as planar coordinates.
MAP_DIMENSION = 2
SENSOR_DIMENSION = 16
EMBEDDING_DIMENSION = 64

# The retailer's largest market, and the market with its own extract and leaderboard.
HOME_COUNTRY = "Upper_Marrowen"
EXPORT_COUNTRY = "Keldavia"


def invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transaction log."""
    return read_table(spark, data_dir, "invoice_rows")


def all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchases for all countries from the typed transaction log."""
    return purchases(invoice_rows(spark, data_dir))


def pickups(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the valid taxi pickups."""
    df = read_table(spark, data_dir, "pickup_points").select(
        "point_id", "vec", *extra_columns
    )
    return filter_valid_points(df, MAP_DIMENSION)


def site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered demand sites, renaming ``site_id`` to ``point_id``."""
    return read_table(spark, data_dir, "demand_sites").withColumnRenamed(
        "site_id", "point_id"
    )


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid demand sites (addresses), weighted by booking count."""
    return filter_valid_weighted_points(site_rows(spark, data_dir), MAP_DIMENSION)


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sensor readings, including their ``label``."""
    return filter_valid_points(
        read_table(spark, data_dir, "sensor_points"), SENSOR_DIMENSION
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid embeddings, cast to arrays of doubles."""
    df = read_table(spark, data_dir, "embeddings")
    points = df.selectExpr(
        "vec_id AS point_id", "CAST(embedding AS array<double>) AS vec"
    )
    return filter_valid_points(points, EMBEDDING_DIMENSION)


def depot_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid centers of all manually defined depot plans."""
    return filter_valid_points(
        read_table(spark, data_dir, "center_plans"), MAP_DIMENSION
    )


def depots(spark: SparkSession, data_dir: str, plan_name: str) -> DataFrame:
    """Read the valid centers of the given plan."""
    return (
        depot_plans(spark, data_dir)
        .where(F.col("plan_name") == plan_name)
        .drop("plan_name")
    )
