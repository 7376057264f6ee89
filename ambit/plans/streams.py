"""Streaming queries that process all available input and return the published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.geometry import extract_coordinates
from ambit.jobs.ingest import read_ingested_transactions
from ambit.operators.spatial.points import filter_valid_points
from ambit.plans.inputs import EXPORT_COUNTRY, MAP_DIMENSION, depots
from ambit.scratch import new_scratch_path
from ambit.sources.lines import open_lines
from ambit.sources.tables import stream_table, table_path
from ambit.streaming import points, retail


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transactions as a stream and count the accepted, rejected and purchase lines per file."""
    job = retail.ingest_stream(
        stream_table(spark, data_dir, "invoice_text"),
        new_scratch_path(spark, "transactions"),
    )
    by_file = read_ingested_transactions(job.catch_up()).groupBy("file_name")
    return by_file.agg(
        F.expr("count_if(accepted) AS n_accepted"),
        F.expr("count_if(NOT accepted) AS n_rejected"),
        F.expr("count_if(accepted AND quantity > 0) AS n_purchases"),
    )


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's exact distinct buyer count and latest purchase timestamp."""
    job = retail.popularity_stream(
        stream_table(spark, data_dir, "invoice_rows"),
        new_scratch_path(spark, "popularity"),
    )
    return job.catch_up().read("popularity")


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export country's top 10 products from raw transaction lines."""
    lines_df = stream_table(spark, data_dir, "invoice_text")
    output_path = new_scratch_path(spark, "leaderboard")
    job = retail.leaderboard_stream(
        lines_df, h=10, country=EXPORT_COUNTRY, output=output_path
    )
    return (
        job.catch_up().read("leaderboard").select("place", "product_id", "popularity")
    )


def stream_daily_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per day and product, excluding purchases loaded more than 72 hours late."""
    invoices_df = stream_table(spark, data_dir, "invoice_rows")
    output_path = new_scratch_path(spark, "daily")
    return (
        retail.daily_popularity_stream(invoices_df, output_path, hours_allowed=72)
        .catch_up()
        .read("daily")
    )


def stream_center_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly pickup count and radius for each current depot."""
    centers = depots(spark, data_dir, "current")
    output_path = new_scratch_path(spark, "load")
    return (
        points.center_load_stream(
            _stream_pickups(spark, data_dir), centers, "pickup_ts", output_path
        )
        .catch_up()
        .read("load")
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each pickup farther than 0.3 from all proposed depots."""
    centers = depots(spark, data_dir, "proposed")
    output_path = new_scratch_path(spark, "alerts")
    job = points.outlier_alert_stream(
        _stream_pickups(spark, data_dir), centers, radius=0.3, output=output_path
    )
    return job.catch_up().read("alerts").drop("vec")


def stream_file_coresets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a coreset of up to 50 points for each pickup file."""
    source = open_lines(spark, table_path(data_dir, "pickup_text"))
    output_path = new_scratch_path(spark, "coresets")
    store = points.file_coreset_stream(
        source, size=50, dimension=MAP_DIMENSION, output=output_path
    ).catch_up()
    return store.read("picks").select(
        "file_name", "pick_rank", "line_no", *extract_coordinates("x", "y"), "weight"
    )


def stream_kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-center with 30 centers and 100 outliers on a bounded summary of the pickups."""
    job = points.kcenter_stream(
        _stream_pickups(spark, data_dir),
        k=30,
        z=100,
        output=new_scratch_path(spark, "centers"),
    )
    return (
        job.catch_up()
        .read("centers")
        .select("center_rank", "point_id", *extract_coordinates("x", "y"), "n_points")
    )


def _stream_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        stream_table(spark, data_dir, "pickup_points"), MAP_DIMENSION
    )
