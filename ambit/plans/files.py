"""Queries that read raw lines from transaction files and point files."""

from pyspark.sql import DataFrame, SparkSession

from ambit.functions.geometry import extract_coordinates
from ambit.jobs import cluster_tables, clustering_report, ingest, popularity_tables
from ambit.jobs.retail_report import retail_report
from ambit.operators.retail.purchases import ALL_COUNTRIES, audit_lines
from ambit.plans.inputs import HOME_COUNTRY, MAP_DIMENSION, all_purchases
from ambit.plans.retail import N_SHARES
from ambit.scratch import new_scratch_path
from ambit.sources.coordinates import read_points
from ambit.sources.tables import read_table, table_path
from ambit.sources.transactions import FIELDS, parse_transactions, read_transactions

_REPORT_FIGURES = ("n_points", "initial_radius", "final_radius", "guesses", "objective")


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw transaction line into eight typed fields, with nulls for malformed values."""
    return read_transactions(spark, table_path(data_dir, "invoice_text")).select(
        *FIELDS
    )


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw pickups that parse successfully, numbered in file order."""
    points = read_points(spark, table_path(data_dir, "pickup_text"), MAP_DIMENSION)
    return points.select("point_id", *extract_coordinates("x", "y"))


def retail_top_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retail job for all countries, returning row and pair counts and the 10 most popular products."""
    path = table_path(data_dir, "invoice_text")
    report = retail_report(
        spark, path, N_SHARES, h=10, country=ALL_COUNTRIES, skip_unreadable=True
    )
    return report.table().select(
        "place", "product_id", "popularity", "n_rows", "n_pairs"
    )


def retail_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retail job for the home country, returning row and pair counts and the full product listing."""
    path = table_path(data_dir, "invoice_text")
    report = retail_report(
        spark, path, N_SHARES, h=0, country=HOME_COUNTRY, skip_unreadable=True
    )
    return report.table().select(
        "product_id", "place", "popularity", "popularity_two_stage", "n_rows", "n_pairs"
    )


def audit_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per file what a strict run for the home country would accept and where it would fail."""
    return audit_lines(
        parse_transactions(read_table(spark, data_dir, "invoice_text")), HOME_COUNTRY
    )


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction files and return every line, whether accepted or quarantined."""
    path = table_path(data_dir, "invoice_text")
    output = new_scratch_path(spark, "transactions")
    return ingest.read_ingested_transactions(
        ingest.ingest_transactions(spark, path, output)
    )


def ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pickup files and return every line, whether accepted or quarantined."""
    path = table_path(data_dir, "pickup_text")
    output = new_scratch_path(spark, "points")
    ingested = ingest.read_ingested_points(
        ingest.ingest_points(spark, path, output, MAP_DIMENSION)
    )
    return ingested.select(
        "point_id", "file_name", "line_no", "status", *extract_coordinates("x", "y")
    )


def popularity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed product popularity from the typed transaction log, upsert the raw files and report the changes."""
    output = new_scratch_path(spark, "popularity")
    popularity_tables.upsert_purchases(all_purchases(spark, data_dir), output)
    return popularity_tables.upsert_transaction_files(
        spark, table_path(data_dir, "invoice_text"), output
    )


def kcenter_two_round_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-round clustering job on the raw pickup files."""
    path = table_path(data_dir, "pickup_text")
    report = clustering_report.two_round_report(
        spark, path, k=10, z=100, n_buckets=32, dimension=MAP_DIMENSION
    )
    return report.table().select(
        "center_rank", *extract_coordinates("x", "y"), *_REPORT_FIGURES
    )


def kcenter_direct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the direct clustering job on the raw files of three-dimensional survey measurements."""
    report = clustering_report.direct_report(
        spark, table_path(data_dir, "survey_text"), k=8, z=10, dimension=3
    )
    return report.table().select(
        "center_rank", *extract_coordinates("x1", "x2", "x3"), *_REPORT_FIGURES
    )


def kcenter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the published centers, using stored per-file coresets of the raw pickups."""
    path = table_path(data_dir, "pickup_text")
    output = new_scratch_path(spark, "centers")
    store = cluster_tables.refresh_centers(
        spark, path, k=10, z=20, output=output, dimension=MAP_DIMENSION
    )
    return store.read("centers").select(
        "center_rank", "file_name", "line_no", "final_radius", "uncovered_weight"
    )
