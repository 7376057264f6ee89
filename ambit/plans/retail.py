"""Queries on the typed transaction log."""

from pyspark.sql import DataFrame, SparkSession

from ambit.jobs import popularity_tables
from ambit.operators.retail import (
    co_purchase,
    countries,
    reach,
    similarity,
    sketches,
    trends,
)
from ambit.operators.retail import popularity as counting
from ambit.operators.retail.purchases import purchase_pairs, purchases
from ambit.plans.inputs import EXPORT_COUNTRY, HOME_COUNTRY, all_purchases, invoice_rows
from ambit.scratch import new_scratch_path
from ambit.sources.store import Store
from ambit.sources.transactions import FIELDS

N_SHARES = 16


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the unfiltered transaction log."""
    return counting.count_rows(invoice_rows(spark, data_dir))


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out returns and rows with a missing product or customer."""
    return all_purchases(spark, data_dir).select(*FIELDS)


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter purchases to the home country."""
    return purchases(invoice_rows(spark, data_dir), HOME_COUNTRY).select(*FIELDS)


def country_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export country's purchases as a separate table and return it."""
    output_path = new_scratch_path(spark, "purchases")
    store = popularity_tables.extract_purchases(
        invoice_rows(spark, data_dir), EXPORT_COUNTRY, output_path
    )
    return store.read("purchases")


def project_product_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product and customer of each purchase."""
    return purchase_pairs(invoice_rows(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product-customer pairs with their purchase counts."""
    return counting.distinct_pairs(all_purchases(spark, data_dir))


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product-customer pairs."""
    return counting.count_rows(distinct_pairs(spark, data_dir))


def popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per product."""
    return counting.popularity(all_purchases(spark, data_dir))


def popularity_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per product by summing partial counts over customer partitions."""
    return counting.popularity_two_stage(distinct_pairs(spark, data_dir), N_SHARES)


def popularity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products in ID order with their two-stage and single-stage buyer counts."""
    listing_df = counting.popularity_listing(distinct_pairs(spark, data_dir), N_SHARES)
    return listing_df.select(
        "product_id", "place", "popularity_two_stage", "popularity"
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by distinct buyers, each with its most frequent description."""
    top_products_df = counting.top_products_with_description(
        all_purchases(spark, data_dir), h=100
    )
    return top_products_df.select("place", "product_id", "description", "popularity")


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by popularity, with the cumulative share of total popularity at each rank."""
    return counting.popularity_ranking(popularity(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, purchases, pairs, products and customers per country and overall."""
    return countries.country_counts(invoice_rows(spark, data_dir))


def popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return per-country listings with each product's country-level and overall reach."""
    output_path = new_scratch_path(spark, "listings")
    store = popularity_tables.publish_country_listings(
        invoice_rows(spark, data_dir), output_path
    )
    return store.read("listings").drop("folder")


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by popularity for each country."""
    top_products_df = countries.top_products_by_country(
        all_purchases(spark, data_dir), h=10
    )
    return top_products_df.select("country", "place", "product_id", "popularity")


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 products with their rank and popularity in the previous month."""
    return trends.monthly_top_products(all_purchases(spark, data_dir), h=20).select(
        "month_start",
        "place",
        "product_id",
        "popularity",
        "previous_place",
        "previous_popularity",
    )


def rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's distinct buyers per day and over trailing 7-day and 28-day windows."""
    return trends.rolling_popularity(all_purchases(spark, data_dir), spans=(1, 7, 28))


def popularity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and cumulative distinct buyers per product and month."""
    return trends.popularity_growth(all_purchases(spark, data_dir))


def co_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top 5 co-purchased products, ranked by shared buyers."""
    return co_purchase.co_purchased_products(
        all_purchases(spark, data_dir), n=5
    ).selectExpr(
        "product_id",
        "place",
        "other_id",
        "shared_buyers",
        "shared_buyers / popularity AS buyer_share",
    )


def max_reach_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 products by greedy maximum coverage of distinct buyers."""
    return reach.max_reach_products(all_purchases(spark, data_dir), n=10)


def approx_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product without materializing the distinct product-customer pairs."""
    return sketches.approx_popularity(all_purchases(spark, data_dir))


def approx_popularity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly and yearly popularity by rolling up stored monthly sketches."""
    with Store(spark, new_scratch_path(spark, "sketches")).commit() as store:
        store.replace(
            "monthly_sketches",
            sketches.monthly_sketches(all_purchases(spark, data_dir)),
        )
    return sketches.roll_up_sketches(store.read("monthly_sketches"))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least five buyers each and a buyer Jaccard similarity of at least 0.5."""
    return similarity.similar_products(
        all_purchases(spark, data_dir), threshold=0.5, least_buyers=5
    )
