"""Popularity for all countries in one run.

Country is an attribute of the row, not the customer, so per-country counts may not sum to the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.operators.arrow import create_local_dataframe
from ambit.limits import estimate_task_count
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import top_n_per_group
from ambit.operators.retail.popularity import PAIR_COLUMNS, popularity_order, popularity
from ambit.operators.retail.purchases import ALL_COUNTRIES, is_purchase
from ambit.scratch import checkpointed


def country_counts(transactions: DataFrame) -> DataFrame:
    """Count rows, purchases, pairs, products and customers per ``country`` and for the ``total`` scope.

    Products, customers and pairs are deduplicated per scope and then counted. There can be as many
    pairs as rows, so each scope deduplicates them in a separate pass and no task holds a pair twice.
    """
    scopes = [
        [F.lit("country").alias("scope"), F.col("country")],
        [F.lit("total").alias("scope"), F.lit(ALL_COUNTRIES).alias("country")],
    ]
    aggregated = _aggregate_products_and_customers(transactions, scopes)
    for scope in scopes:
        pairs = (
            transactions.where(is_purchase())
            .groupBy(*scope, *PAIR_COLUMNS)
            .agg(F.lit(0).alias("n"))
        )
        aggregated = aggregated.unionByName(pairs)

    has_product, has_customer = (F.col(name).isNotNull() for name in PAIR_COLUMNS)
    by_scope = aggregated.where("country IS NOT NULL").groupBy("scope", "country")
    return by_scope.agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(IF(product_id IS NULL, 0, n))").alias("n_purchases"),
        F.count_if(has_product & has_customer).alias("n_pairs"),
        F.count_if(has_product & ~has_customer).alias("n_products"),
        F.count_if(has_customer & ~has_product).alias("n_customers"),
    )


def _aggregate_products_and_customers(
    transactions: DataFrame, scopes: list[list[Column]]
) -> DataFrame:
    """For each scope, return one row per product, one per customer, and one with null ids for non-purchases.

    ``n`` counts each transaction once per scope: a purchase counts toward its product, not its customer.
    """
    purchase_cols = [
        F.when(is_purchase(), F.col(name)).alias(name) for name in PAIR_COLUMNS
    ]
    df = transactions.select("country", *purchase_cols)
    grouped = df.groupingSets(
        [["country", name] for name in PAIR_COLUMNS], "country", *PAIR_COLUMNS
    )
    counts = grouped.agg(F.expr("IF(grouping(product_id) = 0, count(*), 0)").alias("n"))
    # A placeholder row ensures the total appears in the result even for an empty log.
    counts = counts.union(
        create_local_dataframe(transactions.sparkSession, [{"n": 0}], counts.schema)
    )
    scoped = counts.select(
        F.inline(F.array(*(F.struct(*scope) for scope in scopes))), *PAIR_COLUMNS, "n"
    )
    return scoped.groupBy("scope", "country", *PAIR_COLUMNS).agg(F.sum("n").alias("n"))


def popularity_by_country(purchases: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` per country, with its share of buyers in that country and overall."""
    # Compute each count in a separate pass over the distinct rows. A cube would hold each row four times in a task.
    deduplicated = checkpointed(purchases.select("country", *PAIR_COLUMNS).distinct())
    pairs = (
        deduplicated.select(*PAIR_COLUMNS)
        .repartition(
            estimate_task_count(deduplicated, deduplicated.count()), *PAIR_COLUMNS
        )
        .distinct()
    )
    buyers = checkpointed(deduplicated.select("country", "customer_id").distinct())
    n_buyers = buyers.agg(F.count_distinct("customer_id")).first()[0]

    country_pairs = deduplicated.where("country IS NOT NULL")
    counts = country_pairs.groupBy("country", "product_id").agg(
        F.count("customer_id").alias("popularity")
    )
    by_country = buyers.groupBy("country").agg(
        F.count("customer_id").alias("local_buyers")
    )
    by_product = pairs.groupBy("product_id").agg(
        F.count("customer_id").alias("overall_popularity")
    )
    counts = lookup_join(checkpointed(counts), by_country, ["country"])
    return lookup_join(counts, by_product, ["product_id"]).select(
        "country",
        "product_id",
        "popularity",
        (F.col("popularity") / F.col("local_buyers")).alias("reach"),
        (F.col("overall_popularity") / F.lit(n_buyers)).alias("overall_reach"),
    )


def top_products_by_country(purchases: DataFrame, h: int) -> DataFrame:
    """Return the ``h`` most popular products in each non-null country, with their rank in ``place``."""
    require_at_least(0, h=h)
    counts = popularity(purchases.where("country IS NOT NULL"), by=["country"])
    return top_n_per_group(counts, ["country"], popularity_order(), h)
