"""Exact product popularity counts and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import top_n, with_row_number, with_running_totals

PAIR_COLUMNS = ("product_id", "customer_id")


def popularity_order() -> list[Column | str]:
    """Return the sort order for all rankings. Ties are broken by id as a string, so ``10`` sorts before ``9``."""
    return [F.desc("popularity"), "product_id"]


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n``."""
    return df.agg(F.count("*").alias("n"))


def distinct_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct product-customer pairs with their ``n_purchases``."""
    return purchases.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("n_purchases"))


def popularity(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct buyers of each purchased product, optionally grouped by the ``by`` columns."""
    return purchases.groupBy(*by, "product_id").agg(
        F.count_distinct("customer_id").alias("popularity")
    )


def popularity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Compute popularity from pairs that are already deduplicated."""
    return pairs.groupBy("product_id").agg(F.count("*").alias("popularity"))


def popularity_two_stage(pairs: DataFrame, n_shares: int) -> DataFrame:
    """Compute popularity from distinct pairs by summing partial counts over ``n_shares`` customer hash buckets."""
    require_at_least(1, n_shares=n_shares)
    partial_counts = pairs.groupBy(
        "product_id", F.pmod(F.xxhash64("customer_id"), F.lit(n_shares))
    ).count()
    return partial_counts.groupBy("product_id").agg(F.sum("count").alias("popularity"))


def popularity_listing(pairs: DataFrame, n_shares: int) -> DataFrame:
    """Return each product's single-stage and two-stage popularity, with its row number in id order as ``place``."""
    two_stage = popularity_two_stage(pairs, n_shares).withColumnRenamed(
        "popularity", "popularity_two_stage"
    )
    return with_row_number(
        popularity_from_pairs(pairs).join(two_stage, "product_id"),
        ["product_id"],
        "place",
        start=1,
    )


def top_products(counts: DataFrame, h: int) -> DataFrame:
    """Return the top ``h`` products of a popularity table, with their rank in ``place``."""
    require_at_least(0, h=h)
    return top_n(counts, popularity_order(), h)


def top_products_with_description(purchases: DataFrame, h: int) -> DataFrame:
    """Return the top ``h`` products with their most frequent ``description``, preferring non-null values."""
    ranked = top_products(popularity(purchases), h)
    joined = lookup_join(
        purchases.select("product_id", "description"), ranked, ["product_id"]
    )
    description_counts = joined.groupBy(*ranked.columns, "description").count()
    sort_key = F.struct(F.col("description").isNull(), -F.col("count"), "description")
    return description_counts.groupBy(*ranked.columns).agg(
        F.min_by("description", sort_key).alias("description")
    )


def popularity_ranking(counts: DataFrame) -> DataFrame:
    """Rank all products, adding ``place`` (row number), ``shared_place`` (rank with ties) and ``cumulative_share``.

    The share is the fraction of all product-customer pairs covered by the products up to and including this one.
    """
    amounts = {"place": F.lit(1), "pairs_so_far": F.col("popularity")}
    ranked, totals = with_running_totals(counts, popularity_order(), amounts)
    tie_ranks = ranked.groupBy("popularity").agg(F.min("place").alias("shared_place"))
    return lookup_join(ranked, tie_ranks, ["popularity"]).select(
        "product_id",
        "popularity",
        "place",
        "shared_place",
        (F.col("pairs_so_far") / totals["pairs_so_far"]).alias("cumulative_share"),
    )
