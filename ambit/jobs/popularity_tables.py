"""Jobs that write retail tables: a purchase extract, per-country listings and incrementally merged popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.operators.joins import find_new_rows
from ambit.operators.retail.countries import popularity_by_country
from ambit.operators.retail.popularity import PAIR_COLUMNS, popularity_from_pairs
from ambit.operators.retail.purchases import is_purchase_line, purchases
from ambit.sources.store import Store
from ambit.sources.transactions import FIELDS, read_transactions


def extract_purchases(transactions_df: DataFrame, country: str, output: str) -> Store:
    """Write the purchases for ``country`` (``all`` for every country) to the ``purchases`` table."""
    with Store(transactions_df.sparkSession, output).commit(country=country) as store:
        store.replace("purchases", purchases(transactions_df, country).select(*FIELDS))
    return store


def publish_country_listings(transactions_df: DataFrame, output: str) -> Store:
    """Overwrite the ``listings`` table with product popularity by country, one partition per country."""
    listings_df = popularity_by_country(purchases(transactions_df)).withColumn(
        "folder", _encode_country_partition(F.col("country"))
    )
    with Store(transactions_df.sparkSession, output).commit() as store:
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        store.replace(
            "listings", listings_df.hint("rebalance", "folder"), partition_by=["folder"]
        )
    return store


def read_country_listing(store: Store, country: str) -> DataFrame:
    """Read one country's listing, using partition pruning to skip other countries' files."""
    partition_df = store.read("listings").where(
        F.col("folder") == _encode_country_partition(F.lit(country))
    )
    return partition_df.where(F.col("country") == country).drop("folder")


def upsert_purchases(purchases_df: DataFrame, output: str) -> Store:
    """Upsert purchases into the ``pairs`` and ``popularity`` tables in ``output``, creating them if needed.

    Only new pairs are written, and only their products are updated. Both tables change in one
    commit, so they stay consistent. The operation is idempotent.
    """
    store = Store(purchases_df.sparkSession, output)
    pairs_df = purchases_df.select(*PAIR_COLUMNS).distinct()
    with store.commit():
        new_pairs_df = store.append(
            "pairs",
            (
                find_new_rows(pairs_df, store.read("pairs"))
                if "pairs" in store
                else pairs_df
            ),
        )
        store.accumulate(
            "popularity",
            popularity_from_pairs(new_pairs_df),
            ["product_id"],
            {"popularity": "sum"},
        )
    return store


def upsert_transaction_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Upsert purchases from the files at ``path`` into ``output`` and return the outcome for each product."""
    previous_snapshot = Store(spark, output)
    after_df = upsert_purchases(
        read_transactions(spark, path).where(is_purchase_line()), output
    ).read("popularity")
    before_df = (
        previous_snapshot.read("popularity")
        if "popularity" in previous_snapshot
        else after_df.limit(0)
    )
    joined_df = after_df.join(
        before_df.toDF("product_id", "popularity_before"), "product_id", "left"
    )
    return joined_df.fillna(0, ["popularity_before"]).selectExpr(
        "product_id",
        "popularity_before",
        "popularity - popularity_before AS new_buyers",
        "popularity",
        """CASE WHEN popularity_before = 0 THEN 'inserted'
                WHEN popularity > popularity_before THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )


def _encode_country_partition(country: Column) -> Column:
    """Return a filesystem-safe partition value, distinct even for countries differing only in case or spaces."""
    readable_prefix = F.regexp_replace(F.left(country, F.lit(40)), "[^A-Za-z0-9]", "_")
    return F.concat_ws("-", readable_prefix, F.hex(F.xxhash64(country)))
