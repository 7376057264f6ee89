"""Exact top co-purchased products for each product, ranked by number of shared buyers.

A self-join of the pairs would shuffle a row for every two products of every customer. This module
avoids materializing those rows:

* Products are packed into *shards* of equal workload. A customer's basket is sent to a shard as one
  array, and the shard counts co-purchases in NumPy and emits only each product's top results. A
  product too popular for one shard is split across several by customer hash. Large baskets are
  *salted* (the ``lane`` column), so that no single task replicates one to all of its shards.
* Counts are symmetric, so a *best seller* does not need full baskets. Its counts come from the other
  products' shards, and it is only paired with the best sellers that precede it in id order.
* The few *bulk buyers*, whose baskets cover much of the catalog, are not sent to the shards. Each is
  one bit in a per-product bitmask, and the number of bits two masks share is added to the count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.limits import get_limits, estimate_narrow_row_count, estimate_task_count
from ambit.operators.arrow import map_chunks, spread_groups
from ambit.operators.joins import lookup_join, split_by_key_size
from ambit.operators.ranking import top_n_per_group, with_running_totals
from ambit.operators.retail.popularity import PAIR_COLUMNS
from ambit.scratch import cached, checkpointed

# Maximum number of bulk buyers. A product's token is its row number in id order, followed by one bit per bulk buyer.
_BULK_BITS = 12
# Approximate maximum number of tokens in a basket array. Longer baskets are split into chunks.
_BASKET_PIECE = 2**16
# A task sorts the baskets of all its shards, and this many shards fit without spilling.
_SHARDS_PER_TASK = 12
# While being sorted into its basket, a pair uses the memory of this many narrow rows.
_ROWS_PER_PAIR = 2
# Break-even work per emitted count: a count is the size of 16 tokens, and a best seller saves about half its work or more.
_WORK_WORTH_A_REPORT = 32
_SHARED_SCHEMA = "token bigint, other bigint, shared bigint"


def co_purchased_products(purchases: DataFrame, n: int) -> DataFrame:
    """Return up to ``n`` top co-purchased products per product; see :func:`top_co_purchases`."""
    return top_co_purchases(purchases.select(*PAIR_COLUMNS), n)


def top_co_purchases(pairs: DataFrame, n: int) -> DataFrame:
    """Return each product's top ``n`` co-purchases as ``product_id``, ``place``, ``other_id``, ``shared_buyers``.

    ``popularity`` and ``other_popularity`` are the two products' individual buyer counts.
    ``pairs`` must be stored or checkpointed, and may contain duplicates.
    """
    require_at_least(1, n=n)
    size_threshold = math.isqrt(get_limits(pairs).task_rows)
    is_large = F.col("basket_size") > size_threshold
    # Only frequent buyers can have large baskets, so only theirs are measured before being collected in one task.
    infrequent, frequent, n_pairs = split_by_key_size(
        pairs.where("customer_id IS NOT NULL"), "customer_id", size_threshold
    )
    frequent = checkpointed(frequent.select(*PAIR_COLUMNS).distinct())
    sizes = checkpointed(
        frequent.groupBy("customer_id").agg(F.count("*").alias("basket_size"))
    )
    bulk_bit, n_bulk = _bulk_buyer_bit(sizes, size_threshold)
    n_frequent, n_large = sizes.agg(F.count("*"), F.count_if(is_large)).first()
    sized_pairs = lookup_join(frequent, sizes, ["customer_id"], lookup_rows=n_frequent)
    large = sized_pairs.where(is_large).withColumn("bit", bulk_bit)
    n_tasks = max(
        estimate_task_count(pairs), estimate_task_count(pairs, n_pairs * _ROWS_PER_PAIR)
    )
    with cached(
        _partition_by_customer(
            infrequent.unionByName(sized_pairs.where(~is_large).drop("basket_size")),
            n_tasks,
        )
    ) as small:
        return _rank_co_purchases(
            small,
            large,
            n_tasks,
            n,
            n_bulk,
            size_threshold if n_large > n_bulk else None,
        )


def _partition_by_customer(pairs: DataFrame, n_tasks: int) -> DataFrame:
    """Partition the pairs by customer, deduplicate them and add ``basket_size``."""
    by_customer = pairs.repartition(n_tasks, "customer_id").groupBy("customer_id")
    baskets = by_customer.agg(F.collect_set(F.struct("product_id")).alias("products"))
    return baskets.select(
        "customer_id", F.size("products").alias("basket_size"), F.inline("products")
    )


def _rank_co_purchases(
    small: DataFrame,
    large: DataFrame,
    n_tasks: int,
    n: int,
    n_bulk: int,
    size_threshold: int | None,
) -> DataFrame:
    """Rank co-purchases from the pairs of ``small`` baskets (in ``n_tasks`` partitions) and ``large`` baskets.

    ``size_threshold`` is the size above which a basket needs salting, or ``None`` if no basket does.
    """
    sized_pairs = small.withColumn("bit", F.lit(0)).unionByName(large)
    products = sized_pairs.groupBy("product_id").agg(
        F.count("*").alias("popularity"),
        F.sum("bit").alias("mask"),
        F.expr("sum(IF(bit = 0, basket_size, 0))").alias("work"),
    )
    amounts = {"number": F.lit(1), "work_so_far": F.col("work")}
    numbered, totals = with_running_totals(products, ["product_id"], amounts)
    n_shards = estimate_task_count(sized_pairs, totals["work_so_far"])
    catalog = checkpointed(
        numbered.withColumn("token", F.shiftleft("number", n_bulk) + F.col("mask"))
    )
    catalog = catalog.withColumn(
        "is_best_seller",
        _is_best_seller(n, n_shards, get_limits(sized_pairs).task_rows),
    )
    catalog_size = estimate_narrow_row_count(
        catalog.select("product_id", "token", "work", "work_so_far")
    )

    def join_catalog(df: DataFrame, key: str, *columns: str) -> DataFrame:
        return lookup_join(
            df, catalog.selectExpr(*columns), [key], lookup_rows=catalog_size
        )

    token_expr = (
        "int(token) AS token" if totals["number"] << n_bulk < 2**31 else "token"
    )

    def assign_shards(pairs: DataFrame) -> DataFrame:
        items = join_catalog(
            pairs,
            "product_id",
            "product_id",
            token_expr,
            "work",
            "work_so_far",
            "is_best_seller",
        )
        return _with_shards(items, shard_work=totals["work_so_far"] // n_shards + 1)

    shard_inputs = _build_shard_inputs(assign_shards(small), n_tasks)
    if size_threshold is not None:
        shard_inputs = shard_inputs.union(
            _build_salted_shard_inputs(
                assign_shards(large.where("bit = 0")), size_threshold, n_shards
            )
        )
    best_sellers = (
        catalog.where("is_best_seller")
        .select("token")
        .toArrow()["token"]
        .combine_chunks()
    )
    partial_counts = _count_in_shards(shard_inputs, n_shards, n, n_bulk, best_sellers)
    if n_bulk:
        partial_counts = partial_counts.union(_bulk_buyer_co_purchases(catalog, n))
    shared_bulk_buyers = F.expr(f"bit_count(token & other & {2**n_bulk - 1})")
    counts = partial_counts.groupBy("token", "other").agg(
        (F.sum("shared") + shared_bulk_buyers).alias("shared_buyers")
    )
    top_pairs = top_n_per_group(
        counts.where("shared_buyers > 0"),
        ["token"],
        [F.desc("shared_buyers"), "other"],
        n,
    )
    decoded = join_catalog(
        checkpointed(top_pairs), "token", "token", "product_id", "popularity"
    )
    decoded = join_catalog(
        decoded,
        "other",
        "token AS other",
        "product_id AS other_id",
        "popularity AS other_popularity",
    )
    return decoded.drop("token", "other")


def _bulk_buyer_bit(sizes: DataFrame, size_threshold: int) -> tuple[Column, int]:
    """Return each bulk buyer's bit (0 for customers counted in the shards) and the number of bulk buyers."""
    large = sizes.where(F.col("basket_size") > size_threshold).orderBy(
        F.desc("basket_size"), "customer_id"
    )
    bulk_buyers = large.take(_BULK_BITS)
    bit = F.lit(0)
    for position, row in enumerate(bulk_buyers):
        bit = F.when(F.col("customer_id") == row.customer_id, 2**position).otherwise(
            bit
        )
    return bit, len(bulk_buyers)


def _is_best_seller(n: int, n_shards: int, task_rows: int) -> Column:
    """True for a product with many buyers, whose baskets cost more than emitting ``n`` counts from every shard.

    This requires a fixed fraction of the total work, so the number of best sellers is bounded regardless of log size.
    """
    exceeds_break_even = F.col("work") > _WORK_WORTH_A_REPORT * n * n_shards
    return exceeds_break_even & (F.col("popularity") > math.isqrt(task_rows))


def _with_shards(items: DataFrame, shard_work: int) -> DataFrame:
    # Each product covers a contiguous range of the cumulative work; the customer hash picks an offset within it.
    shard = F.expr(
        f"int((work_so_far - 1 - pmod(xxhash64(customer_id), work)) DIV {shard_work}) AS shard"
    )
    is_split = F.expr(
        f"(work_so_far - work) DIV {shard_work} != (work_so_far - 1) DIV {shard_work}"
    )
    return items.select(
        "customer_id",
        "basket_size",
        "token",
        "is_best_seller",
        shard,
        is_split.alias("is_split"),
    )


def _count_in_shards(
    shard_inputs: DataFrame, n_shards: int, n: int, n_bulk: int, best_sellers: pa.Array
) -> DataFrame:
    n_tasks = max(
        min(n_shards, estimate_task_count(shard_inputs)),
        math.ceil(n_shards / _SHARDS_PER_TASK),
    )
    shards = spread_groups(shard_inputs, ["shard"], n_tasks)
    return shards.applyInArrow(
        lambda table: _count_shard(table, n, 2**n_bulk - 1, best_sellers),
        _SHARED_SCHEMA,
    )


def _build_shard_inputs(items: DataFrame, n_tasks: int) -> DataFrame:
    """Build a row per customer and product with its ``shard``, the product as ``owned``, and the full ``basket``.

    For a best seller, the basket contains only the preceding best sellers.
    """
    # Spark skips this shuffle if the catalog was broadcast, as the rows are then still partitioned by customer.
    by_customer = (
        items.drop("basket_size")
        .repartition(n_tasks, "customer_id")
        .groupBy("customer_id")
    )
    best_sellers_first = F.expr(
        "struct(NOT is_best_seller AS meets_all, token, shard, is_split)"
    )
    baskets = by_customer.agg(
        F.sort_array(F.collect_list(best_sellers_first)).alias("items")
    )
    exploded = baskets.selectExpr("items.token AS basket", "items").select(
        "basket", F.posexplode("items")
    )
    exploded = exploded.select("basket", "pos", "col.*").where("meets_all OR pos > 0")
    basket_expr = "IF(meets_all, basket, slice(basket, 1, pos)) AS basket"
    return exploded.selectExpr(
        "shard", "array(struct(token, is_split)) AS owned", basket_expr
    )


def _build_salted_shard_inputs(
    items: DataFrame, size_threshold: int, n_shards: int
) -> DataFrame:
    """Build a row per customer, shard and ``basket`` chunk, with the products assigned to that shard as ``owned``."""
    chunk = F.expr(f"pmod(xxhash64(token), ceil(basket_size / {_BASKET_PIECE}))")
    n_salts = F.expr(
        f"least(ceil(basket_size / {size_threshold}), {n_shards}) AS n_lanes"
    )
    owned = items.groupBy("customer_id", n_salts, "shard").agg(
        F.expr("collect_list(struct(token, is_split)) AS owned")
    )
    baskets = items.groupBy("customer_id", n_salts, chunk).agg(
        F.collect_list("token").alias("basket")
    )
    replicated = baskets.withColumn(
        "lane", F.expr("explode(sequence(0, n_lanes - 1))")
    ).hint("merge")
    joined = owned.withColumn("lane", F.expr("shard % n_lanes")).join(
        replicated, ["customer_id", "lane"]
    )
    return joined.select("shard", "owned", "basket")


def _count_shard(
    shard_inputs: pa.Table, n: int, bulk_mask: int, best_sellers: pa.Array
) -> pa.Table:
    """Return the top ``n`` counts for each product in a shard, and for each best seller paired with those products.

    A product split across shards has only partial counts, so all of them are emitted.
    """
    token, other, counts, is_partial = _count_pairs(shard_inputs)
    totals = counts + np.bitwise_count(token & other & bulk_mask)
    is_best_seller, other_is_best_seller = (
        np.asarray(pc.is_in(side, best_sellers)) for side in (token, other)
    )
    # The salted path sends full baskets even to best sellers, so skip pairs counted by the other product's shards.
    should_count = np.where(
        is_best_seller, other_is_best_seller & (other < token), other != token
    )

    def select_top_counts(
        product: np.ndarray, other_product: np.ndarray, mask: np.ndarray
    ) -> pa.Table:
        indices = np.flatnonzero(mask)[
            np.argsort((product * (totals.max() + 1) - totals)[mask], kind="stable")
        ]
        is_top_n = np.ones(len(indices), bool)
        is_top_n[n:] = product[indices[n:]] != product[indices[:-n]]
        selected = indices[is_top_n | is_partial[indices]]
        return pa.table(
            {
                "token": product[selected],
                "other": other_product[selected],
                "shared": counts[selected],
            }
        )

    return pa.concat_tables(
        [
            select_top_counts(token, other, should_count),
            select_top_counts(other, token, should_count & other_is_best_seller),
        ]
    )


def _count_pairs(
    shard_inputs: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of owned product, basket item, co-occurrence count and the product's split flag, in token order."""
    owned = pc.list_flatten(shard_inputs["owned"])
    baskets = pc.list_flatten(shard_inputs["basket"]).to_numpy()
    tokens, first_idx, owned_idx = np.unique(
        pc.struct_field(owned, "token"), return_index=True, return_inverse=True
    )
    is_split = pc.struct_field(owned, "is_split").to_numpy()[first_idx]

    # Pack each combination of an owned product and an item in the same basket into one integer key.
    n_owned, basket_sizes = (
        pc.list_value_length(shard_inputs[name]).to_numpy()
        for name in ("owned", "basket")
    )
    repeats = basket_sizes.repeat(n_owned)
    basket_ends = basket_sizes.cumsum().repeat(n_owned)
    item_idx = np.arange(repeats.sum()) + (basket_ends - repeats.cumsum()).repeat(
        repeats
    )
    token_bits = int(baskets.max()).bit_length()
    keys, counts = np.unique(
        (owned_idx << token_bits).repeat(repeats) | baskets[item_idx],
        return_counts=True,
    )

    owned_idx = keys >> token_bits
    other = keys & (2**token_bits - 1)
    return tokens.astype(np.int64)[owned_idx], other, counts, is_split[owned_idx]


def _bulk_buyer_co_purchases(catalog: DataFrame, n: int) -> DataFrame:
    """Return each product's top co-purchase candidates based on bulk buyers alone.

    Any other product must share a non-bulk basket to outrank these, so the shards emit it. Among
    products with the same mask only the lowest tokens can qualify, so at most ``n + 1`` per mask are collected.
    """
    bulk_products = catalog.where("mask != 0").select("token", "mask")
    candidates = np.sort(
        top_n_per_group(bulk_products, ["mask"], ["token"], n + 1).toArrow()["token"]
    )

    def select_candidates(products: pa.Table) -> pa.Table:
        masks, mask_idx = np.unique(products["mask"], return_inverse=True)
        by_overlap = (
            np.argsort(np.bitwise_count(mask & ~candidates), kind="stable")
            for mask in masks
        )
        top_candidates = np.array([candidates[order[: n + 1]] for order in by_overlap])
        token = products["token"].to_numpy().repeat(top_candidates.shape[1])
        other = top_candidates[mask_idx].ravel()
        return pa.table(
            {"token": token, "other": other, "shared": np.zeros_like(token)}
        ).filter(token != other)

    return map_chunks(bulk_products, select_candidates, _SHARED_SCHEMA)
