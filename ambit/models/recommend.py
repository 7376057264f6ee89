"""Item-based recommendations (Deshpande and Karypis, 2004) from distinct product-customer pairs."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.limits import get_limits, estimate_narrow_row_count
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import top_n_per_group, with_row_number
from ambit.operators.retail.baskets import (
    BasketBlocks,
    lookup_basket_rows,
    split_by_basket_size,
)
from ambit.operators.retail.co_purchase import top_co_purchases
from ambit.operators.retail.popularity import (
    PAIR_COLUMNS,
    popularity_order,
    popularity_from_pairs,
)
from ambit.scratch import checkpointed

# Added to each product's buyer count to discount similarities based on few buyers.
_SHRINKAGE = 20
# Fixed-point scale for votes (similarity weights), so sums do not depend on aggregation order.
_ONE = 10**9
# Long sequences of item indices are generated in chunks of this length to bound the row size.
_PIECE = 2**16
# Approximate number of pairs scored per batch. Keeps a batch's customer indices within uint16.
_PAIRS_AT_ONCE = 2**12
# Parallel array columns that hold a product's neighbors, their popularities and their votes.
_BALLOT = ("items", "popularities", "votes")


class _Catalog(NamedTuple):
    """Lookup table of ``product_id``, ``popularity`` and ``item``, the index by descending popularity."""

    table: DataFrame
    size: int
    narrow_rows: int

    def look_up(self, rows: DataFrame, key: str, value: str) -> DataFrame:
        return lookup_join(
            rows, self.table.select(key, value), [key], lookup_rows=self.narrow_rows
        )


def recommend_products(
    purchases: DataFrame, n: int, n_neighbors: int = 20
) -> DataFrame:
    """Return the top ``n`` unpurchased products for each customer, ranked by ``place``.

    The model keeps each product's top ``n_neighbors`` co-purchased products, weighted by how many
    more buyers the two share than expected from their popularity. A product's ``score`` is its share
    of all buyers plus the votes (similarity weights) from the customer's purchased products.
    """
    require_at_least(1, n=n)
    pairs = checkpointed(purchases.select(*PAIR_COLUMNS).distinct())
    items = with_row_number(popularity_from_pairs(pairs), popularity_order(), "item")
    catalog = _Catalog(items, items.count(), estimate_narrow_row_count(items))
    basket_sizes = pairs.groupBy("customer_id").count()
    n_customers, baseline_rate = basket_sizes.agg(
        F.count("*"), F.expr("coalesce(sum(pow(count, 2)) / pow(sum(count), 2), 0D)")
    ).first()
    model = checkpointed(
        _fit_item_similarities(
            top_co_purchases(pairs, n_neighbors), catalog, baseline_rate
        )
    )

    def recommend_by_join(purchased: DataFrame) -> DataFrame:
        votes = lookup_join(purchased.toDF("voter", "customer_id"), model, ["voter"])
        candidates = (
            catalog.look_up(purchased, "product_id", "item")
            .unionByName(votes, allowMissingColumns=True)
            .unionByName(
                _get_popular_candidates(purchased, catalog, n), allowMissingColumns=True
            )
        )
        score = F.expr(
            f"coalesce(sum(vote), 0) / {_ONE} + max(popularity) / {n_customers} AS score"
        )
        scored = candidates.groupBy("customer_id", "item").agg(
            score, F.count("product_id").alias("n_owned")
        )
        return top_n_per_group(
            scored.where("n_owned = 0"), ["customer_id"], [F.desc("score"), "item"], n
        )

    # Small baskets are scored within a single task, so their votes are never shuffled. Very large
    # baskets use a distributed join and aggregation.
    max_basket_size = get_limits(pairs).task_rows // n_neighbors
    small_baskets, large_baskets = split_by_basket_size(pairs, max_basket_size)
    top_items = _recommend_in_blocks(
        small_baskets, model, catalog, n, n_customers, max_basket_size
    )
    if large_baskets is not None:
        top_items = top_items.union(
            recommend_by_join(large_baskets).select(top_items.columns)
        )
    recommendations = catalog.look_up(checkpointed(top_items), "item", "product_id")
    return recommendations.select("customer_id", "place", "product_id", "score")


def _fit_item_similarities(
    co_purchases: DataFrame, catalog: _Catalog, baseline_rate: float
) -> DataFrame:
    """Compute the similarity weight ``vote`` from a purchased product ``voter`` to a candidate ``item``.

    The overlap expected by chance, ``baseline_rate`` times both popularities, is subtracted first.
    """
    excess_buyers = F.col("shared_buyers") - baseline_rate * F.col(
        "popularity"
    ) * F.col("other_popularity")
    vote = F.floor(_ONE * excess_buyers / (F.col("popularity") + _SHRINKAGE))
    votes = co_purchases.select("product_id", "other_id", "other_popularity", vote)
    positive_votes = votes.toDF("voter", "product_id", "popularity", "vote").where(
        "vote > 0"
    )
    return catalog.look_up(positive_votes, "product_id", "item").drop("product_id")


def _recommend_in_blocks(
    pairs: DataFrame,
    model: DataFrame,
    catalog: _Catalog,
    n: int,
    n_customers: int,
    max_basket_size: int,
) -> DataFrame:
    """Return the top ``n`` unpurchased items, with ``place`` and ``score``, for baskets up to ``max_basket_size``."""
    n_items = catalog.size
    popular_items = catalog.table.where(F.col("item") < max_basket_size + n)
    top_popularities = (
        popular_items.select("item", "popularity")
        .toArrow()
        .sort_by("item")["popularity"]
        .to_numpy()
    )

    def recommend_block(baskets: pa.Table, products: pa.Table) -> pa.Table:
        (rows, sizes), product_items = (
            lookup_basket_rows(baskets, products),
            products["item"].to_numpy(),
        )
        items, popularities, votes = (
            pc.list_flatten(products[name]).to_numpy() for name in _BALLOT
        )
        lengths = pc.list_value_length(products["items"]).fill_null(0).to_numpy()
        vote_offsets = lengths.cumsum() - lengths
        pair_offsets = np.insert(sizes.cumsum(), 0, 0)
        _, batch_starts = np.unique(
            pair_offsets[:-1] // _PAIRS_AT_ONCE, return_index=True
        )
        results = []
        for start, end in pairwise([*batch_starts, len(sizes)]):
            purchased, (customer_idx, _) = rows[
                pair_offsets[start] : pair_offsets[end]
            ], _expand_run_indices(sizes[start:end])
            pair_idx, vote_idx = _expand_run_indices(lengths[purchased])
            vote_idx += vote_offsets[purchased][pair_idx]
            fallback_customers, fallback_items = _expand_run_indices(
                np.minimum(sizes[start:end] + n, n_items)
            )
            keys = np.concatenate(
                [
                    customer_idx[pair_idx] * n_items + items[vote_idx],
                    fallback_customers * n_items + fallback_items,
                ]
            )
            keys, candidate_idx = np.unique(keys, return_inverse=True)
            vote_totals = np.zeros(len(keys), np.int64)
            popularity = np.zeros(len(keys))
            np.add.at(
                vote_totals,
                candidate_idx[: len(vote_idx)],
                votes[vote_idx].astype(np.int64),
            )
            popularity[candidate_idx] = np.concatenate(
                [popularities[vote_idx], top_popularities[fallback_items]]
            )
            is_new = ~np.isin(
                keys,
                customer_idx * n_items + product_items[purchased],
                assume_unique=True,
                kind="sort",
            )
            score = (vote_totals / _ONE + popularity / n_customers)[is_new]
            results.append(
                _select_top_n_per_customer(
                    baskets["customer_id"][start:end],
                    *np.divmod(keys[is_new], n_items),
                    score,
                    n,
                )
            )
        return pa.concat_tables(results)

    int_type = "int" if max(n_items, n_customers) < 2**31 else "bigint"
    neighbor = F.expr(
        f"struct({int_type}(item) AS items, {int_type}(popularity) AS popularities, int(vote) AS votes)"
    )
    neighbor_lists = model.groupBy(F.col("voter").alias("product_id")).agg(
        F.collect_list(neighbor).alias("ballot")
    )
    products = catalog.table.join(neighbor_lists.hint("merge"), "product_id", "left")
    products = products.select(
        "product_id", "item", *(F.col("ballot")[name].alias(name) for name in _BALLOT)
    )
    schema = f"customer_id {dict(pairs.dtypes)['customer_id']}, item bigint, place int, score double"
    return BasketBlocks(pairs).meet(products, recommend_block, schema)


def _expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.arange(len(lengths)).repeat(lengths)
    return run_idx, np.arange(len(run_idx)) - (lengths.cumsum() - lengths)[run_idx]


def _select_top_n_per_customer(
    ids: pa.ChunkedArray,
    customer_idx: np.ndarray,
    item: np.ndarray,
    score: np.ndarray,
    n: int,
) -> pa.Table:
    """Select each customer's top ``n`` candidates. The input must be sorted by customer and item."""
    _, rank = _expand_run_indices(np.bincount(customer_idx))
    top_idx = np.lexsort((-score, customer_idx.astype(np.uint16)))[rank < n]
    rank = rank[rank < n].astype(np.int32) + 1
    return pa.table(
        {
            "customer_id": ids.take(customer_idx[top_idx]),
            "item": item[top_idx],
            "place": rank,
            "score": score[top_idx],
        }
    )


def _get_popular_candidates(
    purchased: DataFrame, catalog: _Catalog, n: int
) -> DataFrame:
    """Return enough of the most popular items per customer to include ``n`` unpurchased ones.

    Items without votes rank by popularity alone, so less popular ones cannot reach the top ``n``.
    """
    depths = purchased.groupBy("customer_id").agg(
        F.expr(f"least(count(product_id) + {n}, {catalog.size}) AS depth")
    )
    chunks = depths.withColumn(
        "start", F.expr(f"explode(sequence(0, depth - 1, {_PIECE}))")
    )
    items = chunks.selectExpr(
        "customer_id",
        f"explode(sequence(start, least(start + {_PIECE}, depth) - 1)) AS item",
    )
    return catalog.look_up(items, "item", "popularity")
