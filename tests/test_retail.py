"""Tests for purchase filtering, popularity and product-to-product operators."""

import datetime as dt
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from ambit.operators.retail import co_purchase, trends
from ambit.operators.retail import popularity as counting
from ambit.operators.retail.co_purchase import co_purchased_products
from ambit.operators.retail.purchases import purchases
from ambit.operators.retail.reach import max_reach_products
from ambit.operators.retail.similarity import similar_products
from ambit.plans import retail
from tests.support import (
    TINY_LIMITS,
    checkpoints_of,
    collect_sorted,
    session_settings,
    table,
)

SALES_SCHEMA = "product_id string, customer_id bigint, quantity bigint, country string"


def make_purchases_df(spark, buyers_by_product):
    rows = [
        (product, customer)
        for product, customers in buyers_by_product.items()
        for customer in customers
    ]
    return table(spark, rows, "product_id string, customer_id bigint")


def test_purchases_keeps_positive_quantities_without_netting_returns(spark):
    sales_df = table(
        spark, [("a", 1, quantity, None) for quantity in (-1, 0, 1, None)], SALES_SCHEMA
    )
    assert collect_sorted(purchases(sales_df), "quantity") == [(1,)]


def test_country_filter_matches_exactly_and_is_disabled_by_all(spark):
    sales_df = table(
        spark,
        [
            ("a", n, 1, country)
            for n, country in enumerate(["Italy", "italy", "Italy ", "all", None])
        ],
        SALES_SCHEMA,
    )
    assert collect_sorted(purchases(sales_df, "Italy"), "customer_id") == [(0,)]
    assert purchases(sales_df, "all").count() == 5


@pytest.mark.parametrize("n_shares", [1, 3, 1000])
def test_listing_sorts_ids_lexicographically_and_two_stage_count_matches(
    spark, n_shares
):
    pairs = counting.distinct_pairs(
        make_purchases_df(spark, {"9": [1, 1, 2], "10A": range(7), "10": [5]})
    )
    listing = counting.popularity_listing(pairs, n_shares)
    assert collect_sorted(
        listing, "place", "product_id", "popularity", "popularity_two_stage"
    ) == [
        (1, "10", 1, 1),
        (2, "10A", 7, 7),
        (3, "9", 2, 2),
    ]


def test_top_products_breaks_ties_by_smallest_id(spark):
    counts = counting.popularity(
        make_purchases_df(spark, {"b": [1], "c": [1, 2], "a": [3, 3, 3]})
    )
    assert collect_sorted(counting.top_products(counts, 2), "place", "product_id") == [
        (1, "c"),
        (2, "a"),
    ]
    with pytest.raises(ValueError):
        counting.top_products(counts, -1)


def test_rolling_popularity_drops_buyer_at_window_boundary(spark):
    sales = [
        ("a", customer, dt.datetime(2024, 1, day, 23, 59))
        for customer, day in [(1, 1), (2, 7), (2, 8)]
    ]
    sales_df = table(
        spark, sales, "product_id string, customer_id bigint, invoice_ts timestamp_ntz"
    )
    assert [
        row[2] for row in collect_sorted(trends.rolling_popularity(sales_df, [7]))
    ] == [1, 2, 1]


def test_max_reach_prefers_new_buyers_and_stops_at_full_coverage(spark, any_plan):
    with checkpoints_of(spark) as checkpoints:
        selected = max_reach_products(
            make_purchases_df(spark, {"a": range(6), "b": range(5), "c": [5, 6]}), 3
        )
    assert collect_sorted(selected) == [(1, "a", 6, 6, 6), (2, "c", 2, 1, 7)]
    assert checkpoints.count(["product_id", "customer_id"]) == 1


@pytest.mark.parametrize("n_large_baskets", [2, 20, 100])
def test_co_purchases_with_hot_product_and_bulk_buyers(
    spark, any_plan, n_large_baskets
):
    rng = random.Random(1)
    products = [str(n) for n in range(60)]
    baskets = [{"bag", *rng.sample(products[:40], 3)} for _ in range(80)] + [{"alone"}]
    baskets += [
        set(rng.sample(products, rng.randint(20, 60))) for _ in range(n_large_baskets)
    ]
    co_purchase_counts = defaultdict(Counter)
    buyers_by_product = defaultdict(list)
    for customer, basket in enumerate(baskets):
        for product in basket:
            buyers_by_product[product].append(customer)
            co_purchase_counts[product].update(basket - {product})

    actual = co_purchased_products(make_purchases_df(spark, buyers_by_product), 3)

    assert collect_sorted(
        actual, "product_id", "place", "other_id", "shared_buyers"
    ) == sorted(
        (product, rank, *entry)
        for product, counts in co_purchase_counts.items()
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3], 1
        )
    )


def test_co_purchase_shards_are_balanced_with_hot_product_and_bulk_buyers(spark):
    rng = random.Random(2)
    buyers_by_product = {
        str(n): [*rng.sample(range(100), 80), *rng.sample(range(100, 3000), 20)]
        for n in range(400)
    }
    patcher = mock.patch.object(
        co_purchase, "spread_groups", wraps=co_purchase.spread_groups
    )

    with session_settings(
        spark, {"spark.ambit.task_rows": "40000"}
    ), patcher as spread_groups_spy:
        co_purchased_products(
            make_purchases_df(spark, buyers_by_product | {"bag": range(3000)}), 3
        )

    workload_df = spread_groups_spy.call_args.args[0].selectExpr(
        "shard", "size(owned) * size(basket) AS work"
    )
    shard_loads = [
        total for _, total in collect_sorted(workload_df.groupBy("shard").sum("work"))
    ]
    # Buyers of a product that spans a shard boundary are hash-partitioned, so shard load has a standard
    # deviation of up to 5%.
    assert len(shard_loads) > 50 and max(shard_loads) < (1 + 5 * 0.05) * sum(
        shard_loads
    ) / len(shard_loads)


def test_similar_products_returns_exact_jaccard_similarity(spark, any_plan):
    buyers_by_product = {
        "a": range(90),
        "b": range(10, 100),
        "c": range(70, 160),
        "d": range(70, 160),
        "e": [1],
        "f": [1],
    }
    actual = similar_products(
        make_purchases_df(spark, buyers_by_product), threshold=0.5, least_buyers=2
    )
    assert collect_sorted(actual) == [("a", "b", 0.8), ("c", "d", 1.0)]


@pytest.mark.parametrize(
    "query",
    [
        retail.top_products,
        retail.popularity_ranking,
        retail.popularity_by_country,
        retail.monthly_top_products,
    ],
)
def test_results_are_independent_of_size_limits(spark, odd_dir, query):
    expected = collect_sorted(query(spark, odd_dir))
    with session_settings(spark, TINY_LIMITS):
        assert collect_sorted(query(spark, odd_dir)) == expected
