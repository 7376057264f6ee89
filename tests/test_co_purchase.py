"""Tests for co-purchase shuffle volume and the handling of duplicate, null and skewed purchases."""

import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from ambit.operators.retail import co_purchase
from tests.support import collect_sorted, session_settings, shuffle_row_counts, table

PURCHASE_SCHEMA = "product_id string, customer_id bigint"
PARTNER_COLUMNS = ("product_id", "place", "other_id", "shared_buyers", "popularity")


def capture_visits(purchases):
    with mock.patch.object(
        co_purchase, "spread_groups", wraps=co_purchase.spread_groups
    ) as spread_spy:
        co_purchase.co_purchased_products(purchases, 1)
    return spread_spy.call_args.args[0]


def test_baskets_use_one_shuffle_regardless_of_customer_count(spark):
    sales = [
        (str((customer + n) % 20), customer)
        for customer in range(100)
        for n in range(3)
    ]

    with session_settings(spark, {"spark.ambit.broadcast_rows": "50"}):
        assert shuffle_row_counts(
            capture_visits(table(spark, sales, PURCHASE_SCHEMA))
        ) == [len(sales)]


def test_baskets_use_at_least_configured_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            capture_visits(
                table(spark, [("a", 1), ("b", 1)], PURCHASE_SCHEMA)
            ).rdd.getNumPartitions()
            == 5
        )


def test_deduplicates_purchases_and_ignores_nulls(spark, any_plan):
    sales = [("a", 1), ("b", 1)] * 600 + [
        ("a", 2),
        ("a", 2),
        ("b", 2),
        ("", 2),
        ("alone", 3),
    ]
    null_key_rows = [("a", None), ("", None), (None, 2), (None, 3), (None, None)]

    result = co_purchase.co_purchased_products(
        table(spark, sales + null_key_rows, PURCHASE_SCHEMA), 2
    )

    assert collect_sorted(result, *PARTNER_COLUMNS) == [
        ("", 1, "a", 1, 1),
        ("", 2, "b", 1, 1),
        ("a", 1, "b", 2, 2),
        ("a", 2, "", 1, 2),
        ("b", 1, "a", 2, 2),
        ("b", 2, "", 1, 2),
    ]


def test_best_seller_baskets_contain_only_preceding_best_sellers(spark):
    sales = [
        (product, customer)
        for customer in range(2000)
        for product in ("bag", "milk", str(customer % 50))
    ]

    n_items = (
        capture_visits(table(spark, sales, PURCHASE_SCHEMA))
        .selectExpr("sum(size(basket))")
        .first()[0]
    )

    # Per basket, all three items are shuffled for the rare product, only "bag" for "milk", and none for "bag".
    assert n_items == 2000 * (3 + 1)


@pytest.mark.parametrize("n_large_baskets", [0, 3, 16])
def test_best_seller_co_purchases_are_exact_across_shards(spark, n_large_baskets):
    rng = random.Random(3)
    products = [str(n) for n in range(70)]
    baskets = [
        {*rng.sample(["1", "33", "9"], 2), *rng.sample(products, 2)}
        for _ in range(1200)
    ]
    baskets += [set(rng.sample(products, 45)) for _ in range(n_large_baskets)]
    sales, pair_counts = [], defaultdict(Counter)
    for customer, basket in enumerate(baskets):
        for product in basket:
            sales.append((product, customer))
            pair_counts[product].update(basket - {product})

    with session_settings(spark, {"spark.ambit.task_rows": "1600"}):
        result = co_purchase.co_purchased_products(
            table(spark, sales, PURCHASE_SCHEMA), 3
        )

    assert collect_sorted(
        result, "product_id", "place", "other_id", "shared_buyers"
    ) == sorted(
        (product, rank, *partner)
        for product, counts in pair_counts.items()
        for rank, partner in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3], 1
        )
    )
