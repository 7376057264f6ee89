"""Tests for per-country counts and product popularity listings."""

from unittest import mock

from ambit.operators.retail import countries
from tests.support import physical_plan, collect_sorted, shuffle_row_counts, table

SALES_SCHEMA = "country string, product_id string, customer_id bigint, quantity bigint"


def test_listings_count_multi_country_customer_once_overall_without_expand(spark):
    sales = [
        ("X", "a", 1),
        ("X", "a", 1),
        ("Y", "a", 1),
        ("X", "b", 2),
        (None, "a", 3),
        (None, "c", 4),
    ]
    sales_df = table(
        spark, sales, "country string, product_id string, customer_id bigint"
    )

    with mock.patch.object(
        countries, "checkpointed", wraps=countries.checkpointed
    ) as checkpoint_spy:
        listings = countries.popularity_by_country(sales_df)

    assert collect_sorted(listings) == [
        ("X", "a", 1, 0.5, 0.5),
        ("X", "b", 1, 0.5, 0.25),
        ("Y", "a", 1, 1.0, 0.5),
    ]
    assert not any(
        "Expand" in physical_plan(call.args[0])
        for call in checkpoint_spy.call_args_list
    )


def test_counts_write_each_pair_at_most_once_per_shuffle(spark):
    sales_df = table(
        spark,
        [
            ("X", str(product), customer, 1)
            for product in range(40)
            for customer in range(50)
        ],
        SALES_SCHEMA,
    )
    counts = countries.country_counts(sales_df)

    assert max(shuffle_row_counts(counts)) == 2000
    assert collect_sorted(counts) == [
        ("country", "X", 2000, 2000, 2000, 40, 50),
        ("total", "all", 2000, 2000, 2000, 40, 50),
    ]


def test_counts_with_duplicates_nulls_empty_strings_and_country_named_all(spark):
    sales = [
        ("X", "a", 1, 1),
        ("X", "a", 1, 1),
        ("all", "a", 1, 2),
        ("", "", 2, 1),
        (None, "b", 3, 1),
    ]
    invalid_sales = [
        ("X", None, 4, 1),
        ("X", "c", None, 1),
        ("Y", "a", 1, -1),
        ("Y", "d", 5, None),
        (None, None, None, None),
    ]

    assert collect_sorted(
        countries.country_counts(table(spark, sales + invalid_sales, SALES_SCHEMA))
    ) == [
        ("country", "", 1, 1, 1, 1, 1),
        ("country", "X", 4, 2, 1, 1, 1),
        ("country", "Y", 2, 0, 0, 0, 0),
        ("country", "all", 1, 1, 1, 1, 1),
        ("total", "all", 10, 5, 3, 3, 3),
    ]


def test_empty_input_returns_zero_totals(spark):
    assert collect_sorted(countries.country_counts(table(spark, [], SALES_SCHEMA))) == [
        ("total", "all", 0, 0, 0, 0, 0)
    ]
