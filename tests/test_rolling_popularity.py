"""Tests for rolling-window popularity: distinct buyer counts, shuffle volume and partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from ambit.operators.retail.trends import rolling_popularity
from tests.support import (
    assert_same_rows,
    collect_sorted,
    session_settings,
    shuffle_row_counts,
    table,
)

SALES_SCHEMA = "product_id string, customer_id bigint, invoice_ts timestamp_ntz"


def test_partition_count_scales_with_input_without_changing_results(spark):
    sales = [
        (str(n % 97) if n % 3 else "bag", n % 23, dt.datetime(2024, 1, 1 + n % 31))
        for n in range(600)
    ]
    sales_df = table(
        spark, sales, "product_id string, customer_id bigint, invoice_ts timestamp_ntz"
    )

    def count_buyers(product, day, window_days):
        return len(
            {
                customer_id
                for product_id, customer_id, ts in sales
                if product_id == product and 0 <= (day - ts).days < window_days
            }
        )

    with session_settings(spark, {"spark.ambit.task_rows": "100"}):
        actual = collect_sorted(
            rolling_popularity(sales_df, [1, 7]).withColumn(
                "task", F.spark_partition_id()
            )
        )

    expected = {
        (
            product,
            day.date(),
            count_buyers(product, day, 1),
            count_buyers(product, day, 7),
        )
        for product, _, day in sales
    }
    assert [row[:-1] for row in actual] == sorted(expected)
    assert len({row[-1] for row in actual}) > 12


def test_non_skewed_sales_are_shuffled_once(spark):
    sales = [
        (str(n % 97), n % 23, dt.datetime(2024, 1, 1 + n % 31)) for n in range(600)
    ]
    assert shuffle_row_counts(
        rolling_popularity(table(spark, sales, SALES_SCHEMA), [1, 7, 28])
    ) == [len(sales)]


def test_hot_pair_is_deduplicated_before_shuffle(spark):
    sales_df = table(
        spark,
        [("bag", 1, dt.datetime(2024, 1, 1 + n % 2)) for n in range(2000)],
        SALES_SCHEMA,
    ).coalesce(2)

    with session_settings(spark, {"spark.ambit.task_rows": "100"}):
        assert all(
            n_rows <= 2 * 2
            for n_rows in shuffle_row_counts(rolling_popularity(sales_df, [7]))
        )


def test_windows_handle_duplicates_null_keys_and_gaps_near_window_size(spark, any_plan):
    start = dt.datetime(1969, 12, 20, 23, 59)
    window_sizes = [1, 7, 28]
    offsets_by_customer = {
        1: [0, 0, 6, 13, 21, 48, 76, 105],
        2: [1, 7, 7, 7, 8, 34, 35, 36],
        None: [0, 27, 28, 28, 77],
    }
    sales = [
        (product, customer, start + dt.timedelta(days))
        for product, n_sales in [("bag", 8), ("", 1), (None, 3)]
        for customer, day_offsets in offsets_by_customer.items()
        for days in day_offsets[:n_sales]
    ]

    def count_buyers(product, day, window_days):
        return len(
            {
                customer_id
                for product_id, customer_id, ts in sales
                if product_id == product and 0 <= (day - ts).days < window_days
            }
        )

    actual = rolling_popularity(
        table(spark, [*sales, ("bag", 3, None), ("undated", 1, None)], SALES_SCHEMA),
        window_sizes,
    )

    expected = {
        (
            product,
            day.date(),
            *(count_buyers(product, day, window_days) for window_days in window_sizes),
        )
        for product, _, day in sales
    }
    assert_same_rows(collect_sorted(actual), expected)
