"""Tests for joins, rankings and connected components."""

import itertools

import pytest
from pyspark.sql import functions as F

from ambit.operators.graph import with_component
from ambit.operators.joins import lookup_join, find_new_rows, split_by_key_size
from ambit.operators.ranking import (
    nth_row,
    top_n,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from tests.support import (
    TINY_LIMITS,
    physical_plan,
    collect_sorted,
    session_settings,
    table,
)

# Half of the rows share one value.
SKEWED_ROWS = [(n, 7 if n % 2 else n * 37 % 101) for n in range(400)]


@pytest.fixture
def values(spark):
    return table(spark, SKEWED_ROWS, "id bigint, value bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, any_plan, values, how):
    df = values.union(table(spark, [(400, None)], "id bigint, value bigint"))
    lookup_df = table(
        spark,
        [(7, "a"), (7, "b"), (0, "c"), (None, "d"), (999, "e")],
        "value bigint, name string",
    )

    assert collect_sorted(lookup_join(df, lookup_df, ["value"], how)) == collect_sorted(
        df.join(lookup_df, "value", how)
    )


@pytest.mark.parametrize("hot", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, values, hot):
    with session_settings(
        spark, TINY_LIMITS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = values.replace({7: hot}, subset="value")
        joined_df = lookup_join(df, spark.range(101).toDF("value"), ["value"], "left")
        key_partitions = joined_df.select("value", F.spark_partition_id()).collect()

    assert (
        len({partition_id for value, partition_id in key_partitions if value == hot})
        >= 3
    )


def test_lookup_with_large_nested_strings_is_not_broadcast(spark, values):
    lookup_df = spark.range(2).select(
        F.col("id").alias("value"), F.array(F.struct(F.repeat(F.lit("x"), 5000)))
    )
    with session_settings(spark, {"spark.ambit.broadcast_rows": "100"}):
        assert "SortMergeJoin" in physical_plan(
            lookup_join(values, lookup_df, ["value"])
        )


def test_find_new_rows(spark, any_plan):
    assert collect_sorted(find_new_rows(spark.range(95, 103), spark.range(100))) == [
        (100,),
        (101,),
        (102,),
    ]


def test_row_numbers_and_running_totals_continue_across_range_partitions(spark, values):
    order_by = [F.desc("value"), "id"]
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (-row[1], row[0]))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(values, order_by, "place", start=5)
        running_totals_df, totals = with_running_totals(
            values, order_by, {"so_far": F.col("value")}
        )

    expected_totals = list(itertools.accumulate(value for _, value in sorted_rows))
    assert collect_sorted(numbered_df) == sorted(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 5)
    )
    assert collect_sorted(running_totals_df) == sorted(
        (*row, total) for row, total in zip(sorted_rows, expected_totals)
    )
    assert totals == {"so_far": expected_totals[-1]}


def test_top_n(any_plan, values):
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: row[::-1])
    assert collect_sorted(
        top_n(values, ["value", "id"], 30), "place", "id", "value"
    ) == [(rank, *row) for rank, row in enumerate(sorted_rows[:30], 1)]


def test_top_n_per_group_is_unchanged_by_salted_first_pass(spark, values):
    expected = collect_sorted(top_n_per_group(values, ["value"], ["id"], 3))
    with session_settings(
        spark, TINY_LIMITS | {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        assert collect_sorted(top_n_per_group(values, ["value"], ["id"], 3)) == expected
    assert [row for row in expected if row[1] == 7] == [(1, 7, 1), (3, 7, 2), (5, 7, 3)]


@pytest.mark.parametrize("rank", [1, 7, 120, 399, 400, 401])
def test_nth_row(any_plan, values, rank):
    sorted_rows = [*sorted(row[::-1] for row in SKEWED_ROWS), None]
    assert nth_row(values.select("value", "id"), rank) == sorted_rows[rank - 1]


def test_connected_components_of_chain_star_and_isolated_node(spark, any_plan):
    edges = [(n, n + 1) for n in range(99)] + [(150, n) for n in range(100, 200)]
    components_df = with_component(
        spark.range(201).toDF("node"), table(spark, edges, "a bigint, b bigint")
    )

    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted(stats_df) == [(0, 99, 100), (100, 199, 100), (200, 200, 1)]


@pytest.mark.parametrize(
    "most_rows, large_keys", [(2, {"a": 2, None: 2}), (3, {None: 2}), (4, {})]
)
def test_split_by_key_size_keeps_rows_with_same_key_together(
    spark, any_plan, most_rows, large_keys
):
    rows = list(enumerate([None] * 4 + ["a"] * 3 + ["", "", "b"]))

    small_df, large_df, n_rows = split_by_key_size(
        table(spark, rows, "n bigint, key string"), "key", most_rows
    )

    assert collect_sorted(small_df) == [row for row in rows if row[1] not in large_keys]
    assert collect_sorted(large_df) == [
        (*row, large_keys[row[1]]) for row in rows if row[1] in large_keys
    ]
    assert n_rows == len(rows)


def test_key_exceeding_average_rows_per_task_is_classified_as_large(spark):
    df = spark.range(16_000).selectExpr("IF(id % 2 = 0, 0, id) AS key")

    small_df, large_df, _ = split_by_key_size(df, "key", most_rows=100_000)

    assert small_df.count() == 8000 and collect_sorted(large_df.distinct()) == [(0, 4)]
