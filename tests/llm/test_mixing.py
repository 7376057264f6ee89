"""Tests for source mixing: per-source targets, whole-copy upsampling and Pareto sampling."""

import pytest
from pyspark.sql import functions as F

from ambit.llm.mixing import plan_mix, explode_copies, assign_cyclic_weights
from tests.llm.support import (
    assert_colliding_columns_preserved,
    run_concurrently,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted, table


def weights(spark, **by_source):
    return table(spark, by_source.items(), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(spark, [""] * 6, ["src2", None, "é", "src10", "Z", "Z"])
    expected = {"Z": 5, "src10": 2, "src2": 1, "é": 5, None: 2}
    assert dict(collect_sorted(assign_cyclic_weights(docs, (5, 2, 1)))) == expected


def test_capped_targets_are_redistributed_and_met_deterministically(spark):
    sources = ["a"] * 10 + ["b"] * 50 + [None] * 440
    docs = make_documents(
        spark, [random_text(n, 5 + 10 * (n % 2)) for n in range(500)], sources
    )
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))

    def collect_mix_plan(df):
        return plan_mix(df, weights_df).orderBy("doc_id").collect()

    actual, repartitioned = run_concurrently(
        lambda: collect_mix_plan(docs), lambda: collect_mix_plan(docs.repartition(3))
    )

    assert actual == repartitioned
    # Source b reaches its cap only after the excess from source a is redistributed.
    assert {(row.source, row.source_size, row.target) for row in actual} == {
        ("a", 100, 300),
        ("b", 500, 1500),
        (None, 4400, 3200),
    }
    assert {row.copies for row in actual[:60]} == {3} and {
        row.copies for row in actual[60:]
    } == {0, 1}
    assert sum(row["size"] * row.copies for row in actual[60:]) == pytest.approx(
        3200, abs=7.5
    )


def test_inclusion_is_proportional_to_preference_after_whole_and_guaranteed_copies(
    spark,
):
    docs = make_documents(spark, ["word"] * 4010, ["a"] * 4010)
    preference = F.expr(
        "CASE WHEN doc_id < 2000 THEN 1 WHEN doc_id < 4000 THEN 3 ELSE 9 END"
    )

    plan_df = plan_mix(
        docs, weights(spark, a=1), share=1.4, preference=lambda size: preference
    )

    copies = [n for _, n in collect_sorted(plan_df, "doc_id", "copies")]
    assert sum(copies) == 5614 and set(copies) == {1, 2} and copies[4000:] == [2] * 10
    assert [sum(copies[:2000]) / 2000, sum(copies[2000:4000]) / 2000] == pytest.approx(
        [1.2, 1.6], abs=0.03
    )


def test_copy_counts_for_edge_case_rows(spark, any_plan):
    texts = [None, "", "one two", "one two", random_text(1, 100_000), "no weight", " "]
    docs = with_colliding_columns(
        make_documents(spark, texts, [*"aaaaa", "b", "c"], ids=[None, 1, 2, 2, 3, 4, 5])
    )

    plan_df = plan_mix(docs, weights(spark, a=1, c=1, unseen=9), share=9, most_copies=2)
    mixed = explode_copies(plan_df).collect()

    assert collect_sorted(plan_df, "doc_id", "size", "target", "copies") == [
        *[
            (None, 0, 200_008, 0),
            (1, 0, 200_008, 0),
            (2, 2, 200_008, 2),
            (2, 2, 200_008, 2),
        ],
        *[(3, 100_000, 200_008, 2), (4, 2, 0, 0), (5, 0, 0, 0)],
    ]
    assert sorted((row.doc_id, row.copy) for row in mixed) == [
        (2, 0),
        (2, 0),
        (2, 1),
        (2, 1),
        (3, 0),
        (3, 1),
    ]
    assert_colliding_columns_preserved(mixed)


def test_empty_input_produces_empty_mix(spark):
    empty_df = make_documents(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []
