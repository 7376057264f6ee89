"""Tests for the Bloom filter that avoids shuffling rows with no matching join key."""

import pytest

from ambit.llm.screening import split_by_bloom_filter
from tests.llm.support import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import collect_sorted, session_settings, table


def keys(spark, values):
    return table(spark, [(value,) for value in values], "key bigint")


def broadcast_bytes(plan):
    """Return the total size in bytes of the hash tables broadcast by an executed plan."""
    if plan.nodeName() == "BroadcastExchange":
        return plan.longMetric("dataSize").value()
    return sum(
        broadcast_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


def test_split_preserves_all_rows_and_has_no_false_negatives(spark, any_plan):
    df = with_colliding_columns(keys(spark, [None, 7, *range(2000)]))
    lookup_keys = {None, *range(0, 2000, 7)}

    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys(spark, [*lookup_keys, 7]), "key"
    )

    assert collect_sorted(candidates_df.union(unmatched_df), "key") == collect_sorted(
        df, "key"
    )
    assert not lookup_keys & {key for (key,) in collect_sorted(unmatched_df, "key")}
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert_colliding_columns_preserved(candidates_df.collect())


def test_sparse_filter_excludes_unmatched_rows(spark):
    df = keys(spark, range(2000))

    assert collect_sorted(
        split_by_bloom_filter(df, keys(spark, range(100)), "key")[0]
    ) == [(n,) for n in range(100)]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, keys(spark, []), "key")
    ] == [0, 2000]


@pytest.mark.parametrize(
    ("n_partners", "n_words"), [(250_000, 250_000), (3_000_000, 1_000_000)]
)
def test_broadcast_size_is_close_to_bit_array_size(spark, n_partners, n_words):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        candidates_df, _ = split_by_bloom_filter(
            spark.range(n_partners + 10_000), spark.range(n_partners), "id"
        )
        counts_df = candidates_df.selectExpr(
            f"count_if(id < {n_partners})", f"count_if(id >= {n_partners})"
        )
        [(n_true_positives, n_false_positives)] = counts_df.collect()

    assert n_true_positives == n_partners and n_false_positives < 100
    assert (
        0
        < broadcast_bytes(counts_df._jdf.queryExecution().executedPlan())
        < 10 * n_words
    )
