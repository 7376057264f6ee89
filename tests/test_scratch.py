"""Tests for checkpointing in iterative algorithms."""

from ambit.llm.chosen_path import cluster_by_jaccard
from ambit.scratch import checkpointed
from tests.llm.test_long_chains import make_document_chain, max_size_estimate_bits
from tests.support import physical_plan, collect_sorted


def test_iterative_joins_preserve_rows_and_keep_size_estimate_bounded(spark):
    df = spark.range(5)
    for _ in range(6):
        df = checkpointed(df.join(df, "id"))

    assert (
        collect_sorted(df) == [(n,) for n in range(5)]
        and max_size_estimate_bits(df) < 64
    )


def test_small_checkpoint_is_still_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(
        spark.range(10**9).join(checkpointed(spark.range(5)), "id")
    )


def test_clustering_document_chain_keeps_size_estimate_bounded(spark):
    clusters_df = cluster_by_jaccard(make_document_chain(spark, 12))

    assert collect_sorted(clusters_df) == [
        (n, 1 if n in (0, 11) else 2, 0) for n in range(12)
    ]
    assert max_size_estimate_bits(clusters_df) < 64
