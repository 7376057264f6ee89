"""Tests for long chains of near-duplicates, whose connected components take many iterations to converge."""

import corpus_pipeline
from tests.llm.support import make_documents
from tests.support import collect_sorted


def make_document_chain(spark, n_docs):
    """Build synthetic documents, each shifted two words from the previous one so that only neighbors are similar."""
    return make_documents(
        spark,
        [
            " ".join(f"w{word}" for word in range(2 * start, 2 * start + 30))
            for start in range(n_docs)
        ],
    )


def max_size_estimate_bits(df):
    """Return the bit length of the largest sizeInBytes estimate among the optimized plan's leaf nodes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        leaves.apply(n).stats().sizeInBytes().bit_length() for n in range(leaves.size())
    )


def test_deduplicating_chain_keeps_size_estimate_bounded(spark):
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, make_document_chain(spark, 12), ""
    )

    assert collect_sorted(deduplicated_df, "doc_id") == [(0,)]
    assert max_size_estimate_bits(deduplicated_df) < 64
