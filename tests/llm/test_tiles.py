"""Tests for exact link counting within candidate groups."""

import pyarrow as pa
from pyspark.sql import functions as F

from ambit.llm.shingles import Shingler, jaccard_similarities, majority_set
from ambit.llm.tiles import SimilarityMeasure, compute_exact_links
from tests.llm.support import random_text
from tests.support import collect_sorted, table


def test_skewed_near_duplicate_group_is_counted_without_pairwise_comparison(spark):
    # The group excludes the original, and any two variants are twice as far from each other as from the original.
    original = random_text(1, 110).split()
    texts = [
        " ".join([*original[: n % 110], f"edit{n}", *original[n % 110 + 1 :]])
        for n in range(2000)
    ]
    rows = [
        (0, n, 1 + n % 2, shingles)
        for n, shingles in enumerate(Shingler(5).sets(pa.array(texts)).to_pylist())
    ]
    members_df = table(
        spark, rows, "group bigint, node bigint, copies bigint, item array<bigint>"
    )

    def single_row_similarities(left, right):
        if len(left) > 1:
            raise RuntimeError("a tile was compared")
        return jaccard_similarities(left, right)

    links_df = compute_exact_links(
        members_df,
        SimilarityMeasure(
            single_row_similarities, 0.8, majority_set, lambda _: F.lit(0.9)
        ),
        block_rows=64,
    )

    assert collect_sorted(links_df) == [
        (n, 3000 - copies, 0) for _, n, copies, _ in rows
    ]
