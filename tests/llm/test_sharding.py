"""Tests for k-d tree sharding: balanced sizes, contiguous slots and data locality."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ambit.llm.sharding import assign_shards, record_size_bytes, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    run_concurrently,
    make_documents,
    with_colliding_columns,
)
from tests.support import collect_sorted, table


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]


def test_skewed_key_is_split_into_balanced_shards_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = [rng.choice(["hot", "hot", None, "b", "c"]) for _ in range(600)]
    docs = make_documents(
        spark, ["x" * rng.choice([9, 9, 9, 40, 84]) for _ in sources], sources
    )

    def collect_shards(df):
        sharded_df = assign_shards(
            df, ["source", "n_chars"], record_size_bytes(), n_shards=7
        )
        return sharded_df.orderBy("doc_id").collect()

    actual, repartitioned = run_concurrently(
        lambda: collect_shards(docs), lambda: collect_shards(docs.repartition(3))
    )

    assert actual == repartitioned
    assert_contiguous_slots(actual)
    sizes = [
        sum(row.n_chars + 16 for row in actual if row.shard == shard)
        for shard in range(7)
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, abs=100)


def test_splits_on_widest_dimension_until_target_size_is_reached(spark, tmp_path):
    grid_df = table(
        spark,
        [(n, n % 8, 1000 * (n // 8), 5) for n in range(64)],
        "doc_id int, x int, y int, flat int",
    )

    sharded_df = assign_shards(grid_df, ["flat", "x", "y"], F.lit(10), target_bytes=160)
    write_shards(sharded_df, str(tmp_path / "shards"))

    quadrants = defaultdict(set)
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        rows = pq.read_table(path).to_pylist()
        assert [row["slot"] for row in rows] == list(range(16))
        quadrants[path.parent.name] |= {
            (row["x"] // 4, row["y"] // 4000) for row in rows
        }
    assert quadrants == {
        "shard=0": {(0, 0)},
        "shard=1": {(0, 1)},
        "shard=2": {(1, 0)},
        "shard=3": {(1, 1)},
    }


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, any_plan):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "é" * 1_000_000]
    docs = with_colliding_columns(
        make_documents(spark, texts, ids=[None, None, *range(5), 9, 9, 10])
    )

    actual = assign_shards(
        docs, ["lang", "n_chars", F.lit(float("nan"))], record_size_bytes(), n_shards=4
    ).collect()

    assert Counter(row.text for row in actual) == Counter(texts)
    assert len({row.shard for row in actual if row.doc_id == 9}) == 1
    assert_contiguous_slots(actual)
    assert_colliding_columns_preserved(actual)


def test_record_sizes_empty_input_and_invalid_shard_count(spark):
    assert collect_sorted(
        make_documents(spark, [None, "", "é😀"]), record_size_bytes()
    ) == [(16,), (16,), (22,)]
    assert (
        assign_shards(
            make_documents(spark, []), ["source"], record_size_bytes(), n_shards=2
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(
            make_documents(spark, []), ["source"], record_size_bytes(), n_shards=0
        )
