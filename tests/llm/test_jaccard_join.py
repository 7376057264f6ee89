"""Tests for the Chosen Path Jaccard similarity join and its helpers, checked against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ambit.llm.chosen_path import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from ambit.llm.classes import find_connected_components
from ambit.llm.shingles import Shingler, jaccard_similarities, compute_minhash_sketches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    run_concurrently,
    degrees_and_components,
    make_documents,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import collect_sorted, table


def reference_similarities(texts):
    tokenized = list(map(words, texts))
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    return np.array(
        [[len(a & b) / (len(a | b) or 1) for b in shingle_sets] for a in shingle_sets]
    )


def apply_random_edits(text, seed, n_edits):
    tokens, rng = text.split(), random.Random(seed)
    for edit in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}-{edit}"
    return " ".join(tokens)


def test_hashed_shingles_give_exact_jaccard_and_accurate_minhash_estimates():
    texts = [
        "a",
        "a\x00",
        "a b",
        "a\tb\n",
        "ab",
        "a b c d e",
        "a b c d e f",
        "e d c b a",
        "a a a a a a a",
        "é 字",
    ]
    texts += [apply_random_edits(random_text(1, 9000), n, 150 * n) for n in range(4)]
    shingle_sets = Shingler(5).sets(pa.array(["cut off", *texts])[1:])

    expected = reference_similarities(texts)
    sketches = compute_minhash_sketches(shingle_sets, 1024, seed=0)

    assert (
        jaccard_similarities(shingle_sets, shingle_sets[3:]) == expected[:, 3:]
    ).all()
    assert (sketches[:, None] == sketches).mean(axis=2) == pytest.approx(
        expected, abs=0.06
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (300, 300)]

    actual = collect_sorted(
        find_connected_components(table(spark, edges, "a bigint, b bigint"))
    )

    assert actual == [
        *((n, 0) for n in range(60)),
        *((n, 100) for n in range(100, 200)),
    ]


def test_skewed_groups_shared_passages_and_chains_match_brute_force(spark):
    passage = random_text(2, 60)
    chain = random_text(3, 200).split()
    texts = [
        *(apply_random_edits(random_text(1, 200), n, n % 5) for n in range(150)),
        *(f"{passage} {random_text(n // 2, 50)} {n}" for n in range(100, 260)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 100, 8)),
    ]
    docs = make_documents(spark, texts)
    config = JaccardJoinConfig(bucket_rows=16)

    clusters, retained_ids = run_concurrently(
        lambda: collect_sorted(cluster_by_jaccard(docs, config)),
        lambda: collect_sorted(drop_near_duplicates(docs, config), "doc_id"),
    )

    expected = degrees_and_components(reference_similarities(texts) >= 0.8)
    assert [row[1:] for row in clusters] == expected
    assert retained_ids == sorted({(component_id,) for _, component_id in expected})


def test_long_chain_is_verified_pairwise(spark, monkeypatch):
    monkeypatch.delattr("ambit.llm.tiles._deal")
    tokens = random_text(4, 3300).split()
    docs = make_documents(
        spark, [" ".join(tokens[start : start + 100]) for start in range(0, 3200, 8)]
    )

    clusters_df = cluster_by_jaccard(docs, JaccardJoinConfig(bucket_rows=64))

    assert collect_sorted(clusters_df) == [
        (n, 1 + (0 < n < 399), 0) for n in range(400)
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    # The prefix shares 80 of 100 shingles in even pairs and 79 in odd pairs.
    texts = [
        random_text(n, length) for n in range(1200) for length in (104, 84 - n % 2)
    ]

    n_links = np.array(
        [
            row[1]
            for row in collect_sorted(cluster_by_jaccard(make_documents(spark, texts)))
        ]
    )

    assert n_links[0::4].mean() >= 0.995 and not n_links[2::4].any()


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "same row",
        "same row",
        "same id",
        "x",
        "only nulls",
        "only  nulls",
        long_text,
        long_text[20:],
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, texts, ids=[*range(14), 20, 20, 20, None, None, None, 31, 30]
        )
    )
    empty_df = make_documents(spark, [])

    clusters, deduplicated, *empty_results = run_concurrently(
        lambda: collect_sorted(cluster_by_jaccard(docs)),
        lambda: drop_near_duplicates(docs).orderBy("doc_id").collect(),
        lambda: cluster_by_jaccard(empty_df).collect(),
        lambda: drop_near_duplicates(empty_df).collect(),
    )

    assert clusters == [
        *[(None, 1, None), (None, 1, None), (None, 2, 4)],
        *((n, 0, n) if n % 7 < 4 else (n, 1 + (n % 7 == 4), n % 7) for n in range(14)),
        *[(20, 0, 20), (20, 1, 20), (20, 1, 20), (30, 1, 30), (31, 1, 30)],
    ]
    assert [row.doc_id for row in deduplicated] == [
        None,
        *range(11),
        20,
        20,
        30,
    ] and empty_results == [[], []]
    assert_colliding_columns_preserved(deduplicated)


def test_higher_recall_requires_more_runs_and_lower_agreement_threshold():
    low_recall = JaccardJoinConfig(recall=0.9)
    high_recall = JaccardJoinConfig(recall=0.99999)

    assert (
        low_recall.n_runs < high_recall.n_runs
        and low_recall.least_agreement > high_recall.least_agreement
    )
    assert JaccardJoinConfig(threshold=1).n_runs == 1
    with pytest.raises(ValueError):
        JaccardJoinConfig(recall=1)
