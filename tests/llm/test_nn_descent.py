"""Tests for NN-descent, checked against brute force."""

import numpy as np
import pytest

from ambit.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.support import (
    run_concurrently,
    degrees_and_components,
    with_colliding_columns,
)
from tests.support import collect_sorted, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_search(spark, vectors, **settings):
    return collect_sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
            NNDescentConfig(**settings),
        )
    )


def test_pairs_cliques_and_skewed_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(150, 32)))
    hub = base_vectors[:1]
    near_hub = rotate_to_cosine(base_vectors[:1], 0.88, rng)
    groups = [
        (hub, 200, 0.995),
        (hub, 30, 0.93),
        (near_hub, 60, 0.995),
        (base_vectors[1:2], 20, 0.99),
        (base_vectors[2:3], 90, 1.0),
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_to_cosine(base_vectors[10:30], 0.9001, rng) * 7,
            rotate_to_cosine(base_vectors[30:50], 0.8999, rng),
            *(
                rotate_to_cosine(center.repeat(size, axis=0), cosine, rng)
                for center, size, cosine in groups
            ),
        ]
    )

    actual = run_search(spark, vectors, block_rows=64, recall=1.0)

    assert [row[1:3] for row in actual] == degrees_and_components(
        normalize(vectors) @ normalize(vectors).T >= 0.9
    )
    assert all(
        is_kept == (vec_id == component_id) and recall == 1
        for vec_id, _, component_id, is_kept, recall in actual
    )


def test_audit_measures_recall_and_triggers_reseeding(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(3000, 64)))
    vectors = np.concatenate([base_vectors, rotate_to_cosine(base_vectors, 0.901, rng)])
    settings = {"neighbors": 2, "block_rows": 8, "recall": 0.98}

    with pytest.warns(UserWarning, match="audited recall"):
        single_attempt, with_retries = run_concurrently(
            lambda: run_search(spark, vectors, attempts=1, **settings),
            lambda: run_search(spark, vectors, **settings),
        )

    assert (
        np.mean([row[1] for row in single_attempt])
        == pytest.approx(single_attempt[0][4], abs=0.02)
        and single_attempt[0][4] < 0.98
    )
    assert np.mean([row[1] for row in with_retries]) >= 0.98


def test_finds_rare_pairs_when_audit_cannot_measure_recall(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize(rng.normal(size=(8000, 64)))
    vectors = np.concatenate(
        [base_vectors, rotate_to_cosine(base_vectors[:150], 0.901, rng)]
    )

    with pytest.warns(UserWarning, match="unmeasured"):
        actual = run_search(spark, vectors, neighbors=2, block_rows=6, audit_rows=2)
        assert np.mean([row[1] for row in actual[:150]]) >= 0.99

    assert {row[4] for row in actual} == {None}


def test_audit_sample_grows_until_recall_is_measurable(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize(rng.normal(size=(500, 64)))
    vectors = np.concatenate(
        [base_vectors, rotate_to_cosine(base_vectors[:100], 0.901, rng)]
    )

    with pytest.warns(UserWarning, match="audited recall"):
        actual = run_search(
            spark, vectors, neighbors=2, block_rows=2, audit_rows=200, attempts=1
        )

    assert actual[0][4] == pytest.approx(np.mean([row[1] for row in actual[:100]]))


def test_min_seeding_rounds_grow_with_table_size():
    assert [
        NNDescentConfig().least_seedings(n_nodes, 200)
        for n_nodes in (0, 10**4, 10**7, 10**8, 10**10)
    ] == [1, 1, 4, 6, 17]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (23, [-1.0, -1.0]),
        (24, [3.0]),
        (24, [3.0]),
        (25, [1.0] * 5000),
    ]

    actual, empty_result = run_concurrently(
        lambda: collect_sorted(
            find_near_duplicate_vectors(
                with_colliding_columns(table(spark, rows, VECTOR_SCHEMA))
            )
        ),
        lambda: find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect(),
    )

    assert empty_result == [] and [row[:4] for row in actual] == [
        (None, 2, 20, False),
        *((n, 0, n, True) for n in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True), (23, 0, 23, True)],
        *[(24, 1, 24, True), (24, 1, 24, True), (25, 0, 25, True)],
    ]
