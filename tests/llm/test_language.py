"""Tests for the GRU and the language identification model built on it, using two synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ambit.llm import gru
from ambit.llm.language import fit_language_model, identify_language
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tests.support import collect_sorted

# Both languages have the same letter frequencies, so only letter order distinguishes them.
WORDS = {"up": ["abc", "bca", "cab"], "down": ["cba", "acb", "bac"]}


def generate_text(language, n_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[language], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["up"] * 90 + ["down"] * 10
    texts = [generate_text(language, 40, seed) for seed, language in enumerate(langs)]
    return make_documents(
        spark, [*texts, None, "123", "abc"], langs=[*langs, "none", "digits", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=20, n_units=8, n_steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.GRUWeights(
        *(values.astype(np.float64) for values in gru.init_weights(3, 2, rng))
    )
    windows = rng.integers(0, 3, (5, 4))
    mask = rng.random((5, 4)) < 0.8
    labels = np.array([0, 1, 1, 0])

    def loss(perturbed_weights):
        return -np.log(
            gru.predict_probabilities(perturbed_weights, windows)[
                :, labels, np.arange(4)
            ][mask]
        ).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, mask, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            loss(weights._replace(**{name: getattr(weights, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_model_learns_byte_sequences_and_scores_full_text(spark, model):
    mixed_text = f"{generate_text('up', 50_000)} {generate_text('down', 150_000)}"
    texts = [
        generate_text("up", 9, 500),
        generate_text("down", 9, 501),
        generate_text("down", 9, 501).upper(),
        mixed_text,
    ]

    actual = (
        identify_language(with_colliding_columns(make_documents(spark, texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    assert model.languages == ("down", "up")
    assert [row.lang_pred for row in actual] == ["up", "down", "down", "down"]
    assert actual[1].score == actual[2].score > 0.9 and actual[
        3
    ].score == pytest.approx(0.75, abs=0.03)
    assert_colliding_columns_preserved(actual)


def test_only_texts_without_letters_are_undetermined(model):
    actual = model.predict(
        pa.array([None, "", " \n", "12 + 3 😀", "字", "1 é"])
    ).to_pylist()

    assert actual[:4] == [{"lang_pred": "und", "score": 0.0}] * 4
    assert all(
        row["lang_pred"] in WORDS and 0.5 <= row["score"] <= 1 for row in actual[4:]
    )


def test_training_is_invariant_to_partitioning_and_duplicate_rows(labelled, model):
    retrained = fit_language_model(
        labelled.union(labelled).repartition(3), sample_rows=20, n_units=8, n_steps=80
    )
    assert all(map(np.array_equal, retrained.weights, model.weights))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df)

    assert collect_sorted(
        identify_language(make_documents(spark, ["abc"]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_language(empty_df, model).collect() == []
