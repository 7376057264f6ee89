"""Language identification using a byte-level GRU, with predictions mean-pooled over each text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.limits import collect_if_within_limit
from ambit.llm import gru
from ambit.llm.batches import expand_run_indices, iter_text_slices, to_utf8_buffers
from ambit.llm.columns import uniform, with_struct_fields

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_MAX_LANGUAGES = 1000
_WINDOW_BYTES = 64
_TRAIN_BATCH_SIZE = 96
# Small enough for one time step's arrays to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and trained weights (about 100 KB), serialized with each task."""

    languages: tuple[str, ...]
    weights: gru.GRUWeights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, with shape (text, language)."""
        data, offsets = to_utf8_buffers(texts)
        lengths = np.diff(offsets)
        text_indices, window_indices = expand_run_indices(-(-lengths // _WINDOW_BYTES))
        starts = offsets[text_indices] + window_indices * _WINDOW_BYTES
        ends = offsets[text_indices + 1]
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows, mask = _build_byte_windows(
                data, starts[batch_slice], ends[batch_slice]
            )
            byte_probs = gru.predict_probabilities(self.weights, windows)
            byte_probs *= mask[:, None, :]
            np.add.at(prob_sums, text_indices[batch_slice], byte_probs.sum(axis=0).T)
        return prob_sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
            )
            probs = self.probabilities(texts.filter(has_letter))
            predictions[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = probs.max(axis=1).round(4)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 8000,
    sample_chars: int = 1000,
    n_units: int = 16,
    n_steps: int = 250,
    seed: int = 0,
    label: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Train a language classifier with ``n_units`` hidden units per direction for ``n_steps`` steps.

    Training uses a stratified sample of at most ``sample_rows`` rows from the whole table, with an
    equal quota per language. Each row contributes a random substring of at most ``sample_chars``
    characters. Sampling hashes only the text and ``seed``, so it is reproducible and duplicate rows
    count once. Rows with a null label or no letters are ignored; if none remain, the model has no languages.
    """
    require_at_least(
        1,
        sample_rows=sample_rows,
        sample_chars=sample_chars,
        n_units=n_units,
        n_steps=n_steps,
    )
    df = labelled_docs.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    examples = df.where(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = _sample_training_texts(examples, sample_rows, sample_chars, seed)
    languages, label_offsets, label_counts = np.unique(
        np.asarray(sample["label"]), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(n_units, len(languages), rng)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data, offsets = to_utf8_buffers(sample["text"].combine_chunks())
        while True:
            labels = rng.integers(len(languages), size=_TRAIN_BATCH_SIZE)
            text_indices = label_offsets[labels] + rng.integers(label_counts[labels])
            starts = offsets[text_indices]
            ends = offsets[text_indices + 1]
            starts = starts + rng.integers(
                np.maximum(ends - starts - _WINDOW_BYTES, 0) + 1
            )
            # Truncate about a quarter of the windows to mimic short texts and the last window of long ones.
            ends = np.minimum(
                ends, starts + rng.integers(1, 4 * _WINDOW_BYTES, len(starts))
            )
            yield *_build_byte_windows(data, starts, ends), labels

    return LanguageModel(
        tuple(languages),
        gru.train(weights, generate_batches(), n_steps) if len(languages) else weights,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``) and its mean-pooled probability (``score``) to each row.

    Texts are processed in full, in consecutive 64-byte windows, with ASCII letters lowercased.
    Predictions depend only on the text, so duplicate rows get the same result and no shuffle is
    needed. Ties go to the language that sorts first. Texts that are null or contain no letters get
    ``und`` with a score of 0, as do all texts if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, iter_text_slices(batches))

    return with_struct_fields(docs, predict(text))


def _sample_training_texts(
    df: DataFrame, n_rows: int, n_chars: int, seed: int
) -> pa.Table:
    """Sample substrings from up to ``n_rows`` distinct texts, stratified and sorted by label."""
    label_counts = collect_if_within_limit(
        df.groupBy("label").agg(F.approx_count_distinct("text").alias("n")),
        _MAX_LANGUAGES,
    )
    if label_counts is None:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    label_counts_df = F.broadcast(df.sparkSession.createDataFrame(label_counts))
    # Scaling the uniform value by the language's text count approximates the text's rank within that language.
    ranked = df.join(label_counts_df, "label").withColumn(
        "draw", uniform("text", seed=seed) * F.col("n")
    )
    start = F.floor(
        uniform("text", seed=seed + 1)
        * F.greatest(F.length("text") - n_chars + 1, F.lit(1))
    )
    snippet = F.substring("text", start.cast("int") + 1, F.lit(n_chars)).alias("text")
    candidates = (
        ranked.where(F.col("draw") * label_counts.num_rows < n_rows)
        .select("draw", "label", snippet)
        .distinct()
    )
    sample = candidates.orderBy("draw", "label").limit(n_rows).toArrow()
    return sample.sort_by([("label", "ascending"), ("draw", "ascending")])


def _build_byte_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded byte windows and a mask of non-padding bytes, both shaped (position, window)."""
    byte_indices = starts + np.arange(_WINDOW_BYTES)[:, None]
    mask = byte_indices < ends
    return (
        np.where(
            mask,
            _LOWERCASE_TABLE.take(data.take(byte_indices, mode="clip")),
            np.uint8(ord(" ")),
        ),
        mask,
    )
