"""Pipeline that converts raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.functions.names import quoted_col
from ambit.llm.boilerplate import drop_boilerplate
from ambit.llm.bpe import encode_texts
from ambit.llm.chosen_path import drop_near_duplicates
from ambit.llm.columns import WORD_PATTERN
from ambit.llm.language import UNDETERMINED, fit_language_model, identify_language
from ambit.llm.mixing import plan_mix, explode_copies, assign_cyclic_weights
from ambit.llm.queries import SOURCE_WEIGHTS, load_multilingual_vocabulary, read_corpus
from ambit.scratch import new_scratch_path

# Below 0.5 so that documents with long quotations in a second language still pass.
MIN_LANGUAGE_SCORE = 0.4
_OPERATOR_INPUT_COLUMNS = ("doc_id", "source", "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill in null ``lang`` values.

    The model is trained on the labelled documents, so the result is empty if there are no labels.
    """
    predictions = identify_language(_pack_extra_columns(docs), fit_language_model(docs))
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unpack_extra_columns(
        accepted, docs, lang=F.coalesce("rest.lang", "lang_pred")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents left with no words as a result."""
    cleaned = drop_boilerplate(_pack_extra_columns(docs), F.col("source"))
    filtered = cleaned.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _unpack_extra_columns(
        filtered, docs, n_chars=F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times."""
    return _unpack_extra_columns(
        explode_copies(
            plan_mix(
                _pack_extra_columns(docs), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
            )
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token IDs. Null text yields no tokens."""
    encoded = encode_texts(docs, load_multilingual_vocabulary())
    return encoded.selectExpr(
        "doc_id", "lang", "source", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each as Parquet in shared scratch storage."""
    docs = read_corpus(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack other columns into a ``rest`` struct so they are not overwritten."""
    extra_columns = (
        quoted_col(name) for name in docs.columns if name not in _OPERATOR_INPUT_COLUMNS
    )
    return docs.select(*_OPERATOR_INPUT_COLUMNS, F.struct(*extra_columns).alias("rest"))


def _unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, applying any column ``overrides``."""
    columns = {name: F.col(name) for name in _OPERATOR_INPUT_COLUMNS} | overrides
    return packed_df.select(
        *(columns.get(name, F.col("rest")[name]).alias(name) for name in docs.columns)
    )
