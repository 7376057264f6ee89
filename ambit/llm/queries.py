"""Named queries that each apply one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambit.llm.boilerplate import drop_boilerplate
from ambit.llm.bpe import Vocabulary, decode_ids, encode_texts
from ambit.llm.chat import format_chats, extract_span_text, parse_turns, text_to_parts
from ambit.llm.chosen_path import cluster_by_jaccard
from ambit.llm.columns import null_to_empty
from ambit.llm.language import fit_language_model, identify_language
from ambit.llm.mixing import plan_mix, assign_cyclic_weights
from ambit.llm.nn_descent import find_near_duplicate_vectors
from ambit.llm.quality import BASE_RULES, evaluate_quality
from ambit.llm.secrets import BASE_DETECTORS, scan_secrets
from ambit.llm.sharding import assign_shards, record_size_bytes
from ambit.scratch import checkpointed
from ambit.sources.tables import table_path

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is too short or repetitive, and the result of all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated = evaluate_quality(read_corpus(spark, data_dir))
    return evaluated.select(
        "doc_id", *stat_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, clustered by language, source and length."""
    checksum = F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "lang", "source", record_size_bytes().alias("size"), checksum
    )
    sharded = assign_shards(
        checkpointed(docs), ["lang", "source", F.log("size")], F.col("size"), N_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for kinds without a checksum."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, with at most three copies."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns, then compute digests of each conversation's parsed turns and loss-span text.

    Hashing is sequential, so the segments of a split conversation are first reassembled into one row.
    """
    formatted = F.col("formatted")
    turns = F.transform(
        parse_turns(formatted),
        lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"]),
    )
    segments = format_chats(
        conversations.withColumn("parts", text_to_parts("text"))
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        turns.alias("turns"),
        extract_span_text(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "turns", "trained"))
    )
    split_conversations = segments.where("NOT is_whole").groupBy("conv_id")
    reassembled = split_conversations.agg(
        F.flatten(sorted_segments["turns"]).alias("turns"),
        F.array_join(sorted_segments["trained"], "").alias("trained"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return reassembled.union(
        segments.where("is_whole").select(reassembled.columns)
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, treating each source as a site."""
    cleaned = drop_boilerplate(read_corpus(spark, data_dir), F.col("source"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "class_id", "n_links", "doc_id <=> class_id AS kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    vocabulary = load_multilingual_vocabulary()
    return encode_texts(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, connected component and ``kept`` flag at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
