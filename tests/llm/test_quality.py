"""Tests for the quality rules, checked against a pure-Python reference. All texts are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from ambit.llm.quality import QualityRule, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
    words,
)
from tests.support import physical_plan, collect_sorted

CLEAN_TEXT = " ".join(
    f"{word} the" if n % 4 == 0 else word
    for n, word in enumerate(random_text(1, 80).split())
)


def reference_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "a\n \n \na\na\r\n#<>\na",
        random_text(2, 300, 4),
    ]
    # The last text has enough trigrams to cause collisions in a 32-bit hash.
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        CLEAN_TEXT,
        CLEAN_TEXT,
        random_text(3, 300_000, 2000),
    ]

    quality_df = evaluate_quality(make_documents(spark, texts))

    actual = collect_sorted(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [(n, *reference_counts(text)) for n, text in enumerate(texts)]


def test_each_violation_is_reported_in_failed_rules(spark):
    texts_by_failed_rule = {
        "": CLEAN_TEXT,
        "length": None,
        "repetition": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "word_length": f"{CLEAN_TEXT} {'x' * 900}",
        "symbols": CLEAN_TEXT + "#" * 11,
        "exclamations": CLEAN_TEXT + "!" * 26,
        "stop_words": random_text(1, 80),
        "duplicate_lines": CLEAN_TEXT + "\nmenu" * 3,
        "line_length": CLEAN_TEXT.replace(" ", "\n"),
    }
    quality_df = evaluate_quality(
        make_documents(spark, [*texts_by_failed_rule.values(), CLEAN_TEXT + "#" * 10])
    )

    actual = collect_sorted(
        quality_df, "doc_id", F.array_join("failed_rules", ","), "kept"
    )
    assert actual == [
        (n, name, not name) for n, name in enumerate([*texts_by_failed_rule, ""])
    ]


def test_rules_and_stop_words_are_configurable(spark):
    docs = make_documents(spark, ["Och då", "the end"])
    rules = [QualityRule("swedish", "n_stop_words", least=1)]

    assert collect_sorted(evaluate_quality(docs, rules, {"och"}), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]
    assert collect_sorted(evaluate_quality(docs, []), "kept") == [(True,), (True,)]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_colliding_columns(
        make_documents(spark, [CLEAN_TEXT], ids=[None])
    ).withColumn("kept", F.lit("stale"))
    actual = evaluate_quality(docs).collect()

    assert_colliding_columns_preserved(actual)
    assert actual[0].kept is True
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_filter_plan_has_no_python_udf_shuffle_or_repeated_evaluation(
    spark, typical_dir
):
    plan = physical_plan(
        evaluate_quality(spark.read.parquet(f"{typical_dir}/documents.parquet")).where(
            "kept"
        )
    )
    assert (
        "Python" not in plan and "Exchange" not in plan and plan.count("xxhash64") == 1
    )
