"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_struct_fields,
    split_words,
)


class QualityRule(NamedTuple):
    """A rule that passes when the ``count`` metric, divided by the ``per`` metric if set, is in ``[least, most]``."""

    name: str
    count: str
    per: str | None = None
    least: float = -math.inf
    most: float = math.inf


BASE_RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repetition", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", most=0.25),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.4),
    QualityRule("line_length", "n_words", per="n_lines", least=3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for have in is it of on that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pour que qui sur un une
    con del el es las los no para por se su una y
    """.split())
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_NGRAM_SIZE = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, the names of any ``failed_rules``, and a ``kept`` flag that is true if none failed.

    ``n_words``, ``word_chars``     words, and their total length in code points
    ``n_symbols``                   characters in ``#*$%&|<>``
    ``n_exclamations``              exclamation marks
    ``n_stop_words``                lowercase, capitalized or uppercase occurrences of ``stop_words``
    ``n_lines``, ``n_dup_lines``    non-blank lines, and those that duplicate an earlier line
    ``n_repeat_words``              words covered by a trigram that occurs more than once in the text

    Rows are evaluated independently, without a shuffle, so duplicate rows get the same result. Each
    text requires one sort of its words, regardless of length. All counts are 0 for null or empty text,
    and a ratio with a zero denominator never fails a rule.
    """

    def apply_rules(stats: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, stats), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.filter(violations, lambda name: name.isNotNull())
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    case_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )
    stats = let(
        split_words(text_col),
        lambda words: _compute_text_stats(
            null_to_empty(text_col), words, case_variants
        ),
    )
    return with_struct_fields(docs, let(stats, apply_rules))


def _violates_rule(rule: QualityRule, stats: Column) -> Column:
    value = (
        F.try_divide(stats[rule.count], stats[rule.per])
        if rule.per
        else stats[rule.count]
    )
    return ~value.between(rule.least, rule.most)


def _compute_text_stats(text: Column, words: Column, stop_words: list[str]) -> Column:
    def build_stats(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, _NON_SYMBOL_PATTERN, "")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_stats,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting numeric hashes eliminates most n-grams. The few remaining candidates are then sorted by
    text to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start] for offset in range(_NGRAM_SIZE)
        ]

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    covered = F.flatten(
        F.transform(
            duplicates["start"],
            lambda start: F.sequence(start, start + _NGRAM_SIZE - 1),
        )
    )
    return F.when(
        F.size(words) > _NGRAM_SIZE, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by that key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_adjacent_duplicates)
