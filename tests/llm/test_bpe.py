"""Tests for chunked BPE encoding against tiktoken, and for round-trip decoding."""

import sys
from itertools import batched, pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ambit.llm.bpe import decode_ids, encode_texts
from ambit.llm.pretokens import (
    SPLIT_PATTERN,
    build_splitter,
    find_stable_boundaries,
    merge_chunk_boundaries,
)
from ambit.llm.queries import load_multilingual_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted, table

FRAGMENTS = [
    "'",
    "re",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\x1c",
    " ",
    "é",
    "字",
    "7",
    "٣",
    "!",
    "😀",
    "́",
]
# A letter and a digit outside the Basic Multilingual Plane.
FRAGMENTS += ["\U00020000", "\U0001d7d8"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_chunked_pretokenization_matches_unchunked(text, chunk_chars, overlap):
    starts = range(0, len(text), chunk_chars)
    splitter = build_splitter()
    boundaries = [
        start
        + find_stable_boundaries(text[start : start + chunk_chars + overlap], splitter)
        for start in starts
    ]

    pretokens = [
        text[start:end]
        for start, end in pairwise(merge_chunk_boundaries(text, boundaries, splitter))
    ]

    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_classifies_every_code_point_like_tiktoken(spark, vocabulary):
    # The apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding symbol.
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 8192)
    ]

    actual = (
        encode_texts(make_documents(spark, texts), vocabulary)
        .select("doc_id", "token_ids")
        .toArrow()
        .sort_by("doc_id")
    )

    expected = map(tiktoken_encoder(vocabulary), texts)
    assert all(
        ids.as_py() == expected_ids
        for ids, expected_ids in zip(actual["token_ids"], expected, strict=True)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_chars": 50, "overlap": 4}],
    ids=["usual chunks", "tiny chunks"],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, sizes):
    long_text = (
        f"They're {random_text(1, 9000)} {'é' * 400}{' ' * 300}\n\n<|endoftext|>"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS * 9),
        "".join(map(chr, range(0x530))),
        long_text,
        long_text,
        "a" * 70_000,
    ]
    docs = with_colliding_columns(
        make_documents(spark, texts, ids=[None] * len(texts))
    ).withColumn("token_ids", F.lit("stale"))

    actual = (
        encode_texts(docs, vocabulary, **sizes)
        .withColumn("back", decode_ids("token_ids", vocabulary))
        .collect()
    )

    encode = tiktoken_encoder(vocabulary)
    assert sorted(row.text or "" for row in actual) == sorted(
        text or "" for text in texts
    )
    for row in actual:
        assert (
            row.token_ids == encode(row.text or "")
            and row.back == (row.text or "").encode()
        )
    assert_colliding_columns_preserved(actual)


def test_decoding_preserves_partial_utf8_and_rejects_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark,
        enumerate([None, [], [vocabulary.tokens.index(b"\xc3")], [10**6]]),
        "n int, ids array<int>",
    )
    decoded = decode_ids("ids", vocabulary)

    assert collect_sorted(ids_df.where("n < 3"), decoded) == [
        (None,),
        (b"",),
        (b"\xc3",),
    ]
    with pytest.raises(Exception, match="out of bounds"):
        collect_sorted(ids_df, decoded)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []
