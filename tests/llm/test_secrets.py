"""Tests for the secret scanner, checked against full-text regex scans. All credentials here are fake."""

import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ambit.llm.secrets import DETECTORS, SecretScanner, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)

SCANNER = SecretScanner(DETECTORS)
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secre",
        "token",
        "toKen",
        "api_key",
        "apikey",
        "AKIA",
        "akia",
        "ghp_",
    ),
    *(
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "İ",
        "😀",
        "abc",
        "ABCDEF12",
        "0123456789abcdef",
        "4111111111111111",
        ".",
    ),
]


def token_with_checksum(prefix, body):
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        prefix
        + body
        + "".join(
            digits[zlib.crc32(body.encode()) // 62**place % 62]
            for place in range(5, -1, -1)
        )
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_prefilter_has_no_false_negatives(text):
    matches = [
        (match.start(), detector_index, (detector.kind, *match.span()))
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.is_valid(match)
    ]
    assert SCANNER.spans(text) == [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 Token = 'abcdef'", [("assign", 2, 17)]),
        ("token=token: abcdefgh", []),
        ("secretoken:abcdef", [("assign", 5, 17)]),
        ("apikey:" + "a" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
        ("F" * 9 + "a" * 23, []),
        ("AKIA" + "X" * 15 + " xAKIA" + "X" * 16, [("access", 21, 41)]),
        (token_with_checksum("ghp_", "MadeUp" * 5), [("github", 0, 40)]),
        (token_with_checksum("npm_", "MadeUp" * 5), [("npm", 0, 40)]),
        (token_with_checksum("ghp_", "MadeUp" * 5).replace("Up", "Uq", 1), []),
        ("pay 4111111111111111.", [("card", 4, 20)]),
        ("pay 4111111111111112 or 0.4111111111111111", []),
    ],
)
def test_detectors_validate_lengths_and_checksums(text, spans):
    assert SCANNER.spans(text) == spans


def test_secret_spanning_chunk_boundary_is_detected_once():
    for start in range(2**16 - 30, 2**16 + 2):
        spans = SCANNER.spans("." * start + "password=" + "0" * 24)
        assert spans == [("assign", start, start + 33), ("hex", start + 9, start + 33)]
    assert SCANNER.spans("a" * 200_000) == [("hex", 0, 200_000)]


def test_full_text_is_scanned_and_redacted(spark):
    secret_text = f"passwd={'0a' * 12} end"
    padding = "é " * 1_000_000
    docs = with_colliding_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, secret_text, secret_text, padding + secret_text]
        )
    )

    actual = scan_secrets(docs).orderBy("doc_id").collect()

    assert [row.redacted for row in actual] == [
        *EDGE_CASE_TEXTS,
        "[assign] end",
        "[assign] end",
        padding + "[assign] end",
    ]
    assert [row.secrets for row in actual[:-3]] == [[]] * len(EDGE_CASE_TEXTS)
    assert actual[-1].secrets == [
        ("assign", 2_000_000, 2_000_031),
        ("hex", 2_000_007, 2_000_031),
    ]
    assert_colliding_columns_preserved(actual)
    assert scan_secrets(make_documents(spark, [])).collect() == []
