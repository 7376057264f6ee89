"""Secret scanning with a single-pass keyword search, an anchored regex at each hit and checksum validation."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.llm.batches import iter_text_slices
from ambit.llm.columns import with_struct_fields


class SecretDetector(NamedTuple):
    """Detection rule for one kind of secret.

    Every match of the ASCII ``pattern`` must begin with one of the ``keywords``. Keywords are
    case-insensitive, and a hexadecimal digit in a keyword matches any hexadecimal digit. A run of
    zeros can therefore serve as the keyword for a secret with a known format but no fixed prefix.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[re.Match], bool]


_SCAN_CHUNK_SIZE = 1 << 16
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


def _has_valid_crc32(match: re.Match) -> bool:
    expected_crc = sum(
        _BASE62.index(digit) * 62**i
        for i, digit in enumerate(reversed(match["checksum"]))
    )
    return expected_crc == zlib.crc32(match["body"].encode())


def _passes_luhn(match: re.Match) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(match[0]))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


# Credential assignments, cloud access key IDs and long hexadecimal strings, validated by length only.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretDetector(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretDetector("hex", ("0" * 24,), r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
# Published formats with a checksum: tokens ending in a base62-encoded CRC-32, and payment card numbers.
_CHECKSUM_TOKEN_PATTERN = r"(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b"
DETECTORS = (
    *BASE_DETECTORS,
    SecretDetector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"\bgh[pousr]_{_CHECKSUM_TOKEN_PATTERN}",
        _has_valid_crc32,
    ),
    SecretDetector(
        "npm", ("npm_",), rf"\bnpm_{_CHECKSUM_TOKEN_PATTERN}", _has_valid_crc32
    ),
    SecretDetector(
        "card", ("0" * 15,), r"(?<!\d\.)\b(3[47]\d{13}|[2456]\d{15})\b", _passes_luhn
    ),
)

Span = tuple[str, int, int]
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    """Finds secrets using an Aho-Corasick keyword automaton and the detectors' compiled patterns."""

    def __init__(self, detectors: Sequence[SecretDetector]):
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._keywords = ahocorasick.Automaton()
        for detector_id, detector in enumerate(detectors):
            for keyword in {
                _normalize_ascii(keyword.encode("ascii"))
                for keyword in detector.keywords
            }:
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (len(keyword), detector_id)],
                )
        self._keywords.make_automaton()
        self._longest = max(map(len, self._keywords.keys()))

    def spans(self, text: str) -> list[Span]:
        """Return each detector's leftmost non-overlapping matches that pass validation.

        Results are sorted by start offset, then by detector order.
        """
        secret_spans = []
        last_match_ends = [0] * len(self._detectors)
        for start, detector_id in self._hits(text):
            if start >= last_match_ends[detector_id] and (
                match := self._patterns[detector_id].match(text, start)
            ):
                last_match_ends[detector_id] = match.end()
                if self._detectors[detector_id].is_valid(match):
                    secret_spans.append(
                        (self._detectors[detector_id].kind, *match.span())
                    )
        return secret_spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and detector index of each keyword hit, in sorted order.

        Every character can start a hit, so the text is scanned in chunks to bound memory use.
        """
        for offset in range(0, len(text), _SCAN_CHUNK_SIZE):
            # Encode one byte per code point to preserve offsets.
            chunk = _normalize_ascii(
                text[offset : offset + _SCAN_CHUNK_SIZE + self._longest].encode(
                    "ascii", "replace"
                )
            )
            hits = (
                (last + 1 - length, i)
                for last, entries in self._keywords.iter(chunk)
                for length, i in entries
            )
            yield from sorted(
                (offset + start, detector_id)
                for start, detector_id in hits
                if start < _SCAN_CHUNK_SIZE
            )


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[SecretDetector] = DETECTORS,
    text_col: str = "text",
) -> DataFrame:
    """Add the detected ``secrets`` (``kind``, ``start``, ``end``) and a ``redacted`` copy of each text.

    Offsets are in code points and ``end`` is exclusive. Secrets of different kinds may overlap, in
    which case a single ``[kind]`` placeholder replaces the merged span. Texts of any length are
    scanned in full, row by row and without a shuffle, so duplicate rows get the same result. Null or
    empty text has no secrets and is copied unchanged.
    """
    if not any(detector.keywords for detector in detectors):
        raise ValueError("at least one detector with a keyword is required")

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(detectors)
        for batch in iter_text_slices(batches):
            texts = batch.to_pylist()
            spans_per_text = [scanner.spans(text or "") for text in texts]
            redacted = [
                _redact(text, spans) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
            columns = [
                pa.array(spans_per_text, _SPANS_ARROW_TYPE),
                pa.array(redacted, pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["secrets", "redacted"])

    return with_struct_fields(docs, scan_batches(text_col)).withColumn(
        "redacted", F.coalesce("redacted", text_col)
    )


def _normalize_ascii(ascii_text: bytes) -> str:
    return ascii_text.translate(_NORMALIZATION_TABLE).decode("ascii")


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
