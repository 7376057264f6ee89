"""Pre-tokenization for byte-level BPE, including boundary merging for independently processed chunks."""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Iterable

import numpy as np
import tiktoken

from ambit.llm.batches import lengths_to_offsets

# Pre-tokenizer regex of the public 50k vocabularies: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookahead past the end of a match. The pattern has no lookbehind.
_LOOKAHEAD_PRETOKENS = 2
_CHARACTER_CLASS = re.compile(r"\[.*?\]|\\p\{\w\}|\\[sS]")
_MAX_BMP_CODE_POINT = 0xFFFF


@functools.cache
def build_splitter() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with each character class expanded to the code points ``tiktoken`` matches.

    Regex engines use different Unicode versions, so they disagree on which characters are letters.
    ``re`` uses a bitmap for the Basic Multilingual Plane (BMP) but scans higher ranges linearly. A
    BMP-only pattern is therefore tried first, which is correct unless the match stops at a non-BMP
    code point.
    """
    code_points = {
        char_class: _get_class_code_points(char_class)
        for char_class in set(_CHARACTER_CLASS.findall(SPLIT_PATTERN))
    }

    def expand_pattern(max_code_point: int) -> str:
        return _CHARACTER_CLASS.sub(
            lambda match: _build_character_class(code_points[match[0]], max_code_point),
            SPLIT_PATTERN,
        )

    return re.compile(
        rf"(?>{expand_pattern(_MAX_BMP_CODE_POINT)})(?![\U00010000-\U0010FFFF])|{expand_pattern(sys.maxunicode)}"
    )


def find_stable_boundaries(chunk: str, splitter: re.Pattern) -> np.ndarray:
    """Return a chunk's pre-token boundaries, excluding those that subsequent text could change."""
    boundaries = lengths_to_offsets(list(map(len, splitter.findall(chunk))))
    return boundaries[boundaries < len(chunk) - _LOOKAHEAD_PRETOKENS]


def merge_chunk_boundaries(
    text: str, chunk_boundaries: Iterable[np.ndarray], splitter: re.Pattern
) -> np.ndarray:
    """Merge per-chunk boundaries, given in order, into the pre-token boundaries of ``text``.

    A chunk may start inside a pre-token, but once one of its boundaries is correct, so are all later
    ones. If a chunk does not include the last confirmed boundary, the overlap was too short, and
    matching resumes from that boundary until it resynchronizes with the chunk or moves past it.
    """
    runs = [[0]]
    for boundaries in [*chunk_boundaries, np.array([len(text)])]:
        while len(boundaries) and (offset := runs[-1][-1]) < boundaries[-1]:
            index = boundaries.searchsorted(offset)
            runs.append(
                boundaries[index + 1 :]
                if boundaries[index] == offset
                else [splitter.match(text, int(offset)).end()]
            )
    return np.concatenate(runs)


def _get_class_code_points(char_class: str) -> np.ndarray:
    """Return a character class's sorted code points, using a byte-level encoding that drops unmatched text."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=f"{char_class}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    non_surrogates = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return np.frombuffer(
        bytes(encoding.encode_ordinary(non_surrogates)).decode().encode("utf-32-le"),
        "<u4",
    )


def _build_character_class(code_points: np.ndarray, max_code_point: int) -> str:
    included = code_points[code_points <= max_code_point]
    runs = np.split(included, np.flatnonzero(np.diff(included) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs) + "]"
